"""Command-line entry points, for ``spark-submit -m``-style or ``python -m quayside`` runs.

Examples::

    python -m quayside load-contacts --source s3a://landing/contacts/a/ \\
        --target crm.contacts --variant a --mode replace --on-error reject
    python -m quayside normalize-dates --source s3a://landing/txn/ \\
        --dest s3a://clean/txn/ --as-of 2027-01-01
    python -m quayside load --source s3a://landing/stock/ --target shop.stock \\
        --header sku,amount,note --types amount=bigint
    python -m quayside versions --table shop.stock --restore 3
    python -m quayside copy --source file:///data/in --dest s3a://bucket/lines/
    python -m quayside export --table crm.contacts --dest s3a://out/contacts/ --format csv
    python -m quayside hash --table crm.contacts --columns first_name,last_name,phone_no \\
        --target crm.contacts_hashed

Each command prints its counts as one JSON line. The Spark session comes
from the environment (``spark-submit`` settings or defaults).
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="quayside", description="Move and clean delimited text data with Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    c = sub.add_parser("load-contacts", help="load contact CSV lines into a typed table")
    c.add_argument("--source", required=True, help="landing folder of CSV files, or a captured line table")
    c.add_argument("--source-format", default="files", choices=["files", "line_records"])
    c.add_argument("--target", required=True)
    c.add_argument("--variant", default="a", choices=["a", "b"])
    c.add_argument("--mode", default="replace", choices=["replace", "append"])
    c.add_argument("--on-error", default="reject", choices=["reject", "fail"])
    c.add_argument("--quarantine")
    c.add_argument("--log-lines", action="store_true", help="log every raw line at info level")

    d = sub.add_parser("normalize-dates", help="rewrite the date field of transaction lines")
    d.add_argument("--date-field", default="4", help="which field holds the date, counted from 1; several as 4,5")
    d.add_argument("--source", required=True)
    d.add_argument("--source-format", default="files", choices=["files", "line_records"])
    d.add_argument("--dest", required=True)
    d.add_argument("--as-of", help="ISO date fixing the two-digit-year window (default: today)")
    d.add_argument("--on-error", default="reject", choices=["reject", "fail"])

    g = sub.add_parser("load", help="load comma-separated lines of any layout into a typed table")
    g.add_argument("--source", required=True)
    g.add_argument("--source-format", default="files", choices=["files", "line_records"])
    g.add_argument("--target", required=True)
    g.add_argument("--header", required=True, help="text of the header lines, which also names the columns")
    g.add_argument("--names", help="other column names, parted by commas")
    g.add_argument("--types", default="", help="types of columns that aren't text, such as id=bigint,day=date")
    g.add_argument("--mode", default="replace", choices=["replace", "append"])
    g.add_argument("--on-error", default="reject", choices=["reject", "fail"])
    g.add_argument("--quarantine")

    m = sub.add_parser("merge-contacts", help="bring a contact table up to date with landed contact lines")
    m.add_argument("--source", required=True, help="captured line table of both variants' landing folders")
    m.add_argument("--target", required=True)

    u = sub.add_parser("publish-months", help="publish landed transactions as a table with one folder per month")
    u.add_argument("--source", required=True, help="captured line table")
    u.add_argument("--target", required=True)
    u.add_argument("--as-of")

    v = sub.add_parser("versions", help="list a replaced table's versions, bring one back, or clear old ones out")
    v.add_argument("--table", required=True)
    v.add_argument("--restore", type=int, metavar="NUMBER")
    v.add_argument("--keep-last", type=int, metavar="N", help="drop all earlier versions but the N newest")

    t = sub.add_parser("load-transactions", help="load transaction lines into a typed table")
    t.add_argument("--source", required=True)
    t.add_argument("--source-format", default="files", choices=["files", "line_records"])
    t.add_argument("--target", required=True)
    t.add_argument("--as-of")

    k = sub.add_parser("copy", help="copy the lines of every file under a folder")
    k.add_argument("--source", required=True)
    k.add_argument("--dest", required=True)
    k.add_argument("--overwrite", action="store_true")

    e = sub.add_parser("export", help="export a table as CSV or JSON lines")
    e.add_argument("--table", required=True)
    e.add_argument("--dest", required=True)
    e.add_argument("--format", default="csv", choices=["csv", "json"])
    e.add_argument("--stem", help="name the files <stem>-SSSSS-of-NNNNN<suffix>")
    e.add_argument("--suffix", help="by default the format's own")
    e.add_argument("--num-shards", type=int, help="write exactly this many shard files")

    h = sub.add_parser("hash", help="replace columns of a table by hex SHA-256 digests")
    h.add_argument("--table", required=True)
    h.add_argument("--columns", required=True)
    h.add_argument("--target", required=True)
    h.add_argument("--min-width", type=int, default=32)

    sc = sub.add_parser("stream-contacts", help="append contact lines to a table as line records land")
    sc.add_argument("--source", required=True, help="landing folder of CSV files, or of line-record Parquet files")
    sc.add_argument("--source-format", default="files", choices=["files", "line_records"])
    sc.add_argument("--target", required=True)
    sc.add_argument("--checkpoint", required=True)
    sc.add_argument("--variant", default="a", choices=["a", "b"])
    sc.add_argument("--trigger", default="available_now", help="available_now, once, or an interval such as '1 minute'")

    sd = sub.add_parser("stream-dates", help="normalise transaction dates as line records land")
    sd.add_argument("--source", required=True, help="landing folder of text files, or of line-record Parquet files")
    sd.add_argument("--source-format", default="line_records", choices=["files", "line_records"])
    sd.add_argument("--dest", required=True)
    sd.add_argument("--checkpoint", required=True)
    sd.add_argument("--as-of", required=True)
    sd.add_argument("--trigger", default="available_now")

    sk = sub.add_parser("stream-copy", help="copy the lines of files as they land in a folder")
    sk.add_argument("--source", required=True)
    sk.add_argument("--dest", required=True)
    sk.add_argument("--checkpoint", required=True)
    sk.add_argument("--trigger", default="available_now")

    r = sub.add_parser("encrypt", help="encrypt columns of a table under the current RSA public key")
    r.add_argument("--table", required=True)
    r.add_argument("--columns", required=True)
    r.add_argument("--keys", required=True, help="key table (name or Parquet path) with the public key columns")
    r.add_argument("--target", required=True)
    return p


def _lines(spark: SparkSession, source: str, source_format: str):
    from quayside.sources.lines import read_line_records, read_lines

    return read_lines(spark, source) if source_format == "files" else read_line_records(spark, source)


def _table_or_path(spark: SparkSession, name: str):
    if "/" in name or ":" in name:
        return spark.read.parquet(name)
    return spark.table(name)


def run(argv: list[str], spark: SparkSession | None = None) -> dict:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"quayside-{args.command}").getOrCreate()
    if args.command == "load-contacts":
        from quayside.plans.contacts import load_contacts

        report = load_contacts(
            spark, args.source, args.target, variant=args.variant, mode=args.mode,
            on_error=args.on_error, quarantine=args.quarantine, source_format=args.source_format,
            log_lines=args.log_lines,
        )
        return {"target": report.target, "quarantine": report.quarantine, **report.counts}
    if args.command == "normalize-dates":
        from quayside.plans.transactions import normalize_date_fields, normalize_dates

        lines, places = _lines(spark, args.source, args.source_format), [int(n) - 1 for n in args.date_field.split(",")]
        if len(places) == 1:
            report = normalize_dates(spark, lines, args.dest, as_of=args.as_of, on_error=args.on_error, position=places[0])
        elif args.on_error == "fail":
            raise ValueError("--on-error fail takes a single --date-field")
        else:
            report = normalize_date_fields(spark, lines, args.dest, places, as_of=args.as_of)
        return {"destination": report.destination, "quarantine": report.quarantine, **report.counts}
    if args.command == "load":
        from quayside.plans.delimited import load_delimited

        types = dict(part.split("=", 1) for part in args.types.split(",") if part)
        report = load_delimited(
            spark, args.source, args.target, args.header, types, args.names.split(",") if args.names else None,
            source_format=args.source_format, mode=args.mode, on_error=args.on_error, quarantine=args.quarantine,
        )
        return {"target": report.target, "quarantine": report.quarantine, **report.counts}
    if args.command == "merge-contacts":
        from quayside.plans.contact_book import merge_contacts

        merge_contacts(spark, _lines(spark, args.source, "line_records"), args.target)
        return {"target": args.target, "rows": spark.table(args.target).count()}
    if args.command == "publish-months":
        from quayside.plans.monthly import publish_months
        from quayside.sinks.versions import describe

        publish_months(spark, _lines(spark, args.source, "line_records"), args.target, as_of=args.as_of)
        return {"target": args.target, "folder": describe(spark, args.target)["location"]}
    if args.command == "versions":
        from quayside.sinks.versions import clear_versions, restore_version, table_versions

        if args.restore is not None:
            restore_version(spark, args.table, args.restore)
        cleared = clear_versions(spark, args.table, keep_last=args.keep_last) if args.keep_last is not None else []
        return {"cleared": cleared, "versions": [{"number": v.number, "replaced_at": v.replaced_at, "table": v.table} for v in table_versions(spark, args.table)]}
    if args.command == "load-transactions":
        from quayside.plans.transactions import load_transactions

        result = load_transactions(spark, _lines(spark, args.source, args.source_format), args.target, as_of=args.as_of)
        return {"target": result["target"], "quarantine": result["quarantine"], **result["counts"]}
    if args.command == "copy":
        from quayside.plans.transfer import copy_text_files

        copy_text_files(spark, args.source, args.dest, mode="overwrite" if args.overwrite else "append")
        return {"destination": args.dest}
    if args.command == "export":
        from quayside.plans.transfer import export_table, export_table_shards

        df = spark.table(args.table)
        if args.stem:
            return {"files": export_table_shards(df, args.dest, args.stem, args.suffix, args.num_shards, args.format)}
        export_table(df, args.dest, args.format)
        return {"destination": args.dest}
    if args.command == "hash":
        from quayside.plans.protect import hash_columns
        from quayside.sinks.tables import replace_table

        df = hash_columns(spark.table(args.table), [c.strip() for c in args.columns.split(",")], args.min_width)
        replace_table(spark, df, args.target, df.schema)
        return {"target": args.target}
    if args.command in ("stream-contacts", "stream-dates", "stream-copy"):
        from quayside.sources.lines import stream_line_records
        from quayside.streaming.common import await_all

        if args.command == "stream-contacts":
            from quayside.streaming.contacts import stream_load_contacts

            if args.source_format == "files":
                from quayside.sources.landed_stream import stream_landed_lines

                lines, by_folder = stream_landed_lines(spark, args.source, f"{args.checkpoint.rstrip('/')}/landed-files"), False
            else:
                lines, by_folder = stream_line_records(spark, args.source), True
            queries = stream_load_contacts(
                spark, lines, args.target, args.checkpoint,
                variant=args.variant, trigger=args.trigger, filter_folder=by_folder,
            )
        elif args.command == "stream-dates" and args.source_format == "files":
            from quayside.streaming.files import stream_rewrite_files

            queries = [stream_rewrite_files(spark, args.source, args.dest, args.checkpoint, as_of=args.as_of, trigger=args.trigger)]
        elif args.command == "stream-dates":
            from quayside.streaming.transactions import stream_normalize_dates

            queries = stream_normalize_dates(
                spark, stream_line_records(spark, args.source), args.dest, args.checkpoint,
                as_of=args.as_of, trigger=args.trigger,
            )
        else:
            from quayside.streaming.copy import stream_copy_lines

            queries = [stream_copy_lines(spark, args.source, args.dest, args.checkpoint, trigger=args.trigger)]
        await_all(queries)
        return {"queries": [q.name or q.id for q in queries]}
    if args.command == "encrypt":
        from quayside.functions.rsa import current_public_key
        from quayside.plans.protect import encrypt_columns
        from quayside.sinks.tables import replace_table

        key = current_public_key(_table_or_path(spark, args.keys))
        df = encrypt_columns(spark.table(args.table), [c.strip() for c in args.columns.split(",")], key)
        replace_table(spark, df, args.target, df.schema)
        return {"target": args.target, "key_id": key.key_id}
    raise ValueError(args.command)


def main() -> None:
    print(json.dumps(run(sys.argv[1:]), default=str))


if __name__ == "__main__":
    main()
