"""Protecting personal columns of contact tables.

Hashing replaces a value by its hex SHA-256 digest (see
``quayside.functions.digests``): deterministic, so equal values still join,
but unsalted. Encryption replaces a value by RSA PKCS#1 v1.5 ciphertext
under the current public key of a key table; only the public columns of
that table are read. Numbers are hashed or encrypted as their decimal text.
Both are row-local projections: no shuffle, and only encryption leaves the
JVM (Arrow batches to a pandas UDF).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.digests import hex_digest, sha256_bytes
from quayside.functions.rsa import PublicKey, current_public_key, random_keys, rsa_encrypt
from quayside.session import new_work_dir, unique_name
from quayside.sinks.files import read_csv_export, read_json_export, write_csv, write_json
from quayside.sinks.tables import replace_table
from quayside.sources.landing import landing_table

CONTACT_BOOK_SCHEMA = T.StructType(
    [
        T.StructField("first_name", T.StringType()),
        T.StructField("second_name", T.StringType()),
        T.StructField("number", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

HASHED_CONTACT_SCHEMA = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in CONTACT_BOOK_SCHEMA.fields]
)

ENCRYPTED_CONTACT_SCHEMA = T.StructType(
    [
        T.StructField("first_name", T.StringType()),
        T.StructField("second_name_enc", T.BinaryType()),
        T.StructField("number_enc", T.BinaryType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("key_id", T.LongType()),
    ]
)


def _as_text(df: DataFrame, name: str):
    col = F.col(name)
    return col if isinstance(df.schema[name].dataType, T.StringType) else col.cast("string")


def _named(df: DataFrame, columns: list[str]) -> set[str]:
    """The columns of ``df`` that ``columns`` name, by the session's rule on letter case.

    An unknown name is an error: ignoring it would leave a column in clear text.
    """
    exact = df.sparkSession.conf.get("spark.sql.caseSensitive", "false") == "true"
    plain = (lambda c: c) if exact else str.lower
    own = {plain(c): c for c in df.columns}
    unknown = [c for c in columns if plain(c) not in own]
    if unknown:
        raise ValueError(f"no such columns: {unknown}; the table has {df.columns}")
    return {own[plain(c)] for c in columns}


def hash_columns(df: DataFrame, columns: list[str], min_width: int = 32) -> DataFrame:
    """``df`` with each of ``columns`` replaced by its hex digest (NULL stays NULL)."""
    columns = _named(df, columns)
    return df.select(*[hex_digest(_as_text(df, c), min_width).alias(c) if c in columns else F.col(c) for c in df.columns])


def sha256_columns(df: DataFrame, columns: list[str], suffix: str = "_sha") -> DataFrame:
    """``df`` with 32-byte digests of ``columns`` as ``<column><suffix>`` in their place."""
    columns = _named(df, columns)
    return df.select(*[sha256_bytes(_as_text(df, c)).alias(c + suffix) if c in columns else F.col(c) for c in df.columns])


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin the rows of a batch over the shuffle partitions, for CPU-heavy work per row.

    The shuffle costs little beside the work. Streams are left as they are.
    """
    if df.isStreaming:
        return df
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def encrypt_columns(df: DataFrame, columns: list[str], key: PublicKey, suffix: str = "_enc", key_col: str | None = "key_id") -> DataFrame:
    """``df`` with RSA ciphertexts of ``columns`` as ``<column><suffix>`` in their place."""
    columns = _named(df, columns)
    df = spread_for_cpu(df)
    cols = [rsa_encrypt(_as_text(df, c), key).alias(c + suffix) if c in columns else F.col(c) for c in df.columns]
    if key_col:
        cols.append(F.lit(key.key_id).cast("bigint").alias(key_col))
    return df.select(*cols)


def encrypt_contents(files: DataFrame, key: PublicKey) -> DataFrame:
    """``files`` (``file_path``, ``content``) with contents that only the holder of the private key can read.

    RSA takes a few hundred bytes at most, so every file gets a random 256-bit
    key of its own. ``content_enc`` is the content under that key by AES-GCM:
    nonce, ciphertext, tag. ``key_enc`` is the file's key under ``key``. Neither
    content nor file keys are written in clear; where tasks may spill, Spark's
    ``spark.io.encryption.enabled`` protects what they leave on local disks.
    """
    keyed = files.select("file_path", "content", random_keys(F.col("file_path"), key).alias("__key"))
    return keyed.select(
        "file_path",
        F.lit(key.key_id).cast("bigint").alias("key_id"),
        F.col("__key.key_enc").alias("key_enc"),
        F.aes_encrypt("content", "__key.secret", F.lit("GCM")).alias("content_enc"),
    )


# Entry points over a landing-zone table folder ---------------------------------------


def contact_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_table(spark, tables_dir, "contact_book")


def _current_key(spark: SparkSession, tables_dir: str) -> PublicKey:
    return current_public_key(landing_table(spark, tables_dir, "cipher_keys"))


def contact_name_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """32-byte SHA-256 of first and second names; the number passes through."""
    book = contact_book(spark, tables_dir).select("first_name", "second_name", "number")
    return sha256_columns(book, ["first_name", "second_name"])


def encrypt_first_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First names encrypted under the current public key; the number passes through."""
    key = _current_key(spark, tables_dir)
    book = contact_book(spark, tables_dir).select("first_name", "number")
    return encrypt_columns(book, ["first_name"], key, key_col=None)


def hash_contact_columns(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Names and phone replaced by hex digests and saved as a table (replacing it)."""
    target = target or unique_name("contacts_hashed")
    hashed = hash_columns(contact_book(spark, tables_dir), ["first_name", "second_name", "number"])
    replace_table(spark, hashed, target, HASHED_CONTACT_SCHEMA)
    return spark.table(target)


def encrypt_contact_columns(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Surname and phone encrypted under the current key and saved as a table."""
    target = target or unique_name("contacts_encrypted")
    key = _current_key(spark, tables_dir)
    enc = encrypt_columns(contact_book(spark, tables_dir), ["second_name", "number"], key)
    replace_table(spark, enc, target, ENCRYPTED_CONTACT_SCHEMA)
    return spark.table(target)


def export_hashed_contacts(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Hashed contacts exported as CSV files; returns the files read back."""
    dest = dest or new_work_dir(spark, "contacts-hashed-csv")
    hashed = hash_columns(contact_book(spark, tables_dir), ["first_name", "second_name", "number"])
    write_csv(hashed, dest)
    return read_csv_export(spark, dest, HASHED_CONTACT_SCHEMA)


def export_encrypted_contacts(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Encrypted contacts exported as JSON lines (base64 ciphertext); read back."""
    dest = dest or new_work_dir(spark, "contacts-encrypted-json")
    key = _current_key(spark, tables_dir)
    write_json(encrypt_columns(contact_book(spark, tables_dir), ["second_name", "number"], key), dest)
    return read_json_export(spark, dest, ENCRYPTED_CONTACT_SCHEMA)


def export_encrypted_contacts_csv(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Encrypted contacts exported as CSV files with base64 ciphertext, for readers without JSON; read back."""
    dest = dest or new_work_dir(spark, "contacts-encrypted-csv")
    encrypted = encrypt_columns(contact_book(spark, tables_dir), ["second_name", "number"], _current_key(spark, tables_dir))
    as_text = encrypted.withColumns({c: F.base64(c) for c in ("second_name_enc", "number_enc")})
    write_csv(as_text, dest)
    return read_csv_export(spark, dest, as_text.schema)


def encrypt_files(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Whole landed files encrypted for transfer, as Parquet rows in ``dest``; read back."""
    dest = dest or new_work_dir(spark, "encrypted-files")
    encrypt_contents(landing_table(spark, tables_dir, "raw_files"), _current_key(spark, tables_dir)).write.parquet(dest)
    return spark.read.parquet(dest)


# DuckDB statements of what the digest queries return.
NAME_DIGESTS_SQL = """
SELECT unhex(sha256(first_name)) AS first_name_sha, unhex(sha256(second_name)) AS second_name_sha, number
FROM contact_book
"""

HASHED_CONTACTS_SQL = """
SELECT regexp_replace(sha256(first_name), '^0{1,32}', '') AS first_name,
       regexp_replace(sha256(second_name), '^0{1,32}', '') AS second_name,
       regexp_replace(sha256(CAST(number AS VARCHAR)), '^0{1,32}', '') AS number,
       city, state, country
FROM contact_book
"""
