"""Chat formatting: conversations as one training text each, with a loss mask.

    <turn user>
    first text<next/>second text of the same role</turn>
    <turn assistant>...</turn>

Turns are ordered by number, adjacent turns of one role share a block, and
control strings inside texts get a backslash after their ``<``, so that the
original turns can be read back from the formatted text.

Cases: a null text or role counts as empty. Turns with the same number are
ordered by role and text; repeated rows stay repeated turns. Rows without a
conversation id form one conversation with a null id. An empty table gives an
empty result. One conversation is one row of the result, so it must fit in a
task's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.stages import bind

CONTROL = r"(turn |/turn>|next/>)"


def escape(text: Column) -> Column:
    """``text`` with a backslash more in everything that reads as a control string."""
    return F.regexp_replace(text, r"<(\\*)" + CONTROL, r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)" + CONTROL, "<$1$2")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit(">"), F.lit("\\g"))


def _unescape_role(role: Column) -> Column:
    # Doubled backslashes are set aside first, so that "\\g" isn't read as an escaped ">".
    parts = F.transform(F.split(role, r"\\\\", -1), lambda x: F.replace(x, F.lit("\\g"), F.lit(">")))
    return F.array_join(parts, "\\")


def _segments(turns: Column, learn_from: str) -> Column:
    """The formatted text in pieces, each with its place in the loss mask."""

    def pieces(t: Column, i: Column) -> Column:
        opens = F.coalesce(F.get(turns, i - 1)["role"] != t["role"], F.lit(True))
        closes = F.coalesce(F.get(turns, i + 1)["role"] != t["role"], F.lit(True))
        head = F.when(opens, F.concat(F.lit("<turn "), _escape_role(t["role"]), F.lit(">\n"))).otherwise(F.lit("<next/>"))
        tail = F.when(closes, F.lit("</turn>\n")).otherwise(F.lit(""))
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("in_loss"))
        return F.array(part(head, F.lit(False)), part(escape(t["text"]), t["role"] == learn_from), part(tail, F.lit(False)))

    return F.flatten(F.transform(turns, pieces))


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``segments`` (text, in_loss) and ``formatted``, their concatenation."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    made = ordered.select("conv_id", F.explode(F.array(_segments(F.col("turns"), learn_from))).alias("segments"))
    return made.withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def read_turns(formatted: Column) -> Column:
    """The original turns (role, text) of a formatted conversation."""

    def of_block(block: Column) -> Column:
        role = _unescape_role(F.substring_index(F.substring(block, F.lit(7), F.length(block)), ">\n", 1))
        body = F.substring(block, F.length(F.substring_index(block, ">\n", 1)) + 3, F.length(block))
        return F.transform(F.split(body, "<next/>", -1), lambda x: F.struct(role.alias("role"), unescape(x).alias("text")))

    blocks = F.split(formatted, "</turn>\n", -1)
    return F.flatten(F.transform(F.filter(blocks, lambda b: b != ""), of_block))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text and loss mask."""
    made = format_conversations(turns)
    joined = lambda t: F.array_join(F.transform(t, lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: unescape(s["text"])), "")
    digest = lambda t: F.struct(F.size(t).cast("long").alias("n"), F.sha2(joined(t), 256).alias("sha"))
    of_loss = bind(loss, lambda x: F.struct(F.length(x).cast("long").alias("chars"), F.sha2(x, 256).alias("sha")))
    of_turns = bind(read_turns(F.col("formatted")), digest)
    read = made.select("conv_id", F.explode(F.array(F.struct(of_turns.alias("turns"), of_loss.alias("loss"), F.length("formatted").cast("long").alias("chars")))).alias("r"))
    return read.select(
        "conv_id",
        F.col("r.turns.n").alias("n_turns"),
        F.col("r.turns.sha").alias("turns_sha256"),
        F.col("r.loss.chars").alias("loss_chars"),
        F.col("r.loss.sha").alias("loss_sha256"),
        F.col("r.chars").alias("formatted_chars"),
    )
