"""Format conversations as training text with a loss mask.

Turns are put in order, and neighbours of one role share a block:

    <turn>user<text>first text<part>second text</turn>

Inside roles and texts a backslash becomes ``\\b`` and ``<`` becomes ``\\l``.  So
``<`` appears in marks only, and the turns can be read back exactly.  The loss
mask lists the spans of assistant texts, without marks.

Defined cases: a null text or role counts as empty; turns without a number come
last, those with one number are ordered by role and text, and repeated rows are repeated turns; an empty table
gives no conversations; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, PART, END = "<turn>", "<text>", "<part>", "</turn>\n"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """conv_id, formatted, and loss_spans: (start, length) in code points, from 0."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    first, last = (F.coalesce(f("role").over(order) != F.col("role"), F.lit(True)) for f in (F.lag, F.lead))
    head = F.when(first, F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT))).otherwise(PART)
    body, tail = escaped(F.col("text")), F.when(last, F.lit(END)).otherwise("")
    rows = rows.select("conv_id", "role", F.row_number().over(order).alias("place"), head.alias("head"), body.alias("body"), tail.alias("tail"))
    rows = rows.withColumn("piece", F.concat("head", "body", "tail")).withColumn("length", F.char_length("body"))
    before = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.char_length("piece")).over(before), F.lit(0)) + F.char_length("head")
    rows = rows.withColumn("start", start.cast("int"))
    piece = F.struct("place", "piece", "start", "length", (F.col("role") == learned_role).alias("learned"))
    pieces = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(piece)).alias("pieces"))
    learned = F.filter("pieces", lambda p: p["learned"])
    return pieces.select(
        "conv_id",
        F.array_join("pieces.piece", "").alias("formatted"),
        F.transform(learned, lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length"))).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    blocks = F.filter(F.split(formatted, END), lambda b: b != "")
    texts = lambda b: F.split(F.substring_index(b, TEXT, -1), PART)
    role = lambda b: unescaped(F.substring_index(F.substring_index(b, TEXT, 1), TURN, -1))
    return F.flatten(F.transform(blocks, lambda b: F.transform(texts(b), lambda t: F.struct(role(b).alias("role"), unescaped(t).alias("text")))))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return unescaped(F.array_join(F.transform(spans, lambda s: F.substring(formatted, s["start"] + 1, s["length"])), ""))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of each conversation, all read back from its formatted text."""
    turns = F.transform(F.col("turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
