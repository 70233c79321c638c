"""Mixing sources to target weights.

Large sources drown small ones.  Temperature mixing raises each source's share
of the tokens to a power between 0 (all sources equal) and 1 (as they are) and
normalises the results to weights.  The power is found by bisection: the
flattest mix that repeats no source too often, or the one with a wanted
entropy.

The weights are then realised in tokens.  Each source has a fixed random order
of its documents, made of blocks.  The order is gone through as often as the
source's weight asks, and the last pass ends where the source's budget is
spent.  Only the block in which it ends is ordered row by row, so no source,
however large, is sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamscore.sources.logs import read_table

MAX_REPEATS = 2.0
_BLOCK_BITS = 16
_SPLITS = 16  # each pass over the shares narrows the exponent to a sixteenth
_PASSES = 5
_FEW_SOURCES = 100_000


def token_count(text: str) -> Column:
    """Words of the text; at least one, so that every document has a size."""
    words = F.regexp_count(F.col(text), F.lit(r"\S+"))
    return F.greatest(F.coalesce(words, F.lit(0)), F.lit(1)).cast("long")


def _entropy(exponent: float) -> Column:
    """Entropy in nats of the shares raised to a power and normalised."""
    raised = F.pow("share", F.lit(exponent))
    return F.log(F.sum(raised)) - exponent * F.sum(raised * F.log("share")) / F.sum(raised)


def _repeats(exponent: float) -> Column:
    """How often the most repeated source is used when every document is used at least once."""
    rise = F.pow("share", F.lit(exponent - 1))
    return F.max(rise) / F.min(rise)


def find_exponent(shares: DataFrame, max_repeats: float | None, entropy: float | None) -> float:
    """The power for the column ``share``: the least one in [0, 1] that keeps to the limit.

    With ``max_repeats``, no source is used more often than that while every
    document is used.  With ``entropy``, the mix has that entropy, or the
    nearest that a power in this range reaches.
    """
    if (max_repeats is None) == (entropy is None):
        raise ValueError("give either max_repeats or entropy")
    measure, limit = (_repeats, max_repeats) if entropy is None else (_entropy, entropy)
    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        tried = [low + (high - low) * i / _SPLITS for i in range(_SPLITS)]
        measured = shares.agg(*[measure(a).alias(f"m{i}") for i, a in enumerate(tried)]).first()
        met = [a for a, m in zip(tried, measured) if m is not None and m <= limit]
        if met and met[0] == low:
            return low
        high = met[0] if met else high
        low = high - (tried[1] - tried[0])
    return high


def mix_sources(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    max_repeats: float | None = MAX_REPEATS,
    entropy: float | None = None,
    budget: int | None = None,
) -> DataFrame:
    """``docs`` with each row as often as the mix uses it, and the column ``repeats``.

    ``budget`` is the size of the mix in tokens.  Without one, the mix is the
    smallest that uses every document at least once, so nothing is lost and
    small sources are repeated.  With one, large sources may lose documents.
    A source's last document may exceed its budget.

    Rows without a source form a source of their own.  Rows with the same id
    are taken or left together.  Sources with equal shares get equal weights.
    A column of ``docs`` named ``repeats`` is replaced.  No rows give no rows.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    place = F.xxhash64(F.lit("order"), F.col(id))
    block = F.shiftright(place, 64 - _BLOCK_BITS)
    sized = docs.select(
        group.alias("group"), place.alias("place"), block.alias("block"), token_count(text).alias("tokens")
    )
    blocks = sized.groupBy("group", "block").agg(F.sum("tokens").alias("tokens")).checkpoint()
    everything = F.sum("total").over(Window.partitionBy())  # one row per source
    shares = blocks.groupBy("group").agg(F.sum("tokens").alias("total")).withColumn("share", F.col("total") / everything)
    exponent = find_exponent(shares, max_repeats, entropy)

    rise = F.pow("share", F.lit(exponent - 1))
    if budget is None:
        uses = rise / F.min(rise).over(Window.partitionBy())
    else:
        uses = rise / F.sum(rise * F.col("share")).over(Window.partitionBy()) * budget / everything
    # whole passes through the source, and the tokens that its last pass takes
    budgets = shares.withColumn("uses", uses).select(
        "group",
        F.floor("uses").alias("passes"),
        F.round((F.col("uses") - F.floor("uses")) * F.col("total")).cast("long").alias("rest"),
    )
    before = F.sum("tokens").over(Window.partitionBy("group").orderBy("block")) - F.col("tokens")
    last_blocks = (
        blocks.withColumn("before", before)
        .join(budgets, "group")
        .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("tokens")))
        .select("group", "block", (F.col("rest") - F.col("before")).alias("left"))
    )
    in_block = Window.partitionBy("group", "block").orderBy("place")
    spent = F.sum("tokens").over(in_block) - F.col("tokens")
    last_places = (
        sized.join(last_blocks, ["group", "block"])
        .groupBy("group", "block", "place", "left")  # rows with one id are one step
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("spent", spent)
        .where(F.col("spent") < F.col("left"))
        .groupBy("group")
        .agg(F.max("place").alias("last_place"))
    )
    plan = budgets.join(last_places, "group", "left").select(
        F.col("group").alias("_group"), F.col("passes").alias("_passes"), F.col("last_place").alias("_last")
    )
    if blocks.select("group").distinct().count() <= _FEW_SOURCES:
        plan = F.broadcast(plan)  # a row per source
    times = F.col("_passes") + F.coalesce(place <= F.col("_last"), F.lit(False)).cast("long")
    used = docs.drop("repeats").withColumn("_group", group).join(plan, "_group").withColumn("repeats", times)
    return (
        used.where(F.col("repeats") > 0)
        .withColumn("_pass", F.explode(F.sequence(F.lit(1), F.col("repeats"))))
        .drop("_group", "_passes", "_last", "_pass")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents that repeats no source more than twice, one row for each use.

    Returns ``doc_id, source, repeats``.
    """
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs).select("doc_id", "source", "repeats")


def balanced(docs: DataFrame) -> DataFrame:
    """Documents with small sources repeated up to twice, with their columns unchanged."""
    return mix_sources(docs).select(*docs.columns)
