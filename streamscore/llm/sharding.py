"""Cutting a corpus into shards with a k-d tree over its metadata.

The tree splits the corpus at the weighted median of its widest metadata
dimension (source, language or size), and each part again, until the leaves
hold the wanted number of bytes.  Shards are then equal in bytes and hold
documents that resemble each other.

Medians are found by counting: each pass sums bytes in the bins of a histogram
and looks closer at the bin that holds the median, for all nodes of a level at
once.  Rows are never sorted as a whole, and the driver sees one row per node.

Documents with equal texts stay in one shard.  Texts that are large against a
shard, their copies counted together, are dealt out first, the largest to the
emptiest shard, and the medians make up for them.  Only a text whose copies
fill more than a shard is spread over several.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamscore.sources.logs import read_table

SHARDS = 8
DIMENSIONS = ("source", "lang", "size")
_BINS = 4096
_LARGE = 200  # texts above this fraction of a shard are dealt out first
_TEXT = ["_bytes", "_crc", "_hash"]  # equal in equal texts only
_NODES = "node long, dimension int, low long, high long, below long, wanted double"


def text_bytes(text: str) -> Column:
    """Size of a row: the text in UTF-8 and one byte for its end; a null text has none."""
    return (F.coalesce(F.octet_length(F.col(text)), F.lit(0)) + 1).cast("long")


def text_crc32(text: str) -> Column:
    return F.crc32(F.coalesce(F.col(text), F.lit("")))


def _coordinate(name: str) -> Column:
    """A metadata value as a number below 65536: sizes by their logarithm, names by a hash, null as 0."""
    if name == "size":
        return F.floor(F.log2("_bytes") * 1024).cast("long")
    return F.when(F.col(name).isNull(), 0).otherwise(F.pmod(F.xxhash64(F.col(name)), F.lit(1 << 16)))


@dataclass
class _Node:
    """A part of the corpus that is to fill the shards from ``first`` up to ``end``."""

    first: int
    end: int
    dimension: int = 0
    low: int = 0
    high: int = 0
    below: int = 0
    wanted: float = 0.0

    @property
    def middle(self) -> int:
        return (self.first + self.end) // 2


def _find_medians(spark: SparkSession, texts: DataFrame, nodes: dict[int, _Node], room: list[float]) -> None:
    """Set each node's dimension, and ``low`` to the key that splits it in proportion to the room in its shards."""
    ranges = [f(F.col("at")[i]) for i in range(len(DIMENSIONS)) for f in (F.min, F.max)]
    for number, total, *ends in texts.groupBy("node").agg(F.sum("bytes"), *ranges).collect():
        node = nodes[number]
        widths = [b - a for a, b in zip(ends[::2], ends[1::2])]
        node.dimension = widths.index(max(widths))
        node.low, node.high = ends[2 * node.dimension] << 32, (ends[2 * node.dimension + 1] + 1) << 32
        free, left = sum(room[node.first : node.end]), sum(room[node.first : node.middle])
        node.wanted = total * (left / free if free else 0.5)
    key = F.shiftleft(F.col("at")[F.col("dimension")], 32) + F.col("tie")
    up_to = Window.partitionBy("node").orderBy("bin")
    while any(n.high - n.low > 1 for n in nodes.values()):
        step = max(math.ceil((n.high - n.low) / _BINS) for n in nodes.values())
        rows = [(k, n.dimension, n.low, n.high, n.below, n.wanted) for k, n in nodes.items()]
        bins = (
            texts.join(F.broadcast(spark.createDataFrame(rows, _NODES)), "node")  # a row per node
            .where((key >= F.col("low")) & (key < F.col("high")))
            .groupBy("node", "low", "below", "wanted", F.floor((key - F.col("low")) / step).alias("bin"))
            .agg(F.sum("bytes").alias("bytes"))
            .withColumn("to", F.col("below") + F.sum("bytes").over(up_to))
        )
        found = bins.where((F.col("to") >= F.col("wanted")) & (F.col("to") - F.col("bytes") < F.col("wanted")))
        medians = {r["node"]: r for r in found.collect()}
        for number, node in nodes.items():
            if number not in medians:  # nothing is wanted on the left
                node.high = node.low
                continue
            r = medians[number]
            node.low += r["bin"] * step
            node.high, node.below = min(node.low + step, node.high), r["to"] - r["bytes"]
            if step == 1:  # the text at the median goes to the side that comes out nearer
                node.low += r["to"] - node.wanted < node.wanted - node.below
                node.high = node.low


def shard_documents(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shards: int | None = SHARDS, target_bytes: int | None = None
) -> DataFrame:
    """``docs`` with the column ``shard``, from 0.

    Give the number of shards, or ``target_bytes`` for as many as that size
    asks for.  ``docs`` needs the columns ``source`` and ``lang``; nulls there
    are values like any other, and a null text counts as an empty one.  A
    column of ``docs`` named ``shard`` is replaced.  No rows give no rows.
    """
    spark = docs.sparkSession
    keyed = docs.drop("shard").withColumns(
        {"_bytes": text_bytes(text), "_crc": text_crc32(text), "_hash": F.xxhash64(F.coalesce(F.col(text), F.lit("")))}
    )
    texts = (
        keyed.groupBy(*_TEXT)
        .agg(F.sum("_bytes").alias("bytes"), *[F.min(_coordinate(d)).alias(f"_{i}") for i, d in enumerate(DIMENSIONS)])
        .select(
            *_TEXT,
            "bytes",
            F.array(*[f"_{i}" for i in range(len(DIMENSIONS))]).alias("at"),
            F.shiftrightunsigned("_hash", 32).alias("tie"),
        )
        .checkpoint()
    )
    total = texts.agg(F.sum("bytes")).first()[0] or 0
    shards = math.ceil(total / target_bytes) or 1 if target_bytes else shards
    share = total / shards

    room = [share] * shards
    dealt = []
    large = F.col("bytes") > share / _LARGE  # at most 200 for each shard
    for r in texts.where(large).orderBy(F.desc("bytes"), *_TEXT).collect():
        parts = max(1, math.ceil(2 * r["bytes"] / share)) if r["bytes"] > share else 1
        into = []
        for _ in range(parts):
            into.append(room.index(max(room)))
            room[into[-1]] -= r["bytes"] / parts
        dealt.append((*[r[c] for c in _TEXT], into))
    room = [max(r, 0.0) for r in room]

    rest = texts.where(~large).withColumn("node", F.lit(0).cast("long"))
    nodes = {0: _Node(0, shards)}
    while any(n.end - n.first > 1 for n in nodes.values()):
        split = {k: n for k, n in nodes.items() if n.end - n.first > 1}
        _find_medians(spark, rest.where(F.col("node").isin(*split)) if len(split) < len(nodes) else rest, split, room)
        rows = [(k, n.dimension, n.low, n.middle) for k, n in split.items()]
        cuts = spark.createDataFrame(rows, "node long, dimension int, cut long, middle long")
        key = F.shiftleft(F.col("at")[F.col("dimension")], 32) + F.col("tie")
        side = F.when(key >= F.col("cut"), F.col("middle")).otherwise(F.col("node"))  # a node's number is its first shard
        rest = rest.join(F.broadcast(cuts), "node", "left").withColumn("node", side).drop("dimension", "cut", "middle")
        halves = [_Node(*ends) for n in split.values() for ends in ((n.first, n.middle), (n.middle, n.end))]
        nodes = {k: n for k, n in nodes.items() if k not in split} | {n.first: n for n in halves}

    dealt_type = "_bytes long, _crc long, _hash long, _into array<int>"
    by_text = keyed.join(F.broadcast(spark.createDataFrame(dealt, dealt_type)), _TEXT, "left")
    one_of = F.col("_into")[F.pmod(F.xxhash64(F.col(id)), F.size("_into")).cast("int")]
    first = by_text.where(F.col("_into").isNotNull()).withColumn("shard", one_of)
    others = by_text.where(F.col("_into").isNull()).join(
        rest.select(*_TEXT, F.col("node").cast("int").alias("shard")), _TEXT
    )
    columns = [c for c in docs.columns if c != "shard"]
    return first.select(*columns, "shard").union(others.select(*columns, "shard"))


def with_slots(sharded: DataFrame, id: str = "doc_id") -> DataFrame:
    """``sharded`` with each row's ``slot`` in its shard, from 0 without gaps.

    Rows are numbered within small groups of a shard, which begin where the
    groups before them end.  ``sharded`` is read twice.
    """
    grouped = sharded.withColumn("_group", F.pmod(F.xxhash64(F.col(id)), F.lit(_BINS)))
    sizes = grouped.groupBy("shard", "_group").agg(F.count("*").alias("_n"))
    start = F.sum("_n").over(Window.partitionBy("shard").orderBy("_group")) - F.col("_n")
    starts = sizes.select("shard", "_group", start.alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_group").orderBy(id))
    return (
        grouped.withColumn("_place", place)
        .join(starts, ["shard", "_group"])
        .withColumn("slot", (F.col("_start") + F.col("_place") - 1).cast("long"))
        .drop("_group", "_place", "_start")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal size.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``; the
    shards are equal in bytes, and adding one would move documents between all
    of them, so ``grown_shard`` is null.
    """
    sharded = shard_documents(read_table(spark, folder, "documents")).select(
        "doc_id", text_bytes("text").alias("size"), text_crc32("text").alias("text_crc32"), "shard"
    )
    return with_slots(sharded.checkpoint()).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
