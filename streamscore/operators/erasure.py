"""Cutting the records of posts that were taken down out of archive lines.

``lines`` are archive lines ``object_key, line_no, line``, one row for each line
of a file; ``ids`` has the ids to remove in the column ``id``.  Both may be of
any size: they only meet in joins on the id.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamscore.functions.json import json_fields
from streamscore.operators.maintenance import json_objects

PLACE = ["object_key", "line_no"]
_PIECES = 50_000


def object_ids(lines: DataFrame) -> DataFrame:
    """The id of each JSON object of the lines that has one: ``object_key, line_no, position, id``."""
    placed = lines.select(*PLACE, F.posexplode(json_objects()["objects"]).alias("position", "record"))
    return json_fields(placed, "record", {"id": "string"}, keep=[*PLACE, "position"]).where(F.col("id").isNotNull())


def _pieces(rests: DataFrame, lengths: list[int]) -> DataFrame:
    """Every piece of each ``rest`` that is as long as one of ``lengths``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, number, rest in batch.itertuples(index=False):
                for length in lengths:
                    for start in range(len(rest) - length + 1):
                        found.append((key, number, rest[start : start + length]))
                        if len(found) == _PIECES:
                            yield pd.DataFrame(found, columns=[*PLACE, "id"])
                            found = []
            yield pd.DataFrame(found, columns=[*PLACE, "id"])

    kinds = {f.name: f.dataType.simpleString() for f in rests.schema}
    return rests.mapInPandas(cut, f"object_key {kinds['object_key']}, line_no {kinds['line_no']}, id string")


def erased_lines(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """The lines that change, after the cuts; a line may end up empty.

    An object with one of the ids goes from its first to its last brace.  Text
    after the last object, such as a record that was cut short, goes entirely if
    it contains one of the ids.  All else stays as it is, so a second run finds
    nothing to do.  Null ids are ignored, and so is an empty id in such text.
    """
    ids = ids.select("id").where(F.col("id").isNotNull()).distinct()
    objects = object_ids(lines).join(ids, "id", "left_semi").select(*PLACE, "position")
    lengths = ids.agg(F.collect_set(F.length("id"))).first()[0]
    rests = lines.select(*PLACE, json_objects()["rest"].alias("rest")).where(F.col("rest") != "")
    cut_short = _pieces(rests, [n for n in lengths if n]).join(ids, "id", "left_semi")
    cuts = objects.unionByName(cut_short.select(*PLACE, F.lit(-1).alias("position")))
    cuts = cuts.groupBy(*PLACE).agg(F.collect_set("position").alias("cuts"))
    read = lines.join(cuts, PLACE).withColumn("read", json_objects())

    def kept(record, position):
        gap = F.element_at("read.gaps", position + 1)
        return F.concat(gap, F.when(F.array_contains("cuts", position), "").otherwise(record))

    rest = F.when(F.array_contains("cuts", F.lit(-1)), "").otherwise(F.col("read.rest"))
    return read.select(*PLACE, F.concat(F.array_join(F.transform("read.objects", kept), ""), rest).alias("line"))
