"""Asking a paid model once for each text, also when tasks or whole jobs break off.

The answers live in a folder on shared storage.  Each task asks for a few texts
at the same time.  It notes them in ``asked`` before it sends the requests, and
saves the replies in ``answered`` before it asks for the next ones.  So:

* a task that is tried again skips what its earlier attempt has saved, as it
  reads the same rows in the same order;
* a job that is started again asks only for texts without a saved reply;
* no more than the requests under way at a break are sent twice.

Speculative execution would run two attempts side by side, so leave
``spark.speculation`` off for these jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.functions import format_iso_seconds_z, parse_score
from streamscore.operators.scoring import build_prompt
from streamscore.session import exists, written_once

ASKED_DDL = "text STRING"
ANSWERED_DDL = "text STRING, completion STRING, finished_at TIMESTAMP"


def _save(files: FileSystem, folder: str, name: str, rows: list[dict]) -> None:
    """Write JSON lines to a file that appears only when it is complete."""
    partial = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(partial) as out:
        out.write("".join(json.dumps(row) + "\n" for row in rows).encode())
    files.move(partial, f"{folder}/{name}")


def ask_in_portions(
    batches: Iterable[pd.DataFrame], folder: str, task: str, backend_factory, at_once: int
) -> Iterator[pd.DataFrame]:
    """Ask for every ``text`` with its ``prompt``, ``at_once`` together; yield how many each portion asked for.

    ``task`` names the rows: a later call with the same name and rows skips the
    portions that are saved.  A request that fails is answered with null.
    """
    files, root = FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))
    asked, answered = f"{root}/asked", f"{root}/answered"
    for place in (asked, answered):
        files.create_dir(place, recursive=True)
    backend, portion = backend_factory(), 0

    def ask(row) -> dict:
        try:
            reply = backend.complete(row.prompt)
        except Exception:
            reply = None
        return {"text": row.text, "completion": reply, "finished_at": dt.datetime.now(dt.timezone.utc).isoformat()}

    try:
        with ThreadPoolExecutor(at_once) as pool:
            for batch in batches:
                rows = list(batch.itertuples(index=False))
                for start in range(0, len(rows), at_once):
                    due, portion = rows[start : start + at_once], portion + 1
                    name = f"{task}-{portion}.json"
                    if files.get_file_info(f"{answered}/{name}").type != FileType.NotFound:
                        continue
                    _save(files, asked, f"{task}-{portion}-{uuid.uuid4().hex}.json", [{"text": row.text} for row in due])
                    _save(files, answered, name, list(pool.map(ask, due)))
                    yield pd.DataFrame({"asked": [len(due)]})
    finally:
        backend.close()


def _saved(spark: SparkSession, folder: str, ddl: str) -> DataFrame:
    return spark.read.schema(ddl).json(folder) if exists(spark, folder) else spark.createDataFrame([], ddl)


def saved_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The score of each text answered so far: ``text, sentiment, processed_timestamp``.

    A reply that is not one plain number, or none at all, scores 0.0.
    """
    answers = _saved(spark, f"{folder}/answered", ANSWERED_DDL).dropDuplicates(["text"])
    stamp = format_iso_seconds_z(F.col("finished_at"))
    return answers.select("text", parse_score("completion").alias("sentiment"), stamp.alias("processed_timestamp"))


def requests_per_text(spark: SparkSession, folder: str) -> DataFrame:
    """How often the model was asked for each text, over all runs: ``text, calls``."""
    return _saved(spark, f"{folder}/asked", ASKED_DDL).groupBy("text").agg(F.count(F.lit(1)).alias("calls"))


def answer_texts(
    texts: DataFrame, folder: str, backend_factory, at_once: int = 64, spread: int | None = None
) -> None:
    """Ask for each distinct ``text`` that has no saved reply in ``folder`` yet; null texts are left out.

    ``at_once`` bounds the requests under way per task, ``spread`` sets the number
    of files that the open texts are dealt to, and so the tasks that can ask.
    """
    spark = texts.sparkSession
    known = _saved(spark, f"{folder}/answered", ANSWERED_DDL).select("text")
    due = texts.select("text").where(F.col("text").isNotNull()).distinct().join(known, "text", "left_anti")
    due = written_once(due.repartition(spread) if spread else due)
    run = uuid.uuid4().hex[:12]

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = f"{run}-{TaskContext.get().partitionId()}"
        return ask_in_portions(batches, folder, task, backend_factory, at_once)

    prompts = due.select("text", build_prompt("text").alias("prompt"))
    prompts.mapInPandas(ask, "asked LONG").write.format("noop").mode("overwrite").save()
