"""Session settings and the shared working folder.

All times in this package are UTC.  ``use_utc`` pins the session time zone so
that formatting, day and hour truncation and window bounds do not depend on
where the driver runs.

Streaming checkpoints, sink folders and staged rewrites live under the shared
folder that the cluster names in ``spark.checkpoint.dir``; a folder on one
machine's local disk would not survive the loss of that machine.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC and enable adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir`` (or the folder given to
    ``SparkContext.setCheckpointDir``).  A session without either works in its
    warehouse, ``spark.sql.warehouse.dir``, which is shared like the tables in
    it, and checkpoints there too.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_streamscore")
    return sc.getCheckpointDir().rstrip("/")


_runs: list[str] = []


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one job run."""
    _runs.append(f"{shared_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}")
    return _runs[-1]


def lasting_dir(spark: SparkSession, name: str, source: str) -> str:
    """A folder under the shared folder that every run of the job ``name`` on ``source`` uses."""
    return f"{shared_dir(spark)}/{name}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on whatever storage Spark reads."""
    sc = spark.sparkContext
    found = sc._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(sc._jsc.hadoopConfiguration()).exists(found)


def remove_runs(spark: SparkSession) -> None:
    """Delete the folders that :func:`run_dir` has named in this process.

    For callers that are done with all results: those read from these folders
    can't be used afterwards.
    """
    sc = spark.sparkContext
    while _runs:
        folder = sc._jvm.org.apache.hadoop.fs.Path(_runs.pop())
        folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)


def written_once(result: DataFrame) -> DataFrame:
    """The rows, computed now and kept in the shared folder.

    For results that must not be computed again on each use, such as paid
    model calls.
    """
    folder = f"{run_dir(result.sparkSession, 'result')}/rows"
    result.write.parquet(folder)
    return result.sparkSession.read.parquet(folder)
