import pytest

from streamscore import session
from streamscore.session import remove_runs, run_dir, shared_dir, written_once


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, values, checkpoint=None):
        self.master = master
        self._conf = _Conf(values)
        self._checkpoint = checkpoint

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self._checkpoint

    def setCheckpointDir(self, folder):
        self._checkpoint = folder


class _Session:
    def __init__(self, context, conf=None):
        self.sparkContext = context
        self.conf = conf


def test_uses_the_configured_shared_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second and first.startswith(configured.rstrip("/"))


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_without_a_setting_the_warehouse_is_used(master):
    found = _Session(_Context(master, {}), {"spark.sql.warehouse.dir": "s3a://bucket/tables/"})
    assert shared_dir(found) == "s3a://bucket/tables/_streamscore"


def test_finished_runs_can_be_removed(spark, monkeypatch):
    monkeypatch.setattr(session, "_runs", [])  # other tests still use theirs
    kept = f"{shared_dir(spark)}/runs/kept"
    result = written_once(spark.range(3))
    result.write.mode("overwrite").parquet(kept)
    remove_runs(spark)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(result.inputFiles()[0])
    assert spark.read.parquet(kept).count() == 3


def test_a_cluster_setting_is_read_not_replaced():
    found = _Session(_Context("k8s://example", {"spark.checkpoint.dir": "s3a://bucket/cp/"}))
    assert shared_dir(found) == "s3a://bucket/cp"
