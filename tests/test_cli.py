from streamscore.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(jobs()) >= 60
    assert all(len(line.split(None, 1)) == 2 for line in listed)


def test_runs_a_job_and_writes_it(spark, tiny, tmp_path):
    out = tmp_path / "hours"
    assert main(["window_avg_hour", tiny, "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == spark.read.parquet(str(out)).select("window_start").distinct().count() > 0
