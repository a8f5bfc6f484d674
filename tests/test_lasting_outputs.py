"""Logs and models outlast the application that wrote them."""

import datetime as dt
from types import SimpleNamespace

from churnlens.session import output_path, work_path
from churnlens.sources import append_metrics


def test_a_later_application_finds_the_log_of_an_earlier_one(spark, scratch_dir):
    before = spark.sparkContext.getCheckpointDir().rpartition("/")[0]
    try:
        seen = []
        for day in (1, 8):
            spark.sparkContext.setCheckpointDir(scratch_dir)  # makes a new folder in there, as a new application does
            seen.append(work_path(spark, "x"))
            row = spark.createDataFrame([(0.5,)], "auc double").selectExpr("auc", f"DATE'2025-09-0{day}' AS snapshot")
            append_metrics(row, output_path(spark, "metrics_log", "data"))
        log = spark.read.parquet(output_path(spark, "metrics_log", "data"))
        assert {r.snapshot for r in log.collect()} == {dt.date(2025, 9, 1), dt.date(2025, 9, 8)}
        assert seen[0] != seen[1]
    finally:
        spark.sparkContext.setCheckpointDir(before)


def test_the_output_folder_can_be_set():
    conf = {"spark.churnlens.output.dir": "s3://lake/out/"}
    assert output_path(SimpleNamespace(conf=conf), "log") == "s3://lake/out/churnlens/log"
