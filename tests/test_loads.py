"""Loads: bulk copy, restart after a stop, yearly increments, atomic upsert."""

import os
import subprocess
import sys
import threading

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from reelclean.plans import loads, tables

ROWS = [
    (1, 10, 4.0, 820000000),   # 1995
    (1, 10, 4.0, 820000000),   # an exact repeat is a real row
    (2, None, 3.0, 850000000),  # 1996, film missing
    (3, 11, None, 900000000),  # 1998, rating missing
    (4, 12, 0.5, 1500000000),
    (5, 12, 5.0, 1500000100),
]


def _ratings(spark):
    return spark.createDataFrame(ROWS, tables.RATINGS_SCHEMA)


def _multiset(df):
    return sorted(tuple(r) for r in df.select(*loads.RATING_COLUMNS).collect())


def test_bulk_load_copies_every_row(spark):
    report = loads.bulk_load(_ratings(spark), "load_tests.bulk", max_batch_rows=2).first()
    assert (report["rows_read"], report["rows_stored"]) == (6, 6)
    assert sorted(map(repr, _multiset(spark.table("load_tests.bulk")))) == sorted(map(repr, ROWS))
    again = loads.bulk_load(_ratings(spark), "load_tests.bulk", max_batch_rows=2).first()
    assert again["rows_stored"] == 6


def test_restart_in_a_new_process(spark, scratch):
    """A load stopped in another process, and with another number of batches, is finished exactly."""
    path, stage = f"{scratch}/restart/film_ratings.parquet", f"{scratch}/stage_restart"
    _ratings(spark).repartition(6).write.parquet(path)
    stopped = """
import sys
import threading
from pyspark.sql import SparkSession
from reelclean.plans import loads
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
try:
    loads.resumable_load(spark, sys.argv[1], "default.unused", sys.argv[2], batches=3, stop_after=1)
except loads.LoadStopped:
    print("stopped")
"""
    ran = subprocess.run(
        [sys.executable, "-c", stopped, path, stage], capture_output=True, text=True, timeout=300,
        env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)},
    )
    assert ran.stdout.strip() == "stopped", ran.stderr[-2000:]
    done = {f"{stage}/{name}": os.path.getmtime(f"{stage}/{name}/_SUCCESS") for name in os.listdir(stage)}
    assert len(done) == 1
    report = loads.resumable_load(spark, path, "load_tests.resumed", stage, batches=3).first()
    assert (report["rows_read"], report["rows_stored"]) == (6, 6)
    assert all(os.path.getmtime(f"{folder}/_SUCCESS") == time for folder, time in done.items())
    assert sorted(map(repr, _multiset(spark.table("load_tests.resumed")))) == sorted(map(repr, ROWS))
    other = loads.resumable_load(spark, path, "load_tests.resumed", stage, batches=2).first()
    assert other["rows_stored"] == 6


def test_batches_are_written_side_by_side(spark, scratch, monkeypatch):
    path = f"{scratch}/together/film_ratings.parquet"
    _ratings(spark).repartition(3).write.parquet(path)
    together, write = threading.Barrier(3, timeout=30), DataFrameWriter.parquet

    def wait_for_the_others(self, folder, *options):
        together.wait()
        write(self, folder, *options)

    monkeypatch.setattr(DataFrameWriter, "parquet", wait_for_the_others)
    report = loads.resumable_load(spark, path, "load_tests.together", f"{scratch}/stage_together", batches=3).first()
    assert tuple(report) == (6, 6)


def test_failed_replace_keeps_the_old_rows(spark):
    from reelclean.sources import store

    store.replace_rows(_ratings(spark), "load_tests.kept")
    broken = _ratings(spark).withColumn("rating", F.when(F.col("userId") > 3, F.raise_error(F.lit("cut"))).cast("double"))
    with pytest.raises(Exception):
        store.replace_rows(broken, "load_tests.kept")
    assert spark.table("load_tests.kept").count() == 6


def test_rows_are_stored_by_column_name(spark):
    from reelclean.sources import store

    store.replace_rows(_ratings(spark), "load_tests.named")
    store.append_rows(_ratings(spark).select("timestamp", "rating", "movieId", "userId"), "load_tests.named")
    assert sorted(map(repr, _multiset(spark.table("load_tests.named")))) == sorted(map(repr, ROWS * 2))
    store.replace_rows(_ratings(spark).withColumn("more", F.lit(1)), "load_tests.named")
    assert spark.table("load_tests.named").columns[-1] == "more"


def test_increments_running_sum(spark):
    r = _ratings(spark)
    year = F.year(F.from_unixtime("timestamp").cast("date"))
    incs = [(y, r.where(year == y)) for y in (1995, 1996, 1998, 2017)]
    out = [tuple(x) for x in loads.load_increments(incs, "load_tests.increments").collect()]
    assert out == [(1995, 2, 2), (1996, 1, 3), (1998, 1, 4), (2017, 2, 6)]
    twice = loads.load_increments([(2017, incs[-1][1])], "load_tests.increments", fresh=False).first()
    assert tuple(twice) == (2017, 2, 8)


def test_upsert_replaces_by_key(spark):
    schema = "imdb_id string, v int"
    stored = spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], schema)
    batch = spark.createDataFrame([("b", 2), ("b", 3), (None, 2), ("c", 2)], schema)
    loads.upsert_by_key(stored, "load_tests.upserted", "imdb_id")
    merged = sorted(map(repr, loads.upsert_by_key(batch, "load_tests.upserted", "imdb_id").collect()))
    expected = sorted(map(repr, spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), (None, 2), ("c", 2)], schema).collect()))
    assert merged == expected
    again = sorted(map(repr, loads.upsert_by_key(batch, "load_tests.upserted", "imdb_id").collect()))
    assert again == expected
