"""Streams over several arriving files, stopped and restarted, end equal to batch results."""

import pytest
from pyspark.sql import functions as F

from reelclean.plans import catalog, tables
from reelclean.plans import ratings as batch_ratings
from reelclean.session import state_folder
from reelclean.streaming import catalog as cstream
from reelclean.streaming import jobs
from reelclean.streaming import ratings as rstream


@pytest.fixture(scope="module")
def arrivals(spark, data_dir, scratch):
    """The odd ratings table split into four files that arrive one at a time, late rows included."""
    src = tables.ratings(spark, f"{data_dir}/odd")
    folder = f"{scratch}/arrivals"
    part = F.pmod(F.xxhash64("userId", "timestamp"), F.lit(4))
    for i in range(4):
        src.where(part == i).write.mode("overwrite").parquet(f"{folder}/part_{i}")
    return folder, src


def _sorted(rows):
    return sorted(map(repr, rows))


def _stream_folder(spark, arrivals, scratch, name):
    folder, src = arrivals
    parts = [f"{folder}/part_{i}" for i in range(4)]
    union = f"{scratch}/{name}_in"
    for i, p in enumerate(parts):
        spark.read.parquet(p).write.mode("overwrite").parquet(f"{union}/f{i}")
    return union, src


def test_distribution_equals_batch(spark, arrivals, scratch):
    union, src = _stream_folder(spark, arrivals, scratch, "dist")
    out, ckpt = f"{scratch}/dist_out", f"{scratch}/dist_ckpt"
    for _ in range(2):
        s = spark.readStream.schema(tables.RATINGS_SCHEMA).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(union)
        rstream.write_update_log(rstream.distribution_updates(s), out, ckpt)
    got = rstream.read_update_log(spark, out, ["movieId", "rating"], "movieId bigint, rating double, ratings bigint")
    expected = batch_ratings.usable(src).groupBy("movieId", "rating").agg(F.count(F.lit(1)).alias("ratings"))
    assert _sorted(got.collect()) == _sorted(expected.collect())


def test_upsert_equals_latest(spark, arrivals, scratch):
    union, src = _stream_folder(spark, arrivals, scratch, "ups")
    out, ckpt = f"{scratch}/ups_out", f"{scratch}/ups_ckpt"
    for _ in range(2):
        s = spark.readStream.schema(tables.RATINGS_SCHEMA).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(union)
        rstream.merge_current_ratings(s, out, ckpt)
    got = spark.read.parquet(rstream.latest_version(spark, out))
    assert _sorted(got.collect()) == _sorted(batch_ratings.latest_per_pair(src).collect())


@pytest.mark.parametrize("folder", [False, True])
def test_jobs_read_files_and_folders(spark, data_dir, scratch, folder):
    """A second run in a new session resumes and changes nothing."""
    source = f"{data_dir}/odd"
    if folder:
        source = f"{scratch}/as_folders"
        for name in ("film_ratings", "film_pages"):
            spark.read.parquet(f"{data_dir}/odd/{name}.parquet").repartition(3).write.parquet(f"{source}/{name}.parquet")
    ratings = tables.ratings(spark, source)
    timed = ratings.groupBy(F.timestamp_seconds("timestamp").cast("date").alias("day")).agg(F.count("*").alias("ratings"))
    for session in (spark, spark.newSession()):
        assert _sorted(jobs.ratings_stream_load(session, source).collect()) == _sorted(ratings.collect())
        assert jobs.catalog_stream_ingest(session, source).count() == catalog.catalog_records_read(spark, source).count()
        days = jobs.ratings_daily_counts_watermark(session, source)
        assert days.agg(F.max("day")).first() == timed.agg(F.max("day")).first()
        if not folder:  # one file is one batch, so no row is late
            assert _sorted(days.collect()) == _sorted(timed.collect())


def test_state_folder_is_the_same_in_every_session(spark):
    root = spark.sparkContext.getCheckpointDir().rpartition("/")[0]
    assert state_folder(spark, "job", "a").startswith(f"{root.removeprefix('file:')}/reelclean/job/")


def test_load_and_dedup(spark, arrivals, scratch):
    union, src = _stream_folder(spark, arrivals, scratch, "app")
    for name, build, expected in [
        ("load", lambda s: s, src),
        ("dedup", rstream.dedup_stream, src.distinct()),
    ]:
        out, ckpt = f"{scratch}/{name}_out", f"{scratch}/{name}_ckpt"
        for _ in range(2):
            s = spark.readStream.schema(tables.RATINGS_SCHEMA).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(union)
            rstream.append_stream(build(s), out, ckpt)
        got = spark.read.schema(tables.RATINGS_SCHEMA).parquet(out)
        assert _sorted(got.collect()) == _sorted(expected.collect()), name


def test_first_arrivals_pass_once(spark, scratch):
    folder = f"{scratch}/first"
    early, late = (1, 10, 4.0, 5), (2, None, None, 7)
    for number, rows in enumerate([[early, early, late], [late, (1, 10, 4.0, 6)], [early]]):
        spark.createDataFrame(rows, tables.RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        rstream.write_first_arrivals(rstream.ratings_stream(spark, f"{folder}/in"), f"{folder}/out", f"{folder}/checkpoint")
        got = spark.read.parquet(f"{folder}/out").where(f"epoch = {number}").drop("epoch")
        assert _sorted(map(tuple, got.collect())) == _sorted([[early, late], [(1, 10, 4.0, 6)], []][number])


def test_catalog_ingest(spark, data_dir, scratch):
    src = f"{data_dir}/odd"
    out = f"{scratch}/ingest"
    for _ in range(2):
        s = cstream.pages_stream(spark, f"{src}/film_pages.parquet")
        cstream.ingest_records(s, f"{out}/parsed", f"{out}/quarantine", f"{out}/ckpt")
    got = cstream.read_ingested(spark, f"{out}/parsed")
    assert _sorted(got.collect()) == _sorted(catalog.catalog_records_read(spark, src).collect())
