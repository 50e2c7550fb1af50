"""Structured Streaming jobs over ratings arriving as files.

Every job reads new files from a folder, keeps its progress and state in a
checkpoint folder, and writes through an exactly-once sink, so it can be
stopped and restarted at any time:

* appends go to a file sink, whose commit log makes each micro-batch
  visible exactly once;
* per-film distributions and daily counts are streaming aggregations whose
  changed rows each micro-batch are written to that batch's own folder with
  an overwrite, so a replayed batch replaces itself; the current table is the
  latest row per key;
* current ratings are merged into a table version per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelclean.functions.time import utc_date
from reelclean.plans.tables import RATINGS_SCHEMA
from reelclean.session import remove_own_folder

CURRENT_SCHEMA = "userId bigint, movieId bigint, rating double, timestamp bigint, versions bigint"
RATING_COLUMNS = ("userId", "movieId", "rating", "timestamp")


def file_or_folder(path: str) -> str:
    """A pattern that only ``path`` matches: a stream takes a single file by pattern, not by name."""
    return f"{path[:-1]}[{path[-1]}]"


def ratings_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Rating files at ``path`` as a stream, with the fixed ratings schema.

    ``path`` is a folder that files keep arriving in, or a single file.
    """
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(file_or_folder(path))


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def write_update_log(updates: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's changed keyed rows to ``out/epoch=<id>``, idempotently."""

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/epoch={epoch_id}")

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _run(writer, available_now)


def read_update_log(spark: SparkSession, out: str, keys: list[str], schema: str) -> DataFrame:
    """The current keyed table: for each key, its row from the latest micro-batch."""
    log = spark.read.schema(f"{schema}, epoch bigint").parquet(out)
    values = [c for c in log.columns if c not in keys and c != "epoch"]
    latest = log.groupBy(*keys).agg(F.max(F.struct("epoch", *values)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def distribution_updates(stream: DataFrame) -> DataFrame:
    """Running count per (film, rating value); late rows are never dropped."""
    usable = stream.where(F.col("movieId").isNotNull() & F.col("rating").isNotNull())
    return usable.groupBy("movieId", "rating").agg(F.count(F.lit(1)).alias("ratings"))


def latest_ratings(rows: DataFrame) -> DataFrame:
    """One row per (user, film): largest timestamp, then largest rating, and the sum of ``versions``."""
    return rows.groupBy("userId", "movieId").agg(
        F.max(F.struct("timestamp", "rating")).alias("_latest"), F.sum("versions").alias("versions")
    ).select("userId", "movieId", "_latest.rating", "_latest.timestamp", "versions")


def merge_current_ratings(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch into a table with one current rating per (user, film).

    Micro-batch ``n`` merges the table ``out/version=n-1`` with its own rows
    into ``out/version=n``.  A replayed batch starts from the same older table,
    so nothing counts twice, and the stream itself keeps no state.  Versions
    that this run no longer needs are removed.
    """
    spark, written = stream.sparkSession, []

    def merge(batch: DataFrame, number: int) -> None:
        usable = batch.where(F.col("movieId").isNotNull() & F.col("rating").isNotNull())
        rows = usable.withColumn("versions", F.lit(1).cast("bigint"))
        if number:
            rows = rows.unionByName(spark.read.schema(CURRENT_SCHEMA).parquet(f"{out}/version={number - 1}"))
        latest_ratings(rows).write.mode("overwrite").parquet(f"{out}/version={number}")
        written.append(f"{out}/version={number}")
        # The checkpoint may still replay the last batch, which needs the version before it.
        if len(written) > 2:
            remove_own_folder(spark, written.pop(0))

    return _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge), available_now)


def latest_version(spark: SparkSession, out: str) -> str:
    """Folder of the newest table version."""
    versions = spark.read.schema(f"{CURRENT_SCHEMA}, version bigint").parquet(out)
    return f"{out}/version={versions.agg(F.max('version')).first()[0] or 0}"


def append_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every arriving row unchanged to a Parquet file sink (exactly once)."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out)
    return _run(writer, available_now)


def dedup_stream(stream: DataFrame) -> DataFrame:
    """Each distinct rating row once, at its first arrival, however late a repeat comes.

    The seen-row state is unbounded by design (no repeat may pass); use the
    RocksDB state store provider for large state, or :func:`write_first_arrivals`.
    """
    return stream.dropDuplicates(list(RATING_COLUMNS))


def write_first_arrivals(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each distinct rating row to ``out/epoch=<id>`` of the micro-batch in which it first arrives.

    The rows written so far are the seen-row state, so it survives restarts and
    need not fit in memory.  A replayed batch is compared with older ones only
    and replaces itself.
    """

    def write_batch(batch: DataFrame, number: int) -> None:
        # Rows are dealt out first: repeats are rare, so tasks would collect whole files before they send them.
        rows = batch.select(*RATING_COLUMNS).repartition(*RATING_COLUMNS).distinct()
        if number:
            written = batch.sparkSession.read.schema(f"{RATINGS_SCHEMA}, epoch bigint").parquet(out)
            seen = written.where(F.col("epoch") < number).alias("seen")
            same = [F.col(f"new.{name}").eqNullSafe(F.col(f"seen.{name}")) for name in RATING_COLUMNS]
            rows = rows.alias("new").join(seen, same, "left_anti")
        rows.write.mode("overwrite").parquet(f"{out}/epoch={number}")

    return _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch), available_now)


def daily_counts(stream: DataFrame, watermark: str = "2 days") -> DataFrame:
    """Ratings per UTC day; rows later than the watermark allows are discarded.

    In update mode every day is reported as it grows, the newest ones included.
    """
    timed = stream.withColumn("rated_at", F.timestamp_seconds("timestamp"))
    return (
        timed.withWatermark("rated_at", watermark)
        .groupBy(F.window("rated_at", "1 day").alias("day"))
        .agg(F.count(F.lit(1)).alias("ratings"))
        .select(utc_date(F.unix_seconds(F.col("day.start"))).alias("day"), "ratings")
    )
