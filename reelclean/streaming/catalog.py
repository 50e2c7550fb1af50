"""Streaming ingest of scraped records: parse each arriving record, quarantine bad ones.

Each micro-batch is parsed once; parsed rows and quarantined rows are
written to that batch's own folders with an overwrite, so a batch replayed
after a restart replaces its own output and nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelclean.sources.records import one_object, record_keys
from reelclean.streaming.ratings import file_or_folder

PAGES_SCHEMA = "page_seq bigint, record string"


def pages_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Page files at ``path``, a folder or a single file, as a stream."""
    reader = spark.readStream.schema(PAGES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(file_or_folder(path))


def ingest_records(stream: DataFrame, parsed_out: str, quarantine_out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse each arriving record into (page_seq, n_keys, keys); quarantine non-objects with their text."""

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        record = one_object(F.col("record"))
        keys = F.when(record.isNotNull(), record_keys(record))
        parsed = batch.withColumn("keys", keys).persist(StorageLevel.DISK_ONLY)
        good = parsed.where("keys IS NOT NULL").select("page_seq", F.size("keys").alias("n_keys"), "keys")
        good.write.mode("overwrite").parquet(f"{parsed_out}/epoch={epoch_id}")
        bad = parsed.where("keys IS NULL").select("page_seq", "record")
        bad.write.mode("overwrite").parquet(f"{quarantine_out}/epoch={epoch_id}")
        parsed.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def read_ingested(spark: SparkSession, parsed_out: str) -> DataFrame:
    return spark.read.schema("page_seq bigint, n_keys int, keys array<string>, epoch bigint").parquet(parsed_out).drop("epoch")
