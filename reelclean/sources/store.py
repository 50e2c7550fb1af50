"""Table sinks: catalog tables and JDBC tables.

Catalog tables are file-based (Parquet by default).  Spark's file commit
protocol makes each write job all-or-nothing: files become visible only
when the job commits, so a failed or stopped write never leaves half a
batch behind.  JDBC writes are parallel batched inserts, one connection
per write partition; list columns go as JSON text there because most
databases reached through JDBC have no array type.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from reelclean.session import remove_own_folder

MAX_BATCH_ROWS = 1_000_000

# Versions of a table that stay, so reads that began before a replacement can finish.
KEPT_VERSIONS = 4

# Folders of the table versions that this process wrote, oldest first.
_written: dict[str, list[str]] = {}


def ensure_database(spark: SparkSession, name: str) -> None:
    db = name.split(".")[0] if "." in name else None
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")


def _quoted(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one version of a table, below its database's location."""
    database, _, table = name.rpartition(".")
    location = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    return f"{location.rstrip('/')}/{table}_versions/{uuid.uuid4().hex}"


def point_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> None:
    """Make a catalog table show the files at ``location``, creating or redefining it as needed."""
    ensure_database(spark, name)
    if table_exists(spark, name):
        if spark.table(name).dtypes == spark.read.format(fmt).load(location).dtypes:
            spark.sql(f"ALTER TABLE {_quoted(name)} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {_quoted(name)}")
    spark.sql(f"CREATE TABLE {_quoted(name)} USING {fmt} LOCATION '{location}'")
    spark.catalog.refreshTable(name)


def replace_rows(df: DataFrame, name: str, fmt: str = "parquet", max_batch_rows: int | None = MAX_BATCH_ROWS) -> None:
    """Replace every row of a table, creating it when absent.

    The rows are written in full to a fresh folder before the table is pointed
    at it, so readers see the old rows or the new ones, and a failed write
    leaves the table as it was.  ``df`` may read the table itself.  Each output
    file (the unit a reader or a retry sees) holds at most ``max_batch_rows``
    rows.  Of the versions that this process wrote, the last
    :data:`KEPT_VERSIONS` stay and older ones are removed; those of earlier
    sessions stay for their owner.
    """
    spark = df.sparkSession
    ensure_database(spark, name)
    target = _new_folder(spark, name)
    writer = df.write.option("maxRecordsPerFile", max_batch_rows) if max_batch_rows else df.write
    writer.format(fmt).save(target)
    point_table(spark, name, target, fmt)
    versions = _written.setdefault(name, [])
    versions.append(target)
    while len(versions) > KEPT_VERSIONS:
        remove_own_folder(spark, versions.pop(0))


def append_rows(df: DataFrame, name: str, fmt: str = "parquet", max_batch_rows: int | None = MAX_BATCH_ROWS) -> None:
    """Append rows to a table, matching columns by name; create it on first use."""
    spark = df.sparkSession
    if not table_exists(spark, name):
        replace_rows(df, name, fmt, max_batch_rows)
        return
    rows = df.select([F.col(f"`{column}`") for column in spark.table(name).columns])
    writer = rows.write.option("maxRecordsPerFile", max_batch_rows) if max_batch_rows else rows.write
    writer.insertInto(name)
    spark.catalog.refreshTable(name)


def stored_rows(spark: SparkSession, name: str) -> int:
    """Row count of a stored table, read back from storage."""
    spark.catalog.refreshTable(name)
    return spark.table(name).count()


# ---------------------------------------------------------------- JDBC


def jdbc_ready(df: DataFrame) -> DataFrame:
    """Nested columns as JSON text, for databases without array or map types."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def replace_rows_jdbc(
    df: DataFrame, url: str, table: str, properties: dict | None = None, batch_rows: int = 10_000,
    partitions: int | None = None,
) -> None:
    """Empty a JDBC table (keeping its definition) and insert ``df`` in batches."""
    out = jdbc_ready(df)
    if partitions:
        out = out.repartition(partitions)
    (
        out.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", batch_rows)
        .jdbc(url, table, properties=properties or {})
    )


def append_rows_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_rows: int = 10_000) -> None:
    jdbc_ready(df).write.mode("append").option("batchsize", batch_rows).jdbc(url, table, properties=properties or {})


def stored_rows_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> int:
    q = spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {table}) counted", properties=properties or {})
    return int(q.first()[0])
