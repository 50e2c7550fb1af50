"""Session-level helpers: where intermediate results and durable state live.

Nothing here creates a session; every job receives the caller's
``SparkSession``.  Both kinds of files go under the folder that the cluster
names in ``spark.checkpoint.dir``, which every machine can reach.  Spark adds a
new folder there for each application; lineage cuts go into it, while progress
that has to outlive a session is kept beside it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _configured_root(spark: SparkSession) -> str:
    """The shared folder as configured, without Spark's folder for this application."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    own = spark.sparkContext.getCheckpointDir()
    if own:
        return own.rstrip("/").rpartition("/")[0]
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"


def checkpoint_root(spark: SparkSession) -> str:
    """This application's folder for lineage cuts, set from the configuration if Spark has none yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(_configured_root(spark))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def state_folder(spark: SparkSession, job: str, *identity: str) -> str:
    """A stable folder for one job's durable state, keyed by what the job reads.

    The same job over the same inputs gets the same folder in every session,
    so a restarted job finds its own progress; different inputs never share
    state.
    """
    digest = hashlib.sha1("\x1f".join(identity).encode("utf-8")).hexdigest()[:16]
    return f"{_configured_root(spark)}/reelclean/{job}/{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store the path names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote earlier in the same run."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def table_path(tables_dir: str, name: str) -> str:
    """Location of one named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
