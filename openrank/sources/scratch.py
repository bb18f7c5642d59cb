"""Working folders for jobs, placed in the cluster's shared checkpoint folder."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from openrank.sources.fs import PACKED

FALLBACK = "_openrank_checkpoints"


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, a folder under the session's warehouse
    location (``spark.sql.warehouse.dir``, shared storage on a cluster) is
    set as the checkpoint folder, so ``checkpoint()`` and working files
    always land in storage every executor can reach.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(f"{warehouse.rstrip('/')}/{FALLBACK}")
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one job's files."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored_once(df: DataFrame) -> DataFrame:
    """``df`` as read back from Parquet files, so that several jobs share the work of computing it.

    Unlike a checkpoint, which holds rows uncompressed, this takes little more room than a table.
    """
    folder = new_work_folder(df.sparkSession, "stored")
    df.write.options(**PACKED).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
