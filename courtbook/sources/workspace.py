"""Working data in the shared folder that the cluster names in `spark.checkpoint.dir`.

What is kept there outlives any executor. The library never deletes it; give the folder an
expiry rule.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Defaults to a temp folder in local mode only."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="courtbook-"))
    return context.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/courtbook/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Eagerly write `rows` to Parquet and read them back to truncate their lineage.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the optimizer
    accurate size statistics for choosing broadcast joins.
    """
    path = new_work_folder(rows.sparkSession, prefix)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
