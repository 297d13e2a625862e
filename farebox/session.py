"""Where jobs keep intermediate tables, stream checkpoints and outputs.

Everything a job writes for itself goes below the cluster's shared
checkpoint folder (`spark.checkpoint.dir`), so it survives the loss of any
executor and is visible to all of them. A folder on one machine's disk is
never used on a cluster; only a local session without that setting gets a
fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, as a URI or path."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="farebox-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused location below the shared folder for one run's `purpose`."""
    return f"{shared_dir(spark)}/farebox/{purpose}-{uuid.uuid4().hex[:16]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written as Parquet below the shared folder and read back.

    Like a checkpoint this cuts the lineage, but the files are columnar and
    compressed, and Spark knows the size of what it reads when it plans joins.
    """
    path = work_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """`df.checkpoint(eager=True)` into the shared folder, whatever set it.

    The context's checkpoint folder can be unset even when the session names
    one (for instance when the setting came after the context started).
    """
    spark = df.sparkSession
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = "unknown"
    if not current:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)
