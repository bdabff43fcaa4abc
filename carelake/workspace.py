"""Where jobs keep what they write: a shared folder named by the cluster.

Jobs that must write (quarantine tables, loads, stream checkpoints, lineage cuts) place their
output under ``spark.checkpoint.dir``, which a cluster points at shared storage that survives
the loss of any executor. Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is configured."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a shared folder (e.g. on HDFS or an "
            "object store) so jobs can write their tables and checkpoints"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/carelake/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, target: str | None) -> str:
    """Where ``job`` keeps its table and progress: ``target``, or a fresh folder when none is named."""
    return target.rstrip("/") if target else run_dir(spark, job)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/carelake/rdd-checkpoints")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a table of its own and read it back, so that several steps share one computation.

    Unlike a checkpoint's, the table's size is known to Spark, which then broadcasts small ones.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and return it with a short lineage.

    Used inside iterative jobs so a lost executor recomputes from the last checkpoint, not from
    the first iteration. Uses the reliable ``checkpoint`` (shared storage), never a local one.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
