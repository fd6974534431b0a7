"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import write_table

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, application-scoped path under the shared checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{_get_checkpoint_dir(spark)}/tallyhouse-{app_id}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    Uses a Parquet table rather than ``checkpoint()`` so that downstream reads benefit from column
    pruning and joins are planned with accurate size statistics.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, "step"))


def materialize_in_order(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserve the sort order, which a Parquet table would lose."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = _get_checkpoint_dir(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()
