"""Session-level helpers: where shared state and lineage cuts are written."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Warehouse tables written by a job, stream checkpoints and lineage cuts all
    live below it, so every executor can reach them. Where the setting is not
    made, a folder in the warehouse serves, which is shared as well; a job never
    invents a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/quire/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its plan.

    Used between iterations of graph algorithms so the plan does not grow with
    the number of rounds, and so a lost executor recomputes from the written
    files rather than from the start.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def persist_compact(df: DataFrame) -> DataFrame:
    """Persist ``df`` in as many partitions as its rows fill.

    Spark keeps the session's number of shuffle partitions in what it persists, however
    few rows there are, and every table written from it then has that many small files.
    The setting that lets adaptive execution merge them holds only for this plan.
    """
    key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    conf = df.sparkSession.conf
    before = conf.get(key)
    conf.set(key, "true")
    try:
        return df.persist()
    finally:
        conf.set(key, before)


def cap_arrow_batch(spark: SparkSession, rows: int = 256) -> None:
    """Keep Arrow batches of whole web pages, or of the words of texts, small.

    ``mapInPandas`` hands Python ``spark.sql.execution.arrow.maxRecordsPerBatch``
    rows at a time (10,000 by default); with pages of a few hundred KB that is
    gigabytes per batch. Python functions that return lists of words take as many
    rows. The setting is only lowered, never raised.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    current = int(spark.conf.get(key, "10000"))
    if current <= 0 or current > rows:
        spark.conf.set(key, str(rows))
