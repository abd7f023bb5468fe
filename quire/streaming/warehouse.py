"""Batch-versioned table storage for the load pipelines.

Plain Parquet has no MERGE or DELETE, so every micro-batch attempt of a
pipeline writes its outputs once, to
``<table>/pipeline=<name>/batch_id=<id>/attempt=<token>``, and records a commit
row last. Nothing is ever overwritten or deleted. Readers only see committed
attempts:

  * current tables (``ct_*``, ``idx_*``, ``lz_*``) are rewritten whole by the
    batch that changes them; the commit row records which attempt folder holds
    the current version of each;
  * append tables (``arch_*``, rejects, the audit log) are the union of the
    committed attempt of every committed batch.

The rows of every output are counted while it is written, and the commit row keeps the
size of each table, so no table is read again to learn how large it is.

A micro-batch that fails before its commit and is retried writes a new
attempt; the uncommitted one is never read. Each pipeline keeps its own
commit log, so several pipelines can share one warehouse root.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
CURRENT_PREFIXES = ("ct_", "idx_", "lz_")
COMMIT_SCHEMA = (
    "batch_id long, attempt string, last_load timestamp_ntz, versions map<string,string>, source string, source_batch long, "
    "sizes map<string,long>"
)


def new_attempt() -> str:
    """A fresh attempt token (lettered, so partition discovery keeps it a string)."""
    return "a" + uuid.uuid4().hex


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, pipeline: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.pipeline = pipeline
        self.attempt = new_attempt()
        self.written: dict[str, int] = {}
        self._last: dict | None = None
        self._known = False

    def folder(self, table: str) -> str:
        return f"{self.root}/{table}/pipeline={self.pipeline}"

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as exc:
            # No folder yet, or none with a finished write. Anything else is a fault
            # that must not pass for an empty table.
            if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def _empty(self, schema: str) -> DataFrame:
        """No rows, and known as such when a plan is optimised: joins and unions with them fall away."""
        return self.spark.createDataFrame([], schema).limit(0)

    def begin(self) -> None:
        """Start a new batch attempt: its writes go to folders no one has used."""
        self.attempt = new_attempt()
        self.written = {}

    def size(self, table: str) -> int:
        """Rows of a table after the last committed batch."""
        return ((self.last_commit() or {}).get("sizes") or {}).get(table, 0)

    def commits(self) -> DataFrame | None:
        return self._read(self.folder(COMMITS))

    def last_commit(self) -> dict | None:
        """The newest committed batch: batch_id, attempt, last applied load and table versions.

        Read once per handle and then kept up to date by ``commit``; a
        pipeline owns its log, so no one else commits to it meanwhile.
        """
        if not self._known:
            commits = self.commits()
            row = commits.orderBy(F.desc("batch_id")).limit(1).collect() if commits is not None else []
            self._last = row[0].asDict(recursive=True) if row else None
            self._known = True
        return self._last

    def is_applied(self, source: str, source_batch: int) -> bool:
        """Whether ``source`` (one stream, from one checkpoint) already committed this batch of its own."""
        commits = self.commits() if self.last_commit() else None
        if commits is None:
            return False
        return bool(commits.where((F.col("source") == source) & (F.col("source_batch") >= source_batch)).head(1))

    def next_batch_id(self) -> int:
        """The id of the next batch, whatever source it comes from."""
        last = self.last_commit()
        return 0 if last is None else last["batch_id"] + 1

    def version(self, batch_id: int) -> str:
        """Folder suffix of this attempt's output for a batch."""
        return f"batch_id={batch_id}/attempt={self.attempt}"

    def write(self, table: str, df: DataFrame, batch_id: int) -> str:
        """Write a table's output of this attempt once; returns its version suffix."""
        version = self.version(batch_id)
        counted = Observation()
        observed = df.observe(counted, F.count(F.lit(1)).alias("rows"))
        observed.write.mode("errorifexists").parquet(f"{self.folder(table)}/{version}")
        self.written[table] = counted.get["rows"]
        return version

    def commit(
        self, batch_id: int, last_load, versions: dict[str, str], source: str | None = None, source_batch: int | None = None
    ) -> None:
        """Record the attempt as the applied batch; ``versions`` maps current tables to their folders."""
        sizes = dict((self.last_commit() or {}).get("sizes") or {})
        for table, rows in self.written.items():
            sizes[table] = rows if table.startswith(CURRENT_PREFIXES) else sizes.get(table, 0) + rows
        row = [(batch_id, self.attempt, last_load, versions, source, source_batch, sizes)]
        df = self.spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1)
        df.write.mode("errorifexists").parquet(f"{self.folder(COMMITS)}/commit={batch_id}-{self.attempt}")
        self._last = {"batch_id": batch_id, "attempt": self.attempt, "last_load": last_load,
                      "versions": dict(versions), "sizes": sizes}
        self._known = True

    def current(self, table: str, schema: str) -> DataFrame:
        """The committed version of a current table (empty when never written)."""
        last = self.last_commit()
        version = ((last or {}).get("versions") or {}).get(table)
        if version is None:
            return self._empty(schema)
        return self.spark.read.parquet(f"{self.folder(table)}/{version}")

    def appended(self, table: str, schema: str) -> DataFrame:
        """All committed attempts of an append table."""
        last = self.last_commit()
        df = self._read(self.folder(table)) if last else None
        if df is None:
            return self._empty(schema)
        committed = self.commits().where(F.col("batch_id") <= last["batch_id"]).select("batch_id", "attempt").distinct()
        return df.join(committed, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")

    def table(self, table: str, schema: str) -> DataFrame:
        """A table by its kind: current tables by version, the others appended."""
        if table.startswith(CURRENT_PREFIXES):
            return self.current(table, schema)
        return self.appended(table, schema)
