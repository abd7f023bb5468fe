"""Row-count audit: table sizes after each load, derived from version histories.

A load job logs, after every load, the total rows of each table it wrote. A
version history already says when each row entered (``ts_entry``) and left
(``ts_arch``) the current table, so the size after any load is a running sum
of +1/-1 events up to that load. All tables' events go through one
aggregation (partial, per table and time) and one running-sum window
partitioned by table, whose partitions hold one row per load or event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AUDIT_COLUMNS = ["table_name", "op", "nrows", "ts_op"]


def history_events(versions: DataFrame, name: str) -> DataFrame:
    """Size events of a history's current (``ct_``) and archive (``arch_``) tables.

    A version adds a current row at ``ts_entry``; closing it at ``ts_arch``
    removes that current row and adds an archive row.
    """
    ct, arch = f"ct_{name}", f"arch_{name}"
    events = F.array(
        F.struct(F.lit(ct).alias("table_name"), F.col("ts_entry").alias("ts"), F.lit(1).alias("delta")),
        F.struct(F.lit(ct).alias("table_name"), F.col("ts_arch").alias("ts"), F.lit(-1).alias("delta")),
        F.struct(F.lit(arch).alias("table_name"), F.col("ts_arch").alias("ts"), F.lit(1).alias("delta")),
    )
    return versions.select(F.explode(events).alias("_e")).select("_e.*").where(F.col("ts").isNotNull())


def registry_events(entries: DataFrame, table: str) -> DataFrame:
    """Size events of an insert-only registry: +1 at each entry time."""
    return entries.select(F.lit(table).alias("table_name"), F.col("ts_entry").alias("ts"), F.lit(1).alias("delta"))


def sizes_after_loads(
    events: DataFrame, loads: DataFrame, ops: dict[str, str], bases: dict[str, int] | None = None
) -> DataFrame:
    """Audit rows: every table of ``ops`` after every load of ``loads``.

    ``events`` has (table_name, ts, delta); ``loads`` has (load_ts). A table's
    size after a load is its base (rows before the first load) plus the
    deltas at or before the load. Events before the first load are already in
    the base and are skipped. Returns table_name, op, nrows, ts_op.
    """
    bases = bases or {}
    tables = list(ops)
    marks = loads.select(
        F.explode(F.array(*[F.lit(t) for t in tables])).alias("table_name"),
        F.col("load_ts").alias("ts"), F.lit(0).cast("long").alias("_d"), F.lit(True).alias("_load"),
    )
    per_ts = events.groupBy("table_name", "ts").agg(F.sum("delta").cast("long").alias("_d"))
    stream = per_ts.select("table_name", "ts", "_d", F.lit(False).alias("_load")).unionByName(marks)
    by_table = Window.partitionBy("table_name")
    first = F.min(F.when(F.col("_load"), F.col("ts"))).over(by_table)
    stream = stream.withColumn("_d", F.when(F.col("ts") >= first, F.col("_d")).otherwise(F.lit(0)))
    running = F.sum("_d").over(by_table.orderBy("ts", "_load").rowsBetween(Window.unboundedPreceding, 0))
    base_map = F.create_map(*[x for t in tables for x in (F.lit(t), F.lit(int(bases.get(t, 0))))])
    op_map = F.create_map(*[x for t in tables for x in (F.lit(t), F.lit(ops[t]))])
    return stream.withColumn("_n", running + F.coalesce(base_map[F.col("table_name")], F.lit(0))).where(
        "_load"
    ).select(
        "table_name", op_map[F.col("table_name")].alias("op"), F.col("_n").cast("long").alias("nrows"),
        F.col("ts").alias("ts_op"),
    )


def per_load_counts(rows: DataFrame, loads: DataFrame, table: str, op: str, load_col: str = "load_ts") -> DataFrame:
    """Audit rows of a landing table that holds exactly one load: its row count per load."""
    counts = rows.groupBy(F.col(load_col).alias("load_ts")).agg(F.count("*").alias("nrows"))
    return loads.join(counts, "load_ts", "left").select(
        F.lit(table).alias("table_name"), F.lit(op).alias("op"),
        F.coalesce("nrows", F.lit(0)).cast("long").alias("nrows"), F.col("load_ts").alias("ts_op"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
