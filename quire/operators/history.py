"""History folds: the warehouse's merge rules as single-pass window jobs.

A history table keeps one row per version of a value: ``ts_entry`` is the load
that opened it and ``ts_arch`` the load that closed it (NULL while current).
Applying loads one after another with joins would cost one round of jobs per
load; instead each fold takes any number of loads at once, numbers them, and
finds version boundaries with ``lag``/``lead`` over the key. The result equals
applying the loads in ascending order. Passing the stored current rows as
``current`` makes the same fold an incremental merge, which is how the
streaming pipelines apply each micro-batch.

All three folds shuffle once, on the key; every later window and filter reuses
that partitioning. A key's window holds at most one row per load (per member
for member sets), so hot keys stay bounded by the number of loads.

Rules:
  * snapshot history  - every load is complete: a key missing from a load has
    its version closed at that load.
  * partial history   - a load covers some keys: missing keys keep their version.
  * member sets       - per parent, a load lists the full set of members;
    parents missing from a load keep their members.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SEQ = "_seq"
_ENTRY = "_entry"
# Position given to stored current rows: before any load time.
_STATE_SEQ = -(2**62)


def number_loads(batch: DataFrame, load_col: str = "load_ts") -> DataFrame:
    """One row per distinct load time with its 1-based position.

    The window has no partition key, but its input is one row per load, so it
    stays small however large the loads are.
    """
    loads = batch.select(load_col).where(F.col(load_col).isNotNull()).distinct()
    return loads.withColumn(_SEQ, F.row_number().over(Window.orderBy(load_col)))


def load_micros(col: str) -> Column:
    """Microseconds since 1970 of a zone-less timestamp: an order-preserving number."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(col))


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def _values_changed(values: Sequence[str], w: Window) -> Column:
    cond = F.lit(False)
    for v in values:
        cond = cond | ~_same(F.col(v), F.lag(v).over(w))
    return cond


def snapshot_history(
    batch: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    load_col: str = "load_ts",
    current: DataFrame | None = None,
) -> DataFrame:
    """Fold complete snapshots into versions.

    ``batch`` holds at most one row per key and load: ``keys``, ``values`` and
    ``load_col``. ``current`` (optional) holds open versions: ``keys``,
    ``values`` and ``ts_entry``; every load in ``batch`` must be later.

    A key present with the same values (NULL equals only NULL) in consecutive
    loads keeps one version. A change opens a new version at the load and
    closes the old one there; a key absent from a load closes at that load, and
    a return after absence opens a new version.

    Returns every version touched: ``keys``, ``values``, ``ts_entry``,
    ``ts_arch``. Rows with NULL ``ts_arch`` are the new current table; the
    others go to the archive.
    """
    keys, values = list(keys), list(values)
    loads = number_loads(batch, load_col)
    rows = batch.join(F.broadcast(loads), load_col).select(
        *keys, *values, _SEQ, F.col(load_col).alias(_ENTRY)
    )
    if current is not None:
        rows = rows.unionByName(
            current.select(*keys, *values, F.lit(0).alias(_SEQ), F.col("ts_entry").alias(_ENTRY))
        )
    w = Window.partitionBy(*keys).orderBy(_SEQ)
    prev_seq = F.lag(_SEQ).over(w)
    next_seq = F.lead(_SEQ).over(w)
    changed = _values_changed(values, w)
    next_changed = F.lit(False)
    for v in values:
        next_changed = next_changed | ~_same(F.col(v), F.lead(v).over(w))
    marked = rows.select(
        *keys, *values, _SEQ, _ENTRY,
        (prev_seq.isNull() | (prev_seq != F.col(_SEQ) - 1) | changed).alias("_start"),
        (next_seq.isNull() | (next_seq != F.col(_SEQ) + 1) | next_changed).alias("_end"),
    ).where(F.col("_start") | F.col("_end"))
    # Runs alternate start/end rows, so a start row's end is itself or the next row.
    ends = marked.select(
        *keys, *values, _ENTRY, "_start",
        F.when(F.col("_end"), F.col(_SEQ)).otherwise(F.lead(_SEQ).over(w)).alias("_last"),
    ).where("_start")
    closing = loads.select((F.col(_SEQ) - 1).alias("_last"), F.col(load_col).alias("ts_arch"))
    return ends.join(F.broadcast(closing), "_last", "left").select(
        *keys, *values, F.col(_ENTRY).alias("ts_entry"), "ts_arch"
    )


def partial_history(
    batch: DataFrame,
    keys: Sequence[str],
    change_cols: Sequence[str],
    payload: Sequence[str] = (),
    load_col: str = "load_ts",
    current: DataFrame | None = None,
) -> DataFrame:
    """Fold partial loads into versions: absent keys keep their version.

    ``batch`` holds at most one row per key and load. A new version opens when
    the key has no version yet or any of ``change_cols`` differs from the
    previous one (NULL equals only NULL); the previous version closes at that
    load. ``payload`` columns ride along from the row that opened a version.
    ``current`` holds open versions with ``ts_entry``.

    Returns every version touched with ``ts_entry`` and ``ts_arch``.
    """
    keys, change_cols, payload = list(keys), list(change_cols), list(payload)
    cols = list(dict.fromkeys(change_cols + payload))
    rows = batch.select(*keys, *cols, load_micros(load_col).alias(_SEQ), F.col(load_col).alias(_ENTRY))
    if current is not None:
        rows = rows.unionByName(
            current.select(*keys, *cols, F.lit(_STATE_SEQ).alias(_SEQ), F.col("ts_entry").alias(_ENTRY))
        )
    w = Window.partitionBy(*keys).orderBy(_SEQ)
    starts = rows.withColumn(
        "_start", F.lag(_SEQ).over(w).isNull() | _values_changed(change_cols, w)
    ).where("_start")
    return starts.select(
        *keys, *cols,
        F.col(_ENTRY).alias("ts_entry"),
        F.lead(_ENTRY).over(w).alias("ts_arch"),
    )


def member_history(
    batch: DataFrame,
    parent: str | Sequence[str],
    member: str,
    load_col: str = "load_ts",
    current: DataFrame | None = None,
) -> DataFrame:
    """Fold member-set loads into membership versions.

    ``batch`` holds distinct ``(parent, member, load_col)`` rows; ``parent`` names
    one column or several that make up the parent's key. A parent is present in a load when it has at least one row there. For each present
    parent, listed members that are not current open at the load and current
    members that are not listed close at the load; absent parents keep theirs.
    ``current`` holds open memberships ``(parent, member, ts_entry)``.

    Returns every membership version touched: parent, member, ts_entry, ts_arch.
    """
    parent = [parent] if isinstance(parent, str) else list(parent)
    rows = batch.select(*parent, member, load_micros(load_col).alias(_SEQ), F.col(load_col).alias(_ENTRY))
    if current is not None:
        rows = rows.unionByName(
            current.select(*parent, member, F.lit(_STATE_SEQ).alias(_SEQ), F.col("ts_entry").alias(_ENTRY))
        )
    # Loads at which the parent was present: the previous and the next one,
    # with the next one's time to close memberships. Both are running
    # aggregates over frames that start unbounded (ascending for the previous,
    # descending for the next), which Spark evaluates incrementally, so even a
    # parent present in every load costs linear time.
    before = Window.partitionBy(*parent).orderBy(_SEQ).rangeBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*parent).orderBy(F.desc(_SEQ)).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.select(
        "*",
        F.max(_SEQ).over(before).alias("_prev_p"),
        F.min(_SEQ).over(after).alias("_next_p"),
        F.min(_ENTRY).over(after).alias("_next_entry"),
    )
    by_member = Window.partitionBy(*parent, member).orderBy(_SEQ)
    prev_seq = F.lag(_SEQ).over(by_member)
    next_seq = F.lead(_SEQ).over(by_member)
    marked = rows.select(
        *parent, member, _SEQ, _ENTRY, "_next_entry",
        (prev_seq.isNull() | ~_same(prev_seq, F.col("_prev_p"))).alias("_start"),
        (next_seq.isNull() | ~_same(next_seq, F.col("_next_p"))).alias("_end"),
    ).where(F.col("_start") | F.col("_end"))
    closed_at = F.when(F.col("_end"), F.col("_next_entry")).otherwise(F.lead("_next_entry").over(by_member))
    return marked.select(
        *parent, member, "_start",
        F.col(_ENTRY).alias("ts_entry"),
        closed_at.alias("ts_arch"),
    ).where("_start").drop("_start")


def valid_at(versions: DataFrame, t) -> DataFrame:
    """Versions valid at time ``t``: ts_entry <= t < ts_arch (or still open)."""
    t = F.lit(t) if not isinstance(t, Column) else t
    return versions.where((F.col("ts_entry") <= t) & (F.col("ts_arch").isNull() | (t < F.col("ts_arch"))))


def current_rows(versions: DataFrame) -> DataFrame:
    return versions.where(F.col("ts_arch").isNull())
