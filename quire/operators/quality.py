"""Generic data-quality checks: dangling references and key violations.

Warehouse tables are plain files, so the constraints a database would enforce
(foreign keys, unique and not-null keys) are checked by jobs instead; each
check returns the offending rows rather than failing a load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Child rows whose key has no parent row; rows with any NULL key part are exempt."""
    keys = list(keys)
    return child.dropna(subset=keys).join(parent.select(*keys).distinct(), keys, "left_anti")


def find_key_violations(df: DataFrame, unique: Sequence[str], not_null: Sequence[str] = ()) -> DataFrame:
    """Keys held by more than one row, and rows with a NULL in a required column.

    Returns ``problem`` ('duplicate' or 'null:<column>'), the key columns and
    ``n_rows`` (rows per duplicated key, or rows with that NULL per key).
    The duplicate count is a partially aggregated group-by, so a key held by
    a third of all rows is still counted in parallel.
    """
    unique = list(unique)
    dup = (
        df.groupBy(*unique).agg(F.count("*").alias("n_rows")).where(F.col("n_rows") > 1)
        .select(F.lit("duplicate").alias("problem"), *unique, "n_rows")
    )
    parts = [dup]
    for col in not_null:
        parts.append(
            df.where(F.col(col).isNull()).groupBy(*unique).agg(F.count("*").alias("n_rows"))
            .select(F.lit(f"null:{col}").alias("problem"), *unique, "n_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
