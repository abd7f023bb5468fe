"""Feed files that hold any text: one record per line, values between separators.

Separators, line ends and backslashes inside a value are written as a backslash
and a letter, and NULL as ``\\N``. A line break is therefore always the end of a
record, so files are read in parallel from any place, and every value comes back
exactly as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NULL = "\\N"
#: Text that goes to one file, about.
FILE_BYTES = 128 << 20


def _marks(sep: str) -> list[tuple[str, str]]:
    """What is replaced in a value, the backslash first."""
    return [("\\", "\\b"), (sep, "\\s"), ("\n", "\\n"), ("\r", "\\r")]


def write_loads(feed: DataFrame, path: str, sep: str, load: str) -> None:
    """Write ``feed`` to a new folder ``path``, the rows of each value of ``load`` to files of their own.

    A load is gathered in one file, or in several if it is large, so the number of
    files follows the amount of data.
    """
    values = []
    for name in feed.columns:
        if name != load:
            value = F.col(name).cast("string")
            for text, mark in _marks(sep):
                value = F.replace(value, F.lit(text), F.lit(mark))
            values.append(F.coalesce(value, F.lit(NULL)))
    lines = feed.select(F.concat_ws(sep, *values).alias("value"), F.col(load).cast("string").alias("load"))
    size = F.sum(F.octet_length("value") + 1)
    sizes = lines.groupBy("load").agg(F.ceil(size / FILE_BYTES).alias("files"))  # one row per load
    spread = F.pmod(F.xxhash64("value"), F.col("files"))
    dealt = lines.join(F.broadcast(sizes.withColumnRenamed("load", "of")), F.col("load").eqNullSafe(F.col("of")))
    # The number is given so that many small loads are not all written by one task.
    tasks = int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = dealt.withColumn("spread", spread).repartition(tasks, "load", "spread").select("value", "load")
    lines.write.partitionBy("load").option("lineSep", "\n").text(path)


def read_loads(spark: SparkSession, path: str, columns: list[str], sep: str, load: str) -> tuple[DataFrame, DataFrame]:
    """(records as text columns with ``load``, rejected lines with ``load`` and ``reason``).

    A line with too few or too many values is rejected.
    """
    lines = spark.read.schema("value string, load string").option("lineSep", "\n").text(path)
    at = F.col("load").cast("timestamp_ntz").alias(load)
    parts = lines.select(F.split("value", f"[{sep}]", -1).alias("parts"), "value", at)
    values = []
    for i, name in enumerate(columns):
        value = F.get("parts", F.lit(i))
        text = value
        for original, mark in reversed(_marks(sep)):
            text = F.replace(text, F.lit(mark), F.lit(original))
        values.append(F.when(value != NULL, text).alias(name))
    fits = F.size("parts") == len(columns)
    return parts.where(fits).select(*values, load), parts.where(~fits).select(
        "value", load, F.lit("wrong_number_of_values").alias("reason")
    )
