import datetime as dt
import os
import subprocess
import sys
from pathlib import Path

from quire.functions.times import ntz


def test_literal_does_not_depend_on_the_zone_of_the_process(spark):
    assert spark.range(1).select(ntz(dt.datetime(2025, 1, 1, 3, 4, 5, 6))).first()[0] == dt.datetime(2025, 1, 1, 3, 4, 5, 6)
    code = (
        "import datetime as dt; from pyspark.sql import SparkSession; from quire.functions.times import ntz;"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')"
        ".config('spark.sql.session.timeZone', 'UTC').getOrCreate();"
        "print('GOT', s.range(1).select(ntz(dt.datetime(2025, 1, 1)).cast('string')).first()[0])"
    )
    env = os.environ | {"TZ": "America/New_York", "PYTHONPATH": str(Path(__file__).parents[1])}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, check=True)
    assert "GOT 2025-01-01 00:00:00" in done.stdout
