"""Arrival of archives: a made-up listing with one late archive, and made-up batches of the stream."""

from __future__ import annotations

import datetime
import tempfile

from pyspark.sql import types as T

from cadlake.config import LINES_SCHEMA, SILVER_COLUMNS
from cadlake.streaming import incremental
from cadlake.streaming.landing import late_archive_months

LISTING = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("landed_at", T.TimestampType())])


def test_archive_landing_after_a_later_month_is_late(spark):
    d = datetime.datetime
    landing = spark.createDataFrame([
        ("ano=2025/mes=01/a.zip", d(2025, 2, 10)),
        ("ano=2025/mes=02/a.zip", d(2025, 3, 10)),
        ("ano=2025/mes=01/b.zip", d(2025, 4, 1)),
        ("2025-03/a.zip", d(2025, 4, 2)),
        ("ano=2025/mes=02/notes.txt", d(2025, 9, 1)),
        ("ano=2025/mes=02/c.zip", d(2025, 5, 1)),
    ], LISTING)
    lines = spark.createDataFrame([("ano=2025/mes=01/b.zip", "m", i, b"x") for i in range(1, 4)], LINES_SCHEMA)
    got = {r.mes_competencia: (r.late_archives, r.first_late_landed_at, r.late_lines)
           for r in late_archive_months(landing, lines).collect()}
    assert got == {"2025-01": (1, d(2025, 4, 1), 3), "2025-02": (1, d(2025, 5, 1), 0)}


def test_a_batch_that_has_not_ended_is_not_read(spark):
    layout = incremental.StreamLayout(tempfile.mkdtemp(prefix="cadlake-stream-"))
    silver = spark.createDataFrame([("x",) * len(SILVER_COLUMNS)], list(SILVER_COLUMNS))
    taken = spark.createDataFrame([("a.zip", datetime.datetime(2025, 2, 1), 0)],
                                  "file_path string, modificationTime timestamp, committed_batch int")
    counts = spark.createDataFrame([("2025-01", 1, 1)], "mes_competencia string, silver_rows long, new_companies long")
    for batch, listed in ((0, taken), (1, taken.limit(0)), (2, None)):
        silver.write.parquet(f"{layout.path('silver')}/batch_id={batch}")
        counts.write.parquet(f"{layout.path('month_counts')}/batch_id={batch}")
        if listed is not None:
            listed.write.parquet(f"{layout.path('processed')}/batch_id={batch}")
    assert incremental.current_silver(spark, layout).count() == 1
    assert [tuple(r) for r in incremental.month_counts(spark, layout).collect()] == [("2025-01", 1, 1)]
