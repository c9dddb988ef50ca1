"""Arrival order of archives in the landing area."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadlake.functions.columns import month_from_path


def archive_listing(landing: DataFrame) -> DataFrame:
    """Landing objects that are ``.zip`` archives naming a month."""
    return (landing.select("file_path", "landed_at", month_from_path("file_path").alias("mes_competencia"))
            .where(F.lower(F.col("file_path")).endswith(".zip") & F.col("mes_competencia").isNotNull()))


def late_archive_months(landing: DataFrame, lines: DataFrame) -> DataFrame:
    """Months holding an archive that landed after some archive of a later month.

    The earliest landing of any later month is a suffix minimum over the
    per-month minima (one row per month); archives are compared with it
    through a broadcast of that small table. Lines are counted per archive
    with map-side aggregation.
    """
    archives = archive_listing(landing)
    per_month = archives.groupBy("mes_competencia").agg(F.min("landed_at").alias("_first"))
    later = Window.orderBy("mes_competencia").rowsBetween(1, Window.unboundedFollowing)
    bound = per_month.select("mes_competencia", F.min("_first").over(later).alias("_later_first"))
    # ``bound`` has one row per month named in the listing: bounded by the calendar.
    late = (archives.join(F.broadcast(bound), "mes_competencia")
            .where(F.col("_later_first").isNotNull() & (F.col("landed_at") > F.col("_later_first"))))
    line_counts = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("_lines"))
    return (late.join(line_counts, "file_path", "left")
            .groupBy("mes_competencia").agg(
                F.count(F.lit(1)).alias("late_archives"),
                F.min("landed_at").alias("first_late_landed_at"),
                F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("late_lines")))
