"""The landing area as a stream: archives are processed as they arrive and
Silver, rejects and month counts are kept current, exactly once.

A ``binaryFile`` stream lists new archives (paths only, never contents) in
arrival order. Each micro-batch runs the batch pipeline on its archives and
writes every output under ``batch_id=<n>`` with overwrite, so a batch that
is replayed after a failure replaces its own output instead of adding to it.
Spark's checkpoint records which archives each committed batch took, so a
restart resumes after the last committed archive. A batch's list of processed
archives is written last, and readers take only batches that have one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadlake.config import DEFAULT_RULES, SILVER_COLUMNS, Rules
from cadlake.operators.silver import build_silver
from cadlake.sources import archives


@dataclass
class StreamLayout:
    """Folders of a streaming ingest under one output root."""

    root: str
    checkpoint: str = ""
    tables: tuple[str, ...] = field(default=("silver", "processed", "unreadable", "short_members", "month_counts",
                                             "month_pairs"))

    def __post_init__(self):
        self.checkpoint = self.checkpoint or f"{self.root}/_checkpoint"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"


def _batch_path(layout: StreamLayout, table: str, batch_id: int) -> str:
    return f"{layout.path(table)}/batch_id={batch_id}"


def archive_stream(spark: SparkSession, landing_root: str, max_files: int = 1000) -> DataFrame:
    """New archives under the landing root, oldest modification time first."""
    files = (spark.readStream.format("binaryFile").schema(archives.BINARY_FILE_SCHEMA)
             .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.zip")
             .option("maxFilesPerTrigger", max_files).option("latestFirst", "false")
             .option("maxFileAge", "36500d")
             .load(landing_root))
    return files.select("path", archives.relative_path("path", landing_root).alias("file_path"),
                        "modificationTime", "length")


def process_batch(spark: SparkSession, listing: DataFrame, batch_id: int, layout: StreamLayout,
                  year: int, rules: Rules) -> None:
    """Run the batch pipeline on one micro-batch of archives; idempotent per batch."""
    min_fields = rules.layout.min_fields
    processed = listing.select("file_path", "modificationTime", F.lit(batch_id).alias("committed_batch"))
    # A batch that runs again isn't whole until its end.
    processed.limit(0).write.mode("overwrite").parquet(_batch_path(layout, "processed", batch_id))
    inp = archives.read_archives(spark, "", listing)
    silver = build_silver(inp.kept_lines(min_fields), year, rules=rules, gate_members=False)
    silver.write.mode("overwrite").parquet(_batch_path(layout, "silver", batch_id))
    inp.short_members(min_fields).write.mode("overwrite").parquet(_batch_path(layout, "short_members", batch_id))
    inp.unreadable.write.mode("overwrite").parquet(_batch_path(layout, "unreadable", batch_id))
    update_month_counts(spark, layout, batch_id)
    processed.write.mode("overwrite").parquet(_batch_path(layout, "processed", batch_id))


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/batch_id=*")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


PAIR_SCHEMA = "cnpj_basico STRING, batch_id INT, mes_competencia STRING"


def _read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Pairs stored as ``batch_id=<n>/mes_competencia=<m>``: filters on both
    prune folders, so a batch reads only its own months' history."""
    try:
        return spark.read.schema(PAIR_SCHEMA).option("basePath", path).parquet(f"{path}/batch_id=*/mes_competencia=*")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], PAIR_SCHEMA)
        raise


COUNT_SCHEMA = "mes_competencia STRING, silver_rows BIGINT, new_companies BIGINT, batch_id INT"


def update_month_counts(spark: SparkSession, layout: StreamLayout, batch_id: int) -> None:
    """Per month of this batch: its Silver rows and the companies not seen in
    any earlier batch. Earlier pairs are read only for the batch's months and
    only from batches before this one, so a replay computes the same delta."""
    silver = spark.read.parquet(_batch_path(layout, "silver", batch_id))
    pairs = silver.select("mes_competencia", "cnpj_basico").distinct()
    months = [r.mes_competencia for r in pairs.select("mes_competencia").distinct().collect()]
    seen = (_read_pairs(spark, layout.path("month_pairs"))
            .where(F.col("mes_competencia").isin(months) & (F.col("batch_id") < batch_id))
            .select("mes_competencia", "cnpj_basico"))
    new = pairs.join(seen, ["mes_competencia", "cnpj_basico"], "left_anti")
    new.write.mode("overwrite").partitionBy("mes_competencia").parquet(_batch_path(layout, "month_pairs", batch_id))
    rows = silver.groupBy("mes_competencia").agg(F.count(F.lit(1)).alias("silver_rows"))
    pairs_path = _batch_path(layout, "month_pairs", batch_id)
    added = (spark.read.schema("cnpj_basico STRING, mes_competencia STRING").option("basePath", pairs_path)
             .parquet(pairs_path)
             .groupBy("mes_competencia").agg(F.count(F.lit(1)).alias("new_companies")))
    (rows.join(added, "mes_competencia", "full_outer")
     .select("mes_competencia", F.coalesce("silver_rows", F.lit(0)).cast("long").alias("silver_rows"),
             F.coalesce("new_companies", F.lit(0)).cast("long").alias("new_companies"))
     .write.mode("overwrite").parquet(_batch_path(layout, "month_counts", batch_id)))


def start_ingest(spark: SparkSession, landing_root: str, layout: StreamLayout, year: int = 2025,
                 rules: Rules = DEFAULT_RULES, max_files: int = 1000, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start the incremental ingest. ``available_now`` processes what has
    landed and stops; otherwise it polls every ``processing_time``."""
    stream = archive_stream(spark, landing_root, max_files)

    def each(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, batch_id, layout, year, rules)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", layout.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


SILVER_SCHEMA = ", ".join(f"{c} STRING" for c in SILVER_COLUMNS) + ", batch_id INT"


def _whole_batches(spark: SparkSession, layout: StreamLayout, table: str, schema: str) -> DataFrame:
    """The rows of a table from batches that were written to their end."""
    whole = processed_archives(spark, layout).select("batch_id").distinct()
    return _read_batches(spark, layout.path(table), schema).join(whole, "batch_id", "left_semi")


def current_silver(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Silver as of the last whole batch."""
    return _whole_batches(spark, layout, "silver", SILVER_SCHEMA).select(*SILVER_COLUMNS)


def processed_archives(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Archives taken by each batch."""
    return _read_batches(spark, layout.path("processed"),
                         "file_path STRING, modificationTime TIMESTAMP, committed_batch INT, batch_id INT")


def month_counts(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Running Silver rows and distinct companies per month."""
    deltas = _whole_batches(spark, layout, "month_counts", COUNT_SCHEMA)
    return deltas.groupBy("mes_competencia").agg(
        F.sum("silver_rows").cast("long").alias("silver_rows"),
        F.sum("new_companies").cast("long").alias("companies"))
