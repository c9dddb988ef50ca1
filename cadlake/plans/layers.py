"""The pipeline's layers over one folder of register tables, built lazily.

Each property returns a lazy DataFrame; nothing runs until an action. The
dimension tables are small and fixed in size; the line table grows with the
data and is only scanned, filtered and projected before the single key
shuffle of deduplication.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cadlake.config import DEFAULT_RULES, Rules
from cadlake.operators import geography, gold, silver
from cadlake.operators.joins import stored_side
from cadlake.sources import lines as line_src
from cadlake.sources.tables import read_table


@dataclass
class RegisterLayers:
    """Lazy layers for the tables under ``root`` (``<name>.parquet`` each)."""

    spark: SparkSession
    root: str
    year: int = 2025
    month: int | None = None
    rules: Rules = field(default_factory=lambda: DEFAULT_RULES)
    use_exceptions: bool = True

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("estab_lines")

    @cached_property
    def records(self) -> DataFrame:
        """All parsed records of kept members, every month."""
        return line_src.parse_records(self.lines, self.rules.layout)

    @cached_property
    def period_records(self) -> DataFrame:
        """Parsed records of the chosen year (or month)."""
        return line_src.select_period(self.records, self.year, self.month)

    @cached_property
    def silver(self) -> DataFrame:
        return silver.build_silver(self.lines, self.year, self.month, self.rules)

    @cached_property
    def lookup(self) -> DataFrame:
        return geography.read_code_lookup(self.table("mun_lookup"), self.rules.code_width)

    @cached_property
    def authority(self) -> DataFrame:
        return geography.conform_authority(self.table("ibge_areas"))

    @cached_property
    def exceptions(self) -> DataFrame:
        source = self.table("geo_exceptions") if self.use_exceptions else None
        return geography.load_exceptions(self.spark, source, self.rules.code_width)

    @cached_property
    def master(self) -> DataFrame:
        """Built and stored once for these layers: enrichment and the cause reports read it."""
        return stored_side(geography.build_geo_master(self.lookup, self.authority, self.exceptions, self.rules), "master")

    @cached_property
    def gold(self) -> DataFrame:
        return geography.enrich_geography(self.silver, self.master)

    @cached_property
    def gold_contract(self) -> DataFrame:
        return gold.project_gold(self.gold, diagnostic=True)

    @cached_property
    def final(self) -> DataFrame:
        return gold.final_table(self.gold, "first")

    @cached_property
    def final_latest(self) -> DataFrame:
        return gold.final_table(self.gold, "latest")

    def with_exceptions(self, exceptions: DataFrame | None) -> "RegisterLayers":
        """The same layers with another exception table (None: name matching only)."""
        other = RegisterLayers(self.spark, self.root, self.year, self.month, self.rules, exceptions is not None)
        if exceptions is not None:
            other.__dict__["exceptions"] = exceptions
        return other
