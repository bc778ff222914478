"""Named tables in a folder of parquet files (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

ORIGIN_TABLES = ("org_unit", "app_user", "unit_entry", "integration_mapping")
DESTINATION_TABLES = ("person", "person_site_map", "org_group", "org_group_map",
                      "building", "group_setting")
CONFIG_TABLES = ("id_lookup", "column_map")


class Tables:
    """Lazy access to the tables of one folder.

    Each attribute is a DataFrame over ``<folder>/<name>.parquet``; nothing is
    read until an action runs, and Spark prunes columns and pushes filters
    into the scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    @cached_property
    def lookup(self) -> DataFrame:
        """The id lookup with every text cell trimmed."""
        from parity.operators.lookup import clean_lookup
        return clean_lookup(self.table("id_lookup"), order_col="seq")

    @cached_property
    def mapping(self) -> DataFrame:
        """The normalised column mapping."""
        from parity.operators.mapping import normalize_mapping
        return normalize_mapping(self.table("column_map"))
