"""The bronze -> silver -> gold chain as lazy DataFrames over raw tables.

Analytics that only need "the fact" or "the dimension" build them here
without writing intermediate tables: Catalyst prunes every column a query does
not use back to the Parquet scan, and the narrow layers fuse into the scan's
code-generated stage.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carteira.operators import layers
from carteira.sources.tables import read_raw, read_table, table_name


@dataclass
class LayerChain:
    """Lazy layer outputs built from the raw tables of one data folder."""

    spark: SparkSession
    data_dir: str
    as_of: object = None
    at: object = None
    options: dict = field(default_factory=dict)

    @cached_property
    def raw_users(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "raw_users")

    @cached_property
    def raw_transactions(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "raw_transactions")

    @cached_property
    def status_updates(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "status_updates")

    @cached_property
    def bronze_users(self) -> DataFrame:
        return layers.bronze_users(self.raw_users, self.at)

    @cached_property
    def bronze_transactions(self) -> DataFrame:
        return layers.bronze_transactions(self.raw_transactions, self.at)

    @cached_property
    def silver_users(self) -> DataFrame:
        return layers.silver_users(self.bronze_users, self.as_of, self.at)

    @cached_property
    def silver_transactions(self) -> DataFrame:
        return layers.silver_transactions(self.bronze_transactions, self.at)

    @cached_property
    def dim_users(self) -> DataFrame:
        return layers.dim_users(self.silver_users, self.silver_transactions, self.at)

    @cached_property
    def fact_transactions(self) -> DataFrame:
        return layers.fact_transactions(self.silver_transactions, self.at)


@dataclass
class StoredLayers:
    """The same layer outputs read from the tables a full refresh wrote.

    Scheduled analytics should read these instead of rebuilding the layers
    from raw data: each report then scans only the gold columns it needs.
    """

    spark: SparkSession
    namespace: str

    def _table(self, layer: str, table: str) -> DataFrame:
        return read_table(self.spark, table_name(self.namespace, layer, table))

    @property
    def bronze_users(self) -> DataFrame:
        return self._table("bronze", "users")

    @property
    def bronze_transactions(self) -> DataFrame:
        return self._table("bronze", "transactions")

    @property
    def silver_users(self) -> DataFrame:
        return self._table("silver", "users")

    @property
    def silver_transactions(self) -> DataFrame:
        return self._table("silver", "transactions")

    @property
    def dim_users(self) -> DataFrame:
        return self._table("gold", "dim_users")

    @property
    def fact_transactions(self) -> DataFrame:
        return self._table("gold", "fact_transactions")
