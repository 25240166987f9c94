"""The plant's keyed time-series tables.

Each kind has one table keyed by ``(uuid, timestamp)`` with every column
NOT NULL. Tables are Parquet, registered in the session catalog and
partitioned by UTC day (a hidden ``day`` column), so that a load reads only
the days its batch touches. Parquet has no primary key; the load jobs in
``plantflow.plans.load`` keep the key unique and the columns non-null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.kinds import Kind
from plantflow.operators.keyed import day_of, exclude_stored
from plantflow.session import read_if_present


@dataclass(frozen=True)
class ReadingTable:
    """A kind's keyed table, by catalog name and storage folder.

    A table may stand on a ``base``: Parquet files of earlier readings that are
    only ever read. Loads then write nothing but new rows. With ``overlay``,
    for merges that change stored readings, the table's own rows hide those of
    the base that have the same key.
    """

    kind: Kind
    database: str
    location: str
    base: str | None = None
    overlay: bool = False

    @property
    def name(self) -> str:
        return f"{self.database}.{self.kind.table}"

    def exists(self, spark: SparkSession) -> bool:
        return spark.catalog.tableExists(self.name)

    def create_if_absent(self, spark: SparkSession) -> bool:
        """Create the table when no table of its name exists; True when created.

        An existing table is left as it is; its columns are not compared. Rows
        that an earlier session left in the folder belong to the new table.
        """
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        if self.exists(spark):
            return False
        spark.sql(self.kind.table_ddl(self.name, self.location))
        if read_if_present(spark, self.location, "day BIGINT") is not None:
            spark.catalog.recoverPartitions(self.name)
        return True

    def _with_base(self, spark: SparkSession, own: DataFrame, days: list[int] | None = None) -> DataFrame:
        if not self.base:
            return own
        older = spark.read.schema(self.kind.stored_schema).parquet(self.base)
        if days is not None:
            older = older.where(day_of(F.col("timestamp")).isin(days))
        return (exclude_stored(older, own) if self.overlay else older).unionByName(own)

    def read(self, spark: SparkSession) -> DataFrame:
        """The stored readings, without the hidden day column."""
        return self._with_base(spark, spark.table(self.name).select(*self.kind.stored_columns))

    def read_own_days(self, spark: SparkSession, days: list[int] | None) -> DataFrame:
        """Readings of the given days (all days for None) that the table holds itself."""
        t = spark.table(self.name)
        if days is not None:
            t = t.where(F.col("day").isin(days)) if days else t.where(F.lit(False))
        return t.select(*self.kind.stored_columns)

    def read_days(self, spark: SparkSession, days: list[int] | None) -> DataFrame:
        """Stored readings of the given days only (all days for None)."""
        return self._with_base(spark, self.read_own_days(spark, days), days)

    def _by_day(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            F.col("uuid").cast("string"),
            F.col("timestamp").cast("bigint"),
            *[F.col(m).cast("double") for m in self.kind.measure_names],
            day_of(F.col("timestamp")).alias("day"),
        )

    def append(self, rows: DataFrame) -> None:
        """Append readings in the stored shape; the day partition is derived."""
        self._by_day(rows).write.insertInto(self.name)

    def overwrite_days(self, rows: DataFrame) -> None:
        """Replace the table's own day partitions present in ``rows`` and leave the others."""
        self._by_day(rows).write.option("partitionOverwriteMode", "dynamic").insertInto(self.name, overwrite=True)


def snapshot_path(tables_dir: str, kind: Kind) -> str:
    return f"{tables_dir.rstrip('/')}/{kind.table}.parquet"


def stored_table_snapshot(spark: SparkSession, tables_dir: str, kind: Kind) -> DataFrame:
    """Read a kind's stored readings from a folder of Parquet table files."""
    return spark.read.schema(kind.stored_schema).parquet(snapshot_path(tables_dir, kind))
