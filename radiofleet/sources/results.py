"""Result tables with idempotent writes, so retrying after a failure neither loses nor duplicates rows.

A table is a directory of numbered Parquet directories, called *batches*. Each batch is written to a hidden staging
path and committed by renaming, so readers never see partial output. Committed batches are immutable.
Like a streaming checkpoint, this requires a single writer and a file system with atomic renames.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from radiofleet.scale.joins import null_safe_join
from radiofleet.sources.location import Location
from radiofleet.sources.scratch import run_concurrently
from radiofleet.sources.tables import empty_dataframe


class AppendTable:
    """An append-only table that is the union of its batches. Also readable with ``spark.read.parquet(path)``.

    Reading before the first batch returns an empty DataFrame if ``schema`` is set, and raises an error otherwise.
    """

    _prefix = "batch="

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = Location(self.spark, self.path).children()
        return sorted(
            int(name.removeprefix(self._prefix))
            for name in names
            if name.startswith(self._prefix)
        )

    def has(self, batch: int) -> bool:
        """Return whether the batch has been committed."""
        return Location(self.spark, self._folder(batch)).exists()

    def write(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Write a batch (the next one by default) unless it already exists, and return the stored batch."""
        if batch is None:
            batch = max(self.batches(), default=-1) + 1
        if not self.has(batch):
            staging_path = f"{self.path}/_writing-{uuid.uuid4().hex}"
            self._save(df, staging_path)
            Location(self.spark, staging_path).rename_to(
                Location(self.spark, self._folder(batch))
            )
        return self.spark.read.schema(df.schema).parquet(self._folder(batch))

    def write_new(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Write the rows whose key is not yet in the table as the next batch."""
        return self.write(self.lacking(df, key))

    def lacking(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not yet in the table."""
        return (
            null_safe_join(df, self.read(), key, "left_anti") if self.batches() else df
        )

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._read(self.batches())

    def read_batch(self, batch: int) -> DataFrame:
        """Read a single batch."""
        return self._reader().parquet(self._folder(batch))

    def read_before(self, batch: int) -> DataFrame:
        """Read the table as it was before ``batch``. The result is stable across retries of that batch."""
        return self._read([batch_id for batch_id in self.batches() if batch_id < batch])

    def scan(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        return (
            self._reader()
            .option("basePath", self.path)
            .parquet(*map(self._folder, batch_ids))
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(self.schema) if self.schema else self.spark.read

    def _save(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def _folder(self, batch: int) -> str:
        return f"{self.path}/{self._prefix}{batch}"

    def _read(self, batch_ids: Sequence[int]) -> DataFrame:
        if batch_ids:
            return self._content(batch_ids)
        if self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return empty_dataframe(self.spark, self.schema)

    def _content(self, batch_ids: Sequence[int]) -> DataFrame:
        return self.scan(batch_ids).drop("batch")


class SnapshotTable(AppendTable):
    """A table in which each batch is a full snapshot. Older snapshots stay readable until the owner expires them."""

    # Avoid a partition-style name so that reading the directory directly cannot return all snapshots at once.
    _prefix = "snapshot-"

    def _content(self, batch_ids: Sequence[int]) -> DataFrame:
        return self.read_batch(batch_ids[-1])


class UpsertTable(AppendTable):
    """A merge-on-read table in which each batch upserts rows by key. Writes never rewrite existing data."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = list(key)

    def _content(self, batch_ids: Sequence[int]) -> DataFrame:
        return (
            get_latest_rows(self.scan(batch_ids), self.key)
            if len(batch_ids) > 1
            else self.read_batch(batch_ids[0])
        )


def get_latest_rows(versions_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key's rows from the latest ``batch`` that contains that key."""
    batch_rank = F.rank().over(Window.partitionBy(*key).orderBy(F.desc("batch")))
    return (
        versions_df.withColumn("_age", batch_rank)
        .filter("_age = 1")
        .drop("_age", "batch")
    )


def write_tables_concurrently(
    outputs: Mapping[AppendTable, DataFrame | Callable[[], DataFrame]],
    batch: int | None = None,
) -> list[DataFrame]:
    """Write a batch to several tables concurrently. Pass a callable if building a DataFrame triggers Spark jobs."""

    def write_table(table: AppendTable) -> DataFrame:
        df_or_factory = outputs[table]
        return table.write(
            df_or_factory() if callable(df_or_factory) else df_or_factory, batch
        )

    return run_concurrently(
        next(iter(outputs)).spark, *(partial(write_table, table) for table in outputs)
    )
