"""Stream history stored as plain Parquet, laid out so that time filters read only the matching hours."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from radiofleet.functions.clock import DAY, MAX_TIME_US, HOUR
from radiofleet.functions.numeric import floor_div
from radiofleet.sources.results import AppendTable, get_latest_rows
from radiofleet.sources.tables import empty_dataframe

_LAYOUT_SCHEMA = "epoch_hour BIGINT, batch BIGINT, day BIGINT"
# Files are sorted by hour for Parquet page skipping. Hourly partitions would create a small file per late record.
_ROWS_PER_PAGE = 1000


def _in_predicate(column: str, values: Iterable[int]) -> str:
    return f"{column} IN ({', '.join(map(str, sorted(values))) or 'NULL'})"


class Journal(AppendTable):
    """An append-only table partitioned as ``batch=<n>/day=<d>``.

    ``us`` is a SQL expression for a row's event time in epoch microseconds; null is treated as 0.
    With a ``key``, each batch upserts the keys it contains, and their event time must not change.
    Reads take an exclusive upper batch number, ``before``, so that a retried micro-batch sees the same rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        us: str = "unix_micros(ts)",
        key: Sequence[str] = (),
    ) -> None:
        super().__init__(
            spark,
            path,
            StructType.fromDDL(schema) if isinstance(schema, str) else schema,
        )
        self.key = key
        self._us = F.expr(f"coalesce({us}, 0)")

    def write(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        return super().write(df.select(*self.schema.names), batch).drop("day")

    def read_range(
        self, start_us: int, end_us: int = MAX_TIME_US, before: int = MAX_TIME_US
    ) -> DataFrame:
        """Read the rows with an event time between ``start_us`` and ``end_us``, inclusive."""
        day_range, hour_range = (
            f"BETWEEN {start_us // unit} AND {end_us // unit}" for unit in (DAY, HOUR)
        )
        return self._where(
            f"day {day_range} AND epoch_hour {hour_range}", before
        ).filter(self._us.between(start_us, end_us))

    def read_around(
        self, df: DataFrame, reach_us: int = 0, before: int = MAX_TIME_US
    ) -> DataFrame:
        """Read all rows in the hours that are within ``reach_us`` of any event time in ``df``."""
        hour_range = F.sequence(
            *(floor_div(self._us + offset, HOUR) for offset in (-reach_us, reach_us))
        )
        hours = df.select(F.explode(hour_range)).distinct().collect() if before else []
        return self._in_hours([hour for (hour,) in hours], before)

    def unseen(self, df: DataFrame, id_column: str, before: int) -> DataFrame:
        """Deduplicate ``df`` against earlier batches on ``id_column``, scanning only its own hours and ID range."""
        if not before:
            return df
        hours, min_id, max_id = df.agg(
            F.collect_set(floor_div(self._us, HOUR)), F.min(id_column), F.max(id_column)
        ).first()
        existing_df = self._in_hours(hours, before).filter(
            F.col(id_column).between(F.lit(min_id), F.lit(max_id))
        )
        return df.join(existing_df, id_column, "left_anti")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(
            StructType([*self.schema, *StructType.fromDDL(_LAYOUT_SCHEMA)])
        )

    def _save(self, df: DataFrame, folder: str) -> None:
        dated_df = df.withColumns(
            {"epoch_hour": floor_div(self._us, HOUR), "day": floor_div(self._us, DAY)}
        )
        writer = dated_df.sortWithinPartitions("day", "epoch_hour").write.partitionBy(
            "day"
        )
        writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE).parquet(folder)

    def _content(self, batches: Sequence[int]) -> DataFrame:
        return self._where("true", batches[-1] + 1)

    def _in_hours(self, hours: Sequence[int], before: int) -> DataFrame:
        days = {hour * HOUR // DAY for hour in hours}
        return self._where(
            f"{_in_predicate('day', days)} AND {_in_predicate('epoch_hour', hours)}",
            before,
        )

    def _where(self, condition: str, before: int) -> DataFrame:
        if not (batches := [batch for batch in self.batches() if batch < before]):
            return empty_dataframe(self.spark, self.schema)
        df = (
            self._reader()
            .parquet(self.path)
            .filter(f"batch < {before} AND {condition}")
        )
        return (
            get_latest_rows(df, self.key) if self.key and len(batches) > 1 else df
        ).select(*self.schema.names)
