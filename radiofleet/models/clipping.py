"""Mean delay after sigma clipping, which removes outliers caused by stale sessions and clock jumps.

Clipping can take dozens of iterations, but it only trims the two tails of a group. Spark therefore reduces
each group to a bounded set of histogram *cells*: individual values in the tails and whole bands in between. A task
then runs as many iterations as the cells allow. The data is only rescanned when a clipping bound falls inside a band.
"""

import math
from collections import deque
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from radiofleet.functions.numeric import band
from radiofleet.operators.delays import completed_delays, delay_aggregates
from radiofleet.scale.joins import null_safe_join
from radiofleet.sources.scratch import materialize

TAIL_VALUES = 100_000

_CLIP_RESULT_SCHEMA = (
    "n BIGINT, rounds BIGINT, low BIGINT, high BIGINT, settled BOOLEAN"
)


def _build_histogram_cells(
    value_counts: DataFrame, by: Sequence[str], tail_values: int
) -> DataFrame:
    group_window = Window.partitionBy(*by)
    tail_rank = F.least(
        *(
            F.sum("count").over(group_window.orderBy(direction("band")))
            for direction in (F.asc, F.desc)
        )
    )
    bands = (
        value_counts.groupBy(*by, "band")
        .count()
        .select(*by, "band", (tail_rank <= tail_values).alias("in_tail"))
    )
    value = F.col("value").cast("decimal(19)")
    frequency = F.col("count")
    return (
        null_safe_join(value_counts, bands, [*by, "band"])
        .groupBy(
            *by, "band", F.when(F.col("in_tail"), F.col("value")).alias("tail_value")
        )
        .agg(
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
            F.sum(frequency).alias("n"),
            F.sum(frequency * value).alias("total"),
            F.sum(frequency * value * value).alias("squares"),
        )
    )


def _sigma_clip(cells: pa.Table, sigmas: Fraction) -> dict:
    """Narrow the range until it converges or a bound falls inside a cell, using exact integer arithmetic."""
    columns = ("least", "greatest", "n", "total", "squares")
    retained = deque(
        sorted(zip(*(map(int, cells[name].to_pylist()) for name in columns)))
    )
    n, total, sum_squares = (
        sum(cell[index] for cell in retained) for index in (2, 3, 4)
    )
    result = {
        "n": n,
        "rounds": 0,
        "low": retained[0][0],
        "high": retained[-1][1],
        "settled": False,
    }
    while result["low"] <= retained[0][0] and retained[-1][1] <= result["high"]:
        # x is retained if |n * x - total| <= n * sigmas * sd.
        threshold = math.isqrt(
            sigmas**2 * n * (n * sum_squares - total**2) // max(n - 1, 1)
        )
        low = max(retained[0][0], -((threshold - total) // n))
        high = min(retained[-1][1], (total + threshold) // n)
        if (low, high) == (retained[0][0], retained[-1][1]):
            return result | {"settled": True}
        result |= {"rounds": result["rounds"] + 1, "low": low, "high": high}
        while retained[0][1] < low or retained[-1][0] > high:
            cell = retained.popleft() if retained[0][1] < low else retained.pop()
            n = n - cell[2]
            total = total - cell[3]
            sum_squares = sum_squares - cell[4]
    return result


def _filter_within_ranges(
    df: DataFrame, ranges: DataFrame, by: Sequence[str]
) -> DataFrame:
    return null_safe_join(df, ranges, by).filter("value BETWEEN low AND high")


def clipped_delay_means(
    log: DataFrame,
    by: Sequence[str] = (),
    sigmas: float = 3.0,
    tail_values: int = TAIL_VALUES,
) -> DataFrame:
    """Iteratively drop delays more than ``sigmas`` sample standard deviations from the mean of the remaining delays.

    Returns, per group, the total count ``n``, the count ``kept``, the ``rounds`` that dropped any, and clipped statistics.
    """
    if sigmas < 1:
        raise ValueError(
            "clipping at less than one standard deviation could remove every delay"
        )
    delay_counts = (
        completed_delays(log).groupBy(*by, F.col("delay_ms").alias("value")).count()
    )
    value_counts = materialize(delay_counts.withColumn("band", band(F.col("value"))))
    schema = StructType(
        [*log.select(*by).schema, *StructType.fromDDL(_CLIP_RESULT_SCHEMA)]
    )

    def clip_group(cells: pa.Table) -> pa.Table:
        result = {
            name: [value]
            for name, value in _sigma_clip(cells, Fraction(sigmas)).items()
        }
        return pa.table({key: cells[key][:1] for key in by} | result)

    pass_results, remaining = [], value_counts
    while True:
        pass_results.append(
            materialize(
                _build_histogram_cells(remaining, by, tail_values)
                .groupBy(*by)
                .applyInArrow(clip_group, schema)
            )
        )
        unconverged = pass_results[-1].filter("NOT settled")
        if unconverged.isEmpty():
            break
        remaining = _filter_within_ranges(value_counts, unconverged, by).select(
            *value_counts.columns
        )

    ranges = (
        reduce(DataFrame.unionByName, pass_results)
        .groupBy(*by)
        .agg(
            F.max("n").alias("n"),
            F.sum("rounds").cast("int").alias("rounds"),
            F.max("low").alias("low"),
            F.min("high").alias("high"),
        )
    )
    return (
        _filter_within_ranges(
            completed_delays(log).select(*by, F.col("delay_ms").alias("value")),
            ranges,
            by,
        )
        .groupBy(*by, "n", "rounds")
        .agg(F.count("*").alias("kept"), *delay_aggregates("value"))
        .select(*by, "n", "kept", "rounds", "mean_s", "sd_s", "min_s", "max_s")
    )
