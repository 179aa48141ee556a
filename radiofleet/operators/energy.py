"""Battery life, daily energy use and airtime."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiofleet.functions import power
from radiofleet.functions.clock import DAY, HOUR, SECOND, utc_day
from radiofleet.functions.numeric import band, floor_div, is_valid_reading
from radiofleet.operators.delays import MIN_SAMPLE_SIZE, median_delay
from radiofleet.operators.fleet import observed_intervals
from radiofleet.operators.uplinks import valid_frames, valid_uplinks
from radiofleet.protocol import CONDITION_KEY, DEVICE_KEY
from radiofleet.scale.quantiles import order_statistics
from radiofleet.scale.running import Order, running_max, running

DUTY_CYCLE_LIMIT = 0.01


def _with_profile(
    df: DataFrame, profiles: DataFrame, sf_col: str = "spreading_factor"
) -> DataFrame:
    # There is only one profile per spreading factor, so Spark broadcasts the table automatically.
    return df.join(
        profiles.withColumnRenamed("spreading_factor", sf_col), sf_col, "left"
    )


def _with_battery_life(
    df: DataFrame,
    profiles: DataFrame,
    sf_col: str,
    interval_col: str,
    capacity_mah: float,
) -> DataFrame:
    """Add ``avg_current_ma`` and ``battery_days``; both are null without a profile or a positive interval."""
    avg_current_ma = power.average_current_ma(
        F.col("tx_ma"), F.col("tx_s"), F.col(interval_col)
    )
    return _with_profile(df, profiles, sf_col).select(
        *df.columns,
        avg_current_ma.alias("avg_current_ma"),
        power.battery_days(avg_current_ma, capacity_mah).alias("battery_days"),
    )


def estimate_battery_life(
    devices: DataFrame, profiles: DataFrame, capacity_mah: float = power.BATTERY_MAH
) -> DataFrame:
    """Estimate each device's mean current and battery life from its configured spreading factor and interval."""
    settings = devices.select(*DEVICE_KEY, "spreading_factor", "poll_interval_s")
    return _with_battery_life(
        settings, profiles, "spreading_factor", "poll_interval_s", capacity_mah
    )


def _latest_spreading_factors(frames: DataFrame) -> DataFrame:
    """Return the latest non-null ``spreading_factor`` for each observed device."""
    ordering_key = F.when(F.col("spreading_factor").isNotNull(), F.struct("ts", "seq"))
    latest_sf = F.max_by("spreading_factor", ordering_key).alias("spreading_factor")
    return valid_frames(frames).groupBy(*DEVICE_KEY).agg(latest_sf)


def observed_battery_life(
    frames: DataFrame, profiles: DataFrame, capacity_mah: float = power.BATTERY_MAH
) -> DataFrame:
    """Estimate each device's mean current and battery life from its latest spreading factor and median KEEPALIVE gap."""
    settings = _latest_spreading_factors(frames).join(
        observed_intervals(frames), list(DEVICE_KEY), "left"
    )
    return _with_battery_life(
        settings, profiles, "spreading_factor", "observed_interval_s", capacity_mah
    )


def daily_energy_use(frames: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the charge each device used per UTC day, for the radio alone and in total including sleep."""
    radio_charge_mas = F.sum(power.frame_charge_mas(F.col("tx_ma"), F.col("tx_s")))
    sleep_s = F.greatest(
        DAY / SECOND - F.sum(power.frame_awake_s(F.col("tx_s"))), F.lit(0.0)
    )
    seconds_per_hour = HOUR / SECOND
    return (
        _with_profile(valid_uplinks(frames, "spreading_factor"), profiles)
        .groupBy(*DEVICE_KEY, utc_day(F.col("us")).alias("day"))
        .agg(
            F.count("*").alias("frames"),
            F.count_if(F.col("tx_ma").isNull()).alias("unprofiled_frames"),
            (radio_charge_mas / seconds_per_hour).alias("radio_mah"),
            ((radio_charge_mas + power.SLEEP_MA * sleep_s) / seconds_per_hour).alias(
                "total_mah"
            ),
        )
    )


def airtime_duty_cycle(frames: DataFrame, limit: float = DUTY_CYCLE_LIMIT) -> DataFrame:
    """Compute each device's airtime per UTC hour and flag whether it exceeds ``limit``, a fraction of the hour."""
    spreading_factor = power.parse_spreading_factor(F.col("spreading_factor"))
    frames_with_airtime = frames.filter(spreading_factor.isNotNull()).withColumn(
        "on_air", power.airtime_us(spreading_factor, F.octet_length("payload"))
    )
    return (
        valid_uplinks(frames_with_airtime, "on_air")
        .groupBy(
            *DEVICE_KEY,
            F.timestamp_micros(floor_div(F.col("us"), HOUR) * HOUR).alias("hour_start"),
        )
        .agg(F.count("*").alias("frames"), F.sum("on_air").alias("airtime_us"))
        .withColumn("over_limit", F.col("airtime_us") > round(limit * HOUR))
    )


def recommend_spreading_factor(
    frames: DataFrame, margin_db: float = 10.0, min_readings: int = MIN_SAMPLE_SIZE
) -> DataFrame:
    """Recommend the fastest spreading factor at which 90% of a device's frames would have an SNR margin of ``margin_db``.

    If none qualifies, the slowest is recommended and ``margin_met`` is false. Every observed device has a row, but
    the recommendation is null with fewer than ``min_readings`` readings. ``airtime_ratio`` is a KEEPALIVE's airtime
    (a proxy for its energy) at the recommended spreading factor divided by its airtime at the device's latest one.
    """
    readings = valid_uplinks(frames.filter(is_valid_reading(F.col("snr"))), "snr")
    snr_p10 = order_statistics(
        readings, DEVICE_KEY, "snr", {"snr_p10": lambda n: F.ceil(n / 10)}
    )
    viable_sfs = [
        F.when(F.col("snr_p10") >= snr_floor + margin_db, sf_label)
        for sf_label, snr_floor in power.SNR_FLOOR_DB.items()
    ]
    recommended_airtime, current_airtime = (
        power.airtime_us(power.parse_spreading_factor(F.col(name)), F.lit(1))
        for name in ("recommended_sf", "spreading_factor")
    )
    has_enough_readings = F.col("readings") >= max(min_readings, 1)
    return (
        _latest_spreading_factors(frames)
        .join(snr_p10.withColumnRenamed("n", "readings"), list(DEVICE_KEY), "left")
        .fillna(0, ["readings"])
        .withColumn(
            "recommended_sf",
            F.when(has_enough_readings, F.coalesce(*viable_sfs, F.lit("SF12"))),
        )
        .withColumn(
            "margin_met",
            F.when(has_enough_readings, F.coalesce(*viable_sfs).isNotNull()),
        )
        .withColumn("airtime_ratio", recommended_airtime / current_airtime)
    )


def latency_energy_tradeoff(
    log: DataFrame, profiles: DataFrame, capacity_mah: float = power.BATTERY_MAH
) -> DataFrame:
    """Compare median delay and battery life per test condition. ``log`` must include the condition columns.

    A condition is ``efficient`` if it is Pareto-optimal: no other is as good on both metrics and better on one.
    In ascending order of delay, these are the conditions that set the running maximum of battery life.
    """
    median_delays = median_delay(
        log.filter("run_sf IS NOT NULL AND run_interval_s > 0"), CONDITION_KEY
    )
    conditions = _with_battery_life(
        median_delays.withColumnRenamed("median_s", "median_delay_s"),
        profiles,
        *CONDITION_KEY,
        capacity_mah,
    )
    battery_days = F.col("battery_days")
    delay = F.col("median_delay_s")
    ranking_key = F.when(
        battery_days.isNotNull(), F.struct(battery_days, (-delay).alias("speed"))
    )
    delay_order = Order([], ["median_delay_s", "drain"], band(delay))
    return running(
        conditions.withColumn("drain", -battery_days),
        delay_order,
        {"best": running_max(ranking_key)},
    ).select(*conditions.columns, (ranking_key == F.col("best")).alias("efficient"))
