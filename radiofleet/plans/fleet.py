"""Fleet health queries: battery life, airtime, configuration and link quality."""

from pyspark.sql import DataFrame, SparkSession

from radiofleet.models import link_profiles, unusual_devices
from radiofleet.operators import energy, fleet, polling, signal
from radiofleet.sources.tables import read_table


def estimate_battery_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's battery life from its configured settings."""
    devices = read_table(spark, data_dir, "fleet_devices")
    profiles = read_table(spark, data_dir, "power_profiles")
    return energy.estimate_battery_life(devices, profiles)


def observed_battery_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's battery life from its observed settings."""
    frames = read_table(spark, data_dir, "uplink_frames")
    profiles = read_table(spark, data_dir, "power_profiles")
    return energy.observed_battery_life(frames, profiles)


def daily_energy_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the battery charge each device used per day."""
    frames = read_table(spark, data_dir, "uplink_frames")
    profiles = read_table(spark, data_dir, "power_profiles")
    return energy.daily_energy_use(frames, profiles)


def airtime_duty_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's hourly time on air, against a 1% duty cycle."""
    return energy.airtime_duty_cycle(read_table(spark, data_dir, "uplink_frames"))


def keepalive_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lost KEEPALIVEs and outages per device."""
    frames = read_table(spark, data_dir, "uplink_frames")
    devices = read_table(spark, data_dir, "fleet_devices")
    return fleet.keepalive_loss(frames, devices)


def fleet_config_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that are missing from the inventory, not reporting, or deviating from their configuration."""
    frames = read_table(spark, data_dir, "uplink_frames")
    devices = read_table(spark, data_dir, "fleet_devices")
    return fleet.fleet_config_drift(frames, devices)


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of active devices per day and per trailing week."""
    return fleet.approx_active_devices(read_table(spark, data_dir, "uplink_frames"))


def messaging_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of devices linked by commands."""
    return fleet.messaging_groups(read_table(spark, data_dir, "message_log"))


def weakest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three devices with the lowest median RSSI in each network."""
    return signal.weakest_links(read_table(spark, data_dir, "uplink_frames"))


def signal_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uplinks whose RSSI is at least 10 dB below the device's rolling mean."""
    return signal.signal_drop_alerts(read_table(spark, data_dir, "uplink_frames"))


def recommend_spreading_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the fastest spreading factor that each device's link supports, with the resulting airtime."""
    return energy.recommend_spreading_factor(
        read_table(spark, data_dir, "uplink_frames")
    )


def cluster_link_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into three classes of link quality."""
    return link_profiles.cluster_link_profiles(
        read_table(spark, data_dir, "uplink_frames")
    )


def flag_unusual_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's anomaly score relative to the fleet."""
    frames = read_table(spark, data_dir, "uplink_frames")
    devices = read_table(spark, data_dir, "fleet_devices")
    return unusual_devices.flag_unusual_devices(frames, devices)


def plan_polling_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each target's wait times, queue depth and battery life at 60, 120 and 180 second polling intervals."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("queued_commands", "fleet_devices", "power_profiles")
    )
    return polling.plan_polling_intervals(*tables)
