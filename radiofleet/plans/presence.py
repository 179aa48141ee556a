"""Queries for device presence, registration and rosters."""

from pyspark.sql import DataFrame, SparkSession

from radiofleet.jobs import presence as presence_job
from radiofleet.operators import presence, registry, rosters
from radiofleet.sources.scratch import create_scratch_folder
from radiofleet.sources.tables import read_table, table_path


def device_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table of two-byte device addresses."""
    return registry.device_addresses(read_table(spark, data_dir, "uplink_frames"))


def address_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses shared by multiple devices in the same network."""
    return registry.address_collisions(read_table(spark, data_dir, "uplink_frames"))


def device_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's latest frame, and whether the device was active as of its network's last frame."""
    return presence.device_last_seen(read_table(spark, data_dir, "uplink_frames"))


def presence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which each device was active."""
    return presence.presence_intervals(read_table(spark, data_dir, "uplink_frames"))


def peak_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each network's daily peak of concurrently active devices."""
    return presence.peak_active_devices(read_table(spark, data_dir, "uplink_frames"))


def upsert_presence_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive into the saved registry and return the outcome for each device."""
    archive_path = table_path(data_dir, "uplink_frames")
    seed_path = table_path(data_dir, "presence_registry")
    return presence_job.upsert_presence_registry(
        spark, archive_path, create_scratch_folder(spark), seed_path
    )


def registry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's registration periods per run, with the eviction sweep that ended each one."""
    return registry.registry_spells(read_table(spark, data_dir, "message_log"))


def roster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peers active at each DISCOVER, in registration order."""
    return rosters.roster_members(read_table(spark, data_dir, "uplink_frames"))


def pack_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the roster frame that answers each DISCOVER."""
    return rosters.pack_rosters(read_table(spark, data_dir, "uplink_frames"))


def roster_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each DISCOVER's active and addressable peer counts, with success and capacity overflow flags."""
    return rosters.roster_outcomes(read_table(spark, data_dir, "uplink_frames"))


def explode_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each sent roster into one row per listed peer."""
    return rosters.explode_rosters(read_table(spark, data_dir, "downlink_frames"))


def roster_discovery_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of peers listed in each run's rosters with the number configured for the run."""
    downlinks = read_table(spark, data_dir, "downlink_frames")
    runs = read_table(spark, data_dir, "experiment_runs")
    return rosters.roster_discovery_accuracy(downlinks, runs)


def roster_missed_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the false negatives and false positives in each sent roster."""
    downlinks = read_table(spark, data_dir, "downlink_frames")
    log = read_table(spark, data_dir, "message_log")
    return rosters.roster_missed_peers(downlinks, log)
