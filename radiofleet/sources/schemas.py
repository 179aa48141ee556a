"""Schemas for all library inputs. See the README for table descriptions."""

UPLINK_RECORDS = "seq BIGINT, network_id STRING, ts TIMESTAMP, envelope STRING"

UPLINK_FRAMES = """
    seq BIGINT, network_id STRING, ts TIMESTAMP, device_id STRING, payload BINARY,
    rssi DOUBLE, snr DOUBLE, spreading_factor STRING"""

QUEUED_COMMANDS = """
    command_id BIGINT, network_id STRING, target_device_id STRING, queued_at TIMESTAMP, body BINARY"""

PRESENCE_REGISTRY = "device_id STRING, network_id STRING, last_seen TIMESTAMP"

# The 12 server log fields, in the order the server writes them.
LOG_FIELDS = {
    "logged_at": "TIMESTAMP_NTZ",
    "message_type": "STRING",
    "source_device_id": "STRING",
    "target_device_id": "STRING",
    "success": "BOOLEAN",
    "spreading_factor": "STRING",
    "rssi": "DOUBLE",
    "snr": "DOUBLE",
    "end_to_end_delay_ms": "BIGINT",
    "session_id": "STRING",
    "payload_size_bytes": "INT",
    "server_timestamp": "DOUBLE",
}
LOG_LINE = ", ".join(f"{name} {dtype}" for name, dtype in LOG_FIELDS.items())

# In CSV, the first column is named "timestamp" and formatted with CSV_TIME_PATTERN.
CSV_HEADER = ("timestamp", *list(LOG_FIELDS)[1:])
CSV_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"

MESSAGE_LOG = f"log_id BIGINT, run_id BIGINT, network_id STRING, {LOG_LINE}"

EXPERIMENT_RUNS = "run_id BIGINT, network_id STRING, run_sf STRING, run_interval_s INT, device_count INT"

DOWNLINK_FRAMES = """
    downlink_id BIGINT, run_id BIGINT, network_id STRING, ts TIMESTAMP, device_id STRING,
    session_id STRING, payload BINARY"""

CAPTURE_FILES = "file_path STRING, content STRING"

FLEET_DEVICES = (
    "device_id STRING, network_id STRING, spreading_factor STRING, poll_interval_s INT"
)

POWER_PROFILES = "spreading_factor STRING, tx_ma DOUBLE, tx_s DOUBLE"

TABLES = {
    "uplink_records": UPLINK_RECORDS,
    "uplink_frames": UPLINK_FRAMES,
    "queued_commands": QUEUED_COMMANDS,
    "presence_registry": PRESENCE_REGISTRY,
    "message_log": MESSAGE_LOG,
    "experiment_runs": EXPERIMENT_RUNS,
    "downlink_frames": DOWNLINK_FRAMES,
    "capture_files": CAPTURE_FILES,
    "fleet_devices": FLEET_DEVICES,
    "power_profiles": POWER_PROFILES,
}
