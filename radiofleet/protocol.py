"""Constants for the device messaging protocol.

A device can receive only just after it transmits. It sends KEEPALIVEs to stay registered, a DISCOVER to request
a ROSTER of active peers, and a COMMAND to target one of them by address. The server queues the command
until that peer next transmits, and the peer responds with an ACK.
"""

# Message type codes (the first byte of a frame) and their names in the message log.
KEEPALIVE = 0x01
DISCOVER = 0x02
COMMAND = 0x03
ACK = 0x04
ROSTER = 0x80
TYPE_NAMES = {
    KEEPALIVE: "KEEPALIVE",
    DISCOVER: "DISCOVER",
    COMMAND: "COMMAND",
    ACK: "ACK",
    ROSTER: "ROSTER",
}

# Source device ID for downlink rows in the message log.
SERVER = "SERVER"

# Only device IDs with this prefix have a two-byte address.
ADDRESSABLE_PREFIX = "eui-"

# How long a device stays active after a frame. The bound is exclusive: at exactly this age it is inactive.
PRESENCE_TTL_S = 300

# Body forwarded for a command that has none.
DEFAULT_COMMAND_BODY = b"\x42"

# Maximum number of peers a device can store.
ROSTER_CAPACITY = 16

# Downlink templates for the broker topic (network, device) and JSON body (base64 frame).
DOWNLINK_TOPIC = "v3/%s@ttn/devices/%s/down/push"
DOWNLINK_BODY = (
    '{"downlinks": [{"f_port": 1, "frm_payload": "%s", "priority": "NORMAL"}]}'
)

# Key columns for a device and for the planned settings of an experiment run.
DEVICE_KEY = ("network_id", "device_id")
CONDITION_KEY = ("run_sf", "run_interval_s")
