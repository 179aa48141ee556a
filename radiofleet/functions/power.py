"""Power consumption and airtime model for device transmissions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device model: battery capacity, sleep current, and the receive window after each transmission.
BATTERY_MAH = 2000.0
SLEEP_MA = 0.01
RECEIVE_MA = 12.0
RECEIVE_S = 0.1

# Bytes the link layer adds to each frame.
FRAME_OVERHEAD_BYTES = 13

# The lowest SNR, in dB, at which a LoRa receiver can demodulate each spreading factor.
SNR_FLOOR_DB = {
    "SF7": -7.5,
    "SF8": -10.0,
    "SF9": -12.5,
    "SF10": -15.0,
    "SF11": -17.5,
    "SF12": -20.0,
}


def frame_charge_mas(tx_ma: Column, tx_s: Column) -> Column:
    """Return the charge used by one transmission and its receive window, in milliampere-seconds."""
    return tx_ma * tx_s + RECEIVE_MA * RECEIVE_S


def frame_awake_s(tx_s: Column) -> Column:
    """Return a device's awake time for one transmission, in seconds."""
    return tx_s + RECEIVE_S


def average_current_ma(tx_ma: Column, tx_s: Column, interval_s: Column) -> Column:
    """Return the mean current of a device that transmits once per interval, or null if the interval is not positive."""
    cycle_charge_mas = frame_charge_mas(tx_ma, tx_s) + SLEEP_MA * (
        interval_s - frame_awake_s(tx_s)
    )
    return F.when(interval_s > 0, F.try_divide(cycle_charge_mas, interval_s))


def battery_days(current_ma: Column, capacity_mah: float = BATTERY_MAH) -> Column:
    """Return the battery life in days at the given mean current."""
    return F.try_divide(F.lit(capacity_mah), current_ma) / 24


def parse_spreading_factor(label: Column) -> Column:
    """Parse the number from a label that is exactly ``SF7`` to ``SF12``, or return null for any other label."""
    return F.coalesce(
        *(F.when(label == f"SF{factor}", factor) for factor in range(7, 13))
    )


def airtime_us(spreading_factor: Column, payload_bytes: Column) -> Column:
    """Return the time on air of one LoRa frame at 125 kHz and coding rate 4/5, with an eight-symbol preamble."""
    bits = (
        8 * (payload_bytes.cast("long") + FRAME_OVERHEAD_BYTES)
        - 4 * spreading_factor
        + 44
    )
    # Low data rate optimization: SF11 and SF12 carry two fewer bits per symbol to tolerate clock drift.
    bits_per_symbol = F.when(spreading_factor >= 11, spreading_factor - 2).otherwise(
        spreading_factor
    )
    symbols = 20.25 + 5 * F.ceil(bits / (4 * bits_per_symbol))
    return (symbols * 8 * F.pow(2.0, spreading_factor)).cast("long")
