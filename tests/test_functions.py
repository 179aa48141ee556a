"""Edge-case tests for column expressions."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from radiofleet.functions import clock, frames, numeric, power, student_t
from radiofleet.functions.csv_text import split_fields, cast_field


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies an expression to values of a SQL type and maps each value to its result."""

    def apply_expression(expression, data_type, values):
        column = F.explode(F.array(*(F.lit(value).cast(data_type) for value in values)))
        rows = (
            spark.range(1)
            .select(column.alias("value"))
            .select(expression(F.col("value")))
            .collect()
        )
        return dict(zip(values, (row[0] for row in rows)))

    return apply_expression


def test_device_address_requires_eui_prefix_and_four_trailing_hex_digits(evaluate):
    expected = {
        "eui-00000000000000a1": 0xA1,
        "eui-FFFF": 0xFFFF,
        "eui-anything-1aB2": 0x1AB2,
        "EUI-00a1": None,
        "eui-0a1": None,
        "eui-00a1 ": None,
        "eui-00a1\n": None,
        "eui-00a１": None,
        "node-00a1": None,
        None: None,
    }
    assert evaluate(frames.device_address, "string", expected) == expected


def test_from_base64_requires_standard_alphabet_and_padding(evaluate):
    expected = {"AQ==": b"\x01", "AwCy": b"\x03\x00\xb2", "+/8=": b"\xfb\xff"}
    expected |= dict.fromkeys(
        ["AQ", "AQ=", "A===", "====", "AQ==\n", "A Q=", "-_8=", "AQ==AQ=="]
    )
    assert evaluate(frames.from_base64, "string", expected) == expected


def test_to_base64_does_not_wrap_long_frames(evaluate):
    assert evaluate(frames.to_base64, "binary", [bytes(90)]) == {bytes(90): "A" * 120}


def test_unknown_message_types_are_named_by_unsigned_code(evaluate):
    expected = {
        b"\x04": "ACK",
        b"\x80\x01": "ROSTER",
        b"\x00": "UNKNOWN_0",
        b"\xff": "UNKNOWN_255",
        b"": None,
    }
    assert (
        evaluate(
            lambda payload: frames.type_name(frames.type_code(payload)),
            "binary",
            expected,
        )
        == expected
    )


def test_days_and_milliseconds_are_floored_before_and_after_epoch(evaluate):
    assert evaluate(clock.utc_day, "long", [-1, 0]) == {
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
    }
    assert evaluate(clock.whole_ms, "long", [-1, 999, 1000]) == {
        -1: -1,
        999: 0,
        1000: 1,
    }


def test_local_times_are_unaffected_by_session_time_zone_dst_gap(evaluate):
    epoch_us = 1_772_937_000_123_999
    assert evaluate(
        lambda value: clock.to_local_time(value, "UTC"), "long", [epoch_us]
    ) == {epoch_us: datetime(2026, 3, 8, 2, 30, 0, 123_000)}
    assert list(
        evaluate(
            clock.wall_clock_us, "timestamp_ntz", ["2026-03-08 02:30:00.123999"]
        ).values()
    ) == [epoch_us]


def test_band_is_monotonic(evaluate):
    bands = list(
        evaluate(
            numeric.band,
            "double",
            [-1e300, -1e6, -1.0, -1e-9, 0.0, 1e-9, 1.0, 1e6, 1e300],
        ).values()
    )
    assert bands == sorted(bands)


def test_critical_values_match_published_tables(evaluate):
    expected = {
        1: 12.7062047,
        2: 4.3026527,
        3: 3.1824463,
        18: 2.1009220,
        30: 2.0422725,
        200: 1.9718962,
    }
    expected |= {201: 1.9718365, 1000: 1.9623391, 10**12: 1.9599640}
    assert evaluate(student_t.critical_value, "long", expected) == pytest.approx(
        expected, abs=1e-7
    )
    assert evaluate(student_t.critical_value, "long", [0, -1, None]) == {
        0: None,
        -1: None,
        None: None,
    }
    critical_values_99 = evaluate(
        lambda dof: student_t.critical_value(dof, 0.99), "long", [1, 10]
    )
    assert critical_values_99 == pytest.approx({1: 63.6567412, 10: 3.1692727}, abs=1e-7)


def test_p_values_match_closed_form_solutions(evaluate):
    def compute_p_values(dof):
        return evaluate(
            lambda t: student_t.two_sided_p_value(t, F.lit(dof)),
            "double",
            [0.0, -1.5, 40.0],
        )

    assert compute_p_values(1.0) == pytest.approx(
        {t: 1 - 2 * math.atan(abs(t)) / math.pi for t in (0.0, -1.5, 40.0)}
    )
    assert compute_p_values(2.0) == pytest.approx(
        {t: 1 - abs(t) / math.sqrt(2 + t * t) for t in (0.0, -1.5, 40.0)}
    )
    assert compute_p_values(1e12) == pytest.approx(
        {t: math.erfc(abs(t) / math.sqrt(2)) for t in (0.0, -1.5, 40.0)}, abs=1e-6
    )


def test_airtime_of_one_byte_frame(evaluate):
    airtimes = evaluate(
        lambda spreading_factor: power.airtime_us(spreading_factor, F.lit(1)),
        "int",
        [7, 12],
    )
    assert airtimes == {7: 46_336, 12: 1_155_072}


def test_split_fields_ignores_delimiters_inside_quotes(evaluate):
    expected = {
        "a,,b,": ["a", "", "b", ""],
        'a,"b, ""c""",d': ["a", 'b, "c"', "d"],
        '"",x"y': ["", 'x"y'],
        'a,"cut, in, the middle': ["a", "cut, in, the middle"],
    }
    assert evaluate(split_fields, "string", expected) == expected


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "DOUBLE",
            {"-80": -80.0, "1.5e3": 1500.0, ".5": 0.5},
            ["err", "NaN", "Infinity", "1e999", "1d", "0x10"],
        ),
        ("INT", {"1500.0": 1500, "-3": -3, "1e3": 1000}, ["1.5", "3000000000", "err"]),
        ("BIGINT", {"9007199254740993": 2**53 + 1}, ["1e30"]),
        ("BOOLEAN", {"True": True, "False": False}, ["true", "1"]),
        (
            "TIMESTAMP_NTZ",
            {"2026-03-08 02:30:00.120": datetime(2026, 3, 8, 2, 30, 0, 120_000)},
            [
                "2026-02-30 00:00:00.000",
                "2026-03-08 24:00:00.000",
                "2026-03-08 02:30:00",
                "timestamp",
            ],
        ),
    ],
)
def test_cast_field_parses_valid_values_and_nulls_invalid_ones(
    evaluate, kind, readable, unreadable
):
    expected = readable | dict.fromkeys(unreadable)
    assert evaluate(lambda text: cast_field(text, kind), "string", expected) == expected
