"""Tests for column expressions against hand-computed values and Python's built-in codecs."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pledgebook.functions import hexadecimal, times
from pledgebook.functions.decay import DECAY_COLUMNS, decay_multiplier
from pledgebook.functions.numbers import floor_div, share, wei_to_eth
from pledgebook.functions.payloads import is_json_object
from pledgebook.session import session_settings
from pledgebook.sources.frames import create_small_df
from tests.comparison import assert_same_rows


def evaluate(spark, expression, data_type, values):
    df = create_small_df(spark, zip(values), StructType.fromDDL(f"x {data_type}"))
    return [row[0] for row in df.select(expression).collect()]


def assert_evaluates_to(spark, expression, data_type, expected):
    assert (
        dict(zip(expected, evaluate(spark, expression, data_type, expected)))
        == expected
    )


def test_hex_prefixing(spark):
    expected = {"ab": "0xab", "0xab": "0x0xab", None: None}
    assert_evaluates_to(spark, hexadecimal.with_prefix("x"), "string", expected)
    expected = {"ab": "0xab", "0xab": "0xab", "0Xab": "0x0Xab", "": "0x", None: None}
    assert_evaluates_to(spark, hexadecimal.ensure_prefix("x"), "string", expected)


def test_parse_hash_list_normalizes_and_deduplicates(spark):
    expected = {"AB, 0xab,,cd ": ["0xab", "0xcd"], " , ": [], None: []}
    assert_evaluates_to(spark, hexadecimal.parse_hash_list("x"), "string", expected)


def test_decode_graffiti_returns_null_for_malformed_hex(spark):
    expected = {
        "0x": "",
        "0": "",
        "zz6F6b": "ok",
        "0x636166c3a9": "café",
        "0x636166e921": "café!",
        "0xabc": None,
        "0xzz": None,
        "0x6\n": None,
        None: None,
    }
    assert_evaluates_to(spark, hexadecimal.decode_graffiti("x"), "string", expected)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.binary(max_size=8) | st.text(max_size=4).map(str.encode), min_size=30)
)
@example(
    [
        b"\xed\xa0\x80",
        b"\xc0\xaf",
        b"\xf4\x90\x80\x80",
        b"\xef\xbb\xbfa",
        b"\0",
        b"\xe2\x82",
    ]
)
def test_decode_graffiti_uses_utf8_with_latin1_fallback(spark, tags):
    def decode(raw):
        try:
            return raw.decode("utf-8")
        except UnicodeDecodeError:
            return "".join(map(chr, raw))

    expected = {"0x" + raw.hex(): decode(raw) for raw in tags}
    assert_evaluates_to(spark, hexadecimal.decode_graffiti("x"), "string", expected)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("time_type", ["long", "decimal(20,0)"])
def test_decay_multiplier(spark, ansi, time_type):
    cases = [
        (1_000, 2_000, 500, 1.5, 1.5),
        (1_000, 2_000, 1_500, 0.5, 0.5),
        (1_000, 2_000, 2_000, 0.0, 0.0),
        (1_000, 2_000, 2_500, -0.5, 0.0),
        (2_000, 1_000, 1_500, 0.5, 0.5),
        (1_000, 1_000, 900, math.inf, math.inf),
        (1_000, 1_000, 1_000, math.nan, math.nan),
        (1_000, 1_000, 1_100, -math.inf, 0.0),
    ]
    schema = StructType.fromDDL(
        ", ".join(f"{name} {time_type}" for name in DECAY_COLUMNS)
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        result = create_small_df(spark, (case[:3] for case in cases), schema).select(
            *(F.col(name).cast("long") for name in DECAY_COLUMNS),
            decay_multiplier(),
            decay_multiplier(floored=True),
        )
        assert_same_rows(result, cases)


def test_arithmetic_preserves_precision_for_large_numbers(spark):
    assert_evaluates_to(
        spark,
        floor_div("x", 10),
        "long",
        {19: 1, -1: -1, -10: -1, 2**62 + 5: (2**62 + 5) // 10},
    )
    assert_evaluates_to(
        spark,
        wei_to_eth("x"),
        "decimal(20,0)",
        {Decimal(2**64 - 1): (2**64 - 1) / 1e18},
    )
    assert_evaluates_to(
        spark,
        share(F.lit(1), "x"),
        "decimal(38,0)",
        {Decimal(0): None, Decimal(10**20): 1e-20},
    )


def test_noon_rounds_to_next_report_day(spark):
    noon = times.epoch_ms(datetime(2024, 10, 21, 12))
    labels = {noon - 1: "2024-10-21T00:00:00", noon: "2024-10-22T00:00:00"}
    assert_evaluates_to(
        spark, times.format_iso_midnight(times.nearest_day("x")), "long", labels
    )
    days = {noon: date(2024, 10, 21), -1: date(1969, 12, 31)}
    assert_evaluates_to(spark, times.calendar_day("x"), "long", days)


def test_weeks_start_on_monday(spark):
    monday = times.epoch_ms(datetime(2025, 3, 10))
    expected = {monday - 1: date(2025, 3, 3), monday: date(2025, 3, 10)}
    assert_evaluates_to(spark, times.week_start("x"), "long", expected)


def test_timestamps_round_trip_in_session_timezone_dst_gap(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    millis = times.epoch_ms(dst_gap_time)
    assert_evaluates_to(
        spark, times.millis_to_utc_timestamp("x"), "long", {millis: dst_gap_time}
    )
    expected = {
        dst_gap_time: millis,
        dst_gap_time + timedelta(microseconds=1): millis + Decimal("0.001"),
    }
    assert_evaluates_to(spark, times.to_epoch_millis("x"), "timestamp_ntz", expected)


def test_epoch_ms_respects_timezone_and_rounds_up():
    assert (
        times.epoch_ms(datetime(1970, 1, 1, 2, tzinfo=timezone(timedelta(hours=2))))
        == 0
    )
    assert times.epoch_ms(datetime(1970, 1, 1, microsecond=1)) == 1


def test_is_json_object_accepts_only_a_single_valid_object(spark):
    # The malformed payloads are synthetic.
    objects = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"a":1,"a":2}',
        '{"seal":{}}',
        '{"a":"]}"}',
    ]
    non_objects = [
        None,
        "",
        " ",
        "null",
        "1",
        '"{}"',
        "[]",
        "[{}]",
        '{"a":1',
        '{"a":"',
        '{"a":1,}',
    ]
    trailing = ['{"a":1} x', "{}{}", "{},{}", "{}]", '{},{"seal":"0"}]', "{}}"]
    nonstandard = ["{'a':1}", "{a:1}", '{"a":NaN}', '{"a":01}', '{"a":"line\nbreak"}']
    expected = dict.fromkeys(objects, True) | dict.fromkeys(
        non_objects + trailing + nonstandard, False
    )
    assert_evaluates_to(spark, is_json_object("x"), "string", expected)
