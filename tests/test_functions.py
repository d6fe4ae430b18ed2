"""Tests for time, ratio and text expressions."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from random import Random

from pyspark.sql.functions import col, lit

from pitboss.functions import clock, ratios, text
from pitboss.functions.clock import HOUR, MINUTE, QUARTER_HOUR, TimeRange
from tests.support.compare import collect_rows


def test_bucket_is_complete_only_after_lag():
    def get_window_end(hour, minute, second):
        as_of = datetime(2024, 2, 9, hour, minute, second)
        return clock.latest_complete_window(as_of, QUARTER_HOUR, 2 * MINUTE, HOUR).end

    assert get_window_end(12, 1, 59) == datetime(2024, 2, 9, 11, 45, tzinfo=UTC)
    assert get_window_end(12, 2, 0) == datetime(2024, 2, 9, 12, 0, tzinfo=UTC)


def test_floor_datetime_aligns_other_time_zones_to_utc():
    timestamp = datetime(
        2024, 2, 9, 0, 10, tzinfo=timezone(timedelta(hours=5, minutes=45))
    )
    assert clock.floor_datetime(timestamp, HOUR) == datetime(
        2024, 2, 8, 18, 0, tzinfo=UTC
    )


def test_floors_pre_epoch_timestamps(spark):
    timestamp = clock.timestamp_literal(datetime(1969, 12, 31, 23, 59, 59, 500_000))
    floored_df = spark.range(1).select(
        clock.truncate_timestamp(timestamp, QUARTER_HOUR), clock.utc_day(timestamp)
    )
    assert collect_rows(floored_df) == [
        (datetime(1969, 12, 31, 23, 45), date(1969, 12, 31))
    ]


def test_time_range_ending_at_midnight_excludes_next_day(spark):
    days_df = spark.sql(
        "SELECT explode(sequence(DATE '2024-02-06', DATE '2024-02-10')) AS day"
    )
    time_range = TimeRange(datetime(2024, 2, 7, 23, 59), datetime(2024, 2, 9))
    assert collect_rows(days_df.filter(time_range.touches_day("day"))) == [
        (date(2024, 2, 7),),
        (date(2024, 2, 8),),
    ]


def test_rounded_ratio_equals_exact_rounding(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-50, 2_100, 7)
        for denominator in (8, 200, 1_000, 96)
    ]
    rounded_df = spark.createDataFrame(pairs, "n long, d long").select(
        ratios.rounded_ratio(col("n"), col("d"), 2)
    )
    assert collect_rows(rounded_df) == [
        (float(round(Fraction(*pair), 2)),) for pair in pairs
    ]


def test_truncated_percent_truncates_toward_zero(spark):
    cases = {
        ("3450.0015", "3000"): 115.0,
        ("3450.0030", "3000"): 115.0001,
        ("2", "3"): 66.6666,
        ("-2", "3"): -66.6666,
        ("99999999999999.9999", "0.0001"): 1e20,
        ("1", "0"): None,
    }
    amounts_df = spark.createDataFrame(
        [tuple(map(Decimal, pair)) for pair in cases],
        "w decimal(28,4), b decimal(28,4)",
    )
    truncated = collect_rows(
        amounts_df.select(ratios.truncated_percent(col("w"), col("b")))
    )
    assert truncated == [(expected,) for expected in cases.values()]


def test_format_si_number(spark):
    cases = {
        0.0: "0",
        0.8: "800m",
        0.001: "1m",
        1.0005: "1.001",
        12.5: "12.5",
        100.0: "100",
        999.96: "1000",
        1000.0: "1k",
        12345.6: "12.35k",
        -0.0000025: "-2.5u",
        7e30: "7Q",
        1.5e40: "15e39",
        2e-40: "200e-42",
    }
    values_df = spark.createDataFrame([(value,) for value in cases], "value double")
    assert collect_rows(values_df.select(text.format_si_number(col("value")))) == [
        (expected,) for expected in cases.values()
    ]


def test_format_fixed_decimals_rounds_shortest_repr_half_up(spark):
    rng = Random(1)
    values = [rng.randrange(-(10**8), 10**8, 5) / 10**5 for _ in range(300)]
    formatted_df = spark.createDataFrame(
        [(value,) for value in values], "v double"
    ).select(text.format_fixed_decimals(col("v"), 4))
    expected = [
        (str(Decimal(repr(value)).quantize(Decimal("0.0001"), ROUND_HALF_UP)),)
        for value in values
    ]
    assert collect_rows(formatted_df) == expected


def test_render_template_substitutes_once_and_preserves_other_text(spark):
    template = text.compile_template(
        lit("{a}|{b}{b}|{c}|{d}|{{b}}|100%s"), ["a", "b", "c"]
    )
    values = [lit("{b} $1 %d"), lit("B"), lit(None).cast("string")]
    rendered_df = spark.range(1).select(text.render_template(template, values))
    assert collect_rows(rendered_df) == [("{b} $1 %d|BB||{d}|{B}|100%s",)]


def test_format_labels_keeps_empty_values_and_drops_nulls(spark):
    labels = {"b": lit(""), "c": lit(None).cast("string"), "a": lit("x")}
    assert collect_rows(spark.range(1).select(text.format_labels(labels))) == [
        ("a=x,b=",)
    ]


def test_format_number_label_omits_insignificant_digits():
    assert [
        text.format_number_label(number) for number in (25.0, 12.5, 94.1 + 21.2)
    ] == ["25", "12.5", "115.3"]
