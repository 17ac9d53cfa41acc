"""Tests for column expressions."""

from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, expr, hour, lit

from standpipe.functions import addresses, dates, ratios, text
from tests.support import make_df, collect_rows, settings


def evaluate(spark, *expressions):
    return collect_rows(spark.range(1).select(*expressions))[0]


def test_rounded_ratio_is_exact_and_rounds_half_away_from_zero(spark):
    pairs = [(a, b) for a in range(-9, 10) for b in range(-4, 5)]
    # In floating point, both of these quotients evaluate to exactly 0.5.
    pairs += [(2**61 - 1, 2**62), (2**61 + 1, 2**62)]

    def expected_ratio(a, b):
        if b == 0:
            return None
        magnitude = int(abs(Fraction(a, b)) + Fraction(1, 2))
        return magnitude if a * b > 0 else -magnitude

    df = spark.createDataFrame(pairs, "a long, b long")
    result = df.withColumn("ratio", ratios.rounded_ratio(col("a"), col("b")))
    assert collect_rows(result) == [(a, b, expected_ratio(a, b)) for a, b in pairs]


def test_percentages(spark):
    assert evaluate(
        spark,
        ratios.rounded_percentage(lit(29), lit(200)),
        ratios.rounded_percentage(lit(2**62), lit(2**62)),
        ratios.percentage(lit(1), lit(8)),
        ratios.percentage(lit(1), lit(0)),
    ) == (15, 100, 12.5, None)


def test_label_matching_is_case_insensitive_and_does_not_trim(spark):
    assert evaluate(
        spark,
        text.is_one_of(lit("wELL"), "river", "Well"),
        text.is_one_of(lit("well "), "well"),
        text.mentions(lit("a\nCASHew"), "cash"),
        text.mentions(lit("cash"), "c_sh", "%"),
        text.canonicalize_label(lit("IN PROGRESS"), ["In progress"]),
        text.map_labels(lit("a"), {}),
    ) == (True, False, True, False, "In progress", None)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_date_functions_ignore_session_time_zone(spark, zone):
    # This time falls in New York's daylight saving gap.
    visits = make_df(
        spark, "visits", {"time_of_record": datetime(2024, 3, 10, 2, 30)}, {}
    )
    ts = col("time_of_record")
    one_day = expr("INTERVAL 1 DAY")
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        result = visits.withColumns(
            {"day_before": ts - one_day, "day_after": ts + one_day}
        ).select(
            dates.date_label(ts),
            dates.weekday_name(dates.weekday_number(ts)),
            dates.hour_label(hour(ts)),
            dates.month_start(ts),
            dates.on_or_after(ts, "2024-03-10"),
            dates.days_between("day_before", "day_after"),
        )
        assert collect_rows(result) == [
            ("10 March 2024", "Sunday", "02:00", date(2024, 3, 1), True, 2),
            (None, None, None, None, False, None),
        ]


@pytest.mark.parametrize(
    ("address", "parts"),
    [
        (" 007 Mill ROAD ", (7, "mill road")),
        ("999999999 Öd\nLane\n", (999999999, "öd\nlane\n")),
        ("12  Mill Road", (12, " mill road")),
        ("1234567890 Mill Road", (None, None)),
        ("١٢ Mill Road", (None, None)),
        ("12a Mill Road", (None, None)),
        ("12 ", (None, None)),
    ],
)
def test_extracts_house_number_and_street_name(spark, address, parts):
    address = lit(address)
    assert (
        evaluate(
            spark,
            addresses.extract_house_number(address),
            addresses.extract_street_name(address),
        )
        == parts
    )
