"""Tests for correcting IDs and place names. The invalid values are synthetic."""

from pyspark.sql.functions import lit

from standpipe.operators import linkage, places
from tests.support import assert_rows, make_df, collect_column


def test_id_is_suggested_only_when_exactly_one_candidate_matches(spark):
    valid = [("S1", "L1"), ("S2", "L2"), ("S3", "L2")]
    invalid = [
        (" s2", "L1"),
        (None, "L1"),
        (None, "L1"),
        (None, "L2"),
        ("S3", "L9"),
        ("Ab", "l1"),
    ]
    visits = [
        (n, location, source) for n, (source, location) in enumerate(valid + invalid)
    ]
    corrections = linkage.find_visit_id_corrections(
        make_df(spark, "visits", *visits),
        make_df(
            spark, "water_source", ("S1",), ("S2",), ("S2",), ("S3",), ("AB",), ("ab",)
        ),
        make_df(spark, "locations", ("L1",), ("L2",)),
    )
    assert_rows(
        corrections,
        [
            (" s2", "L1", 1, "S2", "L1"),
            (None, "L1", 2, "S1", "L1"),
            (None, "L2", 1, None, "L2"),
            ("S3", "L9", 1, "S3", "L2"),
            ("Ab", "l1", 1, None, "L1"),
        ],
    )


def test_spelling_fixes_use_most_frequent_spelling_and_are_idempotent(spark):
    towns = ["Ford ", "Ford ", "FORD", "Fordham", None]
    rows = [(str(n), None, "ford", town) for n, town in enumerate(towns)]
    locations = make_df(spark, "locations", *rows).withColumn("standard", lit("kept"))
    fixes = places.find_spelling_fixes(locations)
    assert_rows(
        fixes, [("town_name", "Ford ", 2, "Ford"), ("town_name", "FORD", 1, "Ford")]
    )

    cleaned = places.apply_spelling_fixes(locations, fixes).orderBy("location_id")
    assert cleaned.columns == locations.columns
    assert collect_column(cleaned, "town_name") == [
        "Ford",
        "Ford",
        "Ford",
        "Fordham",
        None,
    ]
    assert places.find_spelling_fixes(cleaned).isEmpty()
