"""Tests for detecting and correcting mislabelled well pollution records."""

import pytest
from pyspark.sql.functions import lit

from standpipe.operators import wells
from standpipe.plans.wells import store_corrected_tests
from standpipe.sources.outputs import Outputs
from tests.support import assert_rows, make_df, collect_rows, collect_column


@pytest.fixture
def readings(spark):
    levels = {"below": 0.005, "at": 0.01, "above": 0.02, "unread": None}
    rows = [(name, "Clean", level, "Clean") for name, level in levels.items()]
    return make_df(spark, "well_pollution", *rows)


def ids(df):
    return collect_column(df, "source_id")


def test_reading_at_threshold_is_neither_unsafe_nor_safe(readings):
    assert ids(wells.mislabelled_clean_wells(readings)) == ["above"]
    assert ids(wells.suspect_pollution_records(readings)) == ["above"]
    assert ids(wells.parasite_or_mislabelled_wells(readings)) == ["above"]
    assert ids(wells.clean_prefixed_or_safe_wells(readings)) == ["below"]
    assert ids(wells.fix_pollution_results(readings).filter("results <> 'Clean'")) == [
        "above"
    ]


def test_threshold_is_configurable(readings):
    assert ids(wells.mislabelled_clean_wells(readings, limit=0.005)) == ["at", "above"]


def test_exact_clean_description_is_not_flagged(spark):
    descriptions = {"bare": "Clean", "word": "clean x", "space": "Clean "}
    pollution_df = make_df(spark, "well_pollution", *descriptions.items())
    assert ids(wells.suspect_pollution_records(pollution_df)) == ["word", "space"]


def test_fixes_only_known_descriptions(spark):
    descriptions = [
        "CLEAN BACTERIA: E. COLI",
        "Clean Bacteria: E. coli ",
        "Clean Virus",
        None,
    ]
    pollution_df = make_df(
        spark, "well_pollution", *(("S", text) for text in descriptions)
    )
    fixed = collect_column(
        wells.fix_pollution_descriptions(pollution_df), "description"
    )
    assert fixed == ["Bacteria: E. coli", *descriptions[1:]]


def test_correction_is_idempotent(spark, odd_tables):
    corrected_df = wells.correct_tests(
        make_df(spark, "well_pollution", *odd_tables["well_pollution"])
    )
    assert collect_rows(wells.correct_tests(corrected_df)) == collect_rows(corrected_df)
    assert wells.mislabelled_clean_wells(corrected_df).isEmpty()


def test_selects_worst_result_per_well(spark):
    pollution_df = make_df(
        spark,
        "well_pollution",
        ("both", None, 0.0, "Contaminated: Chemical"),
        ("both", None, 5.0, "clean"),
        ("fine", None, None, "CLEAN"),
        ("partly", None, 0.0, "Clean"),
        ("partly", None, 0.0, None),
        ("unusable", None, 9.0, "Clean "),
    )
    assert_rows(
        wells.get_worst_well_results(pollution_df),
        [
            ("both", "Contaminated: Biological", False, 5.0),
            ("fine", "Clean", True, None),
            ("partly", "Clean", False, 0.0),
            ("unusable", None, False, 9.0),
        ],
    )


def test_reports_conflict_only_when_corrected_results_differ(spark):
    pollution_df = make_df(
        spark,
        "well_pollution",
        ("torn", None, 0.0, "Clean"),
        ("torn", None, 5.0, "Clean"),
        ("agreed", None, 5.0, "Clean"),
        ("agreed", None, 5.0, "CONTAMINATED: BIOLOGICAL"),
        ("agreed", None, 0.0, "pending"),
    )
    sources_df = make_df(
        spark, "water_source", *[("torn", "well", 9), ("agreed", "well")] * 2
    )
    conflicts_df = wells.conflicting_well_tests(sources_df, pollution_df)
    assert collect_rows(conflicts_df) == [
        ("torn", 9, "Clean", "Contaminated: Biological")
    ]


def test_cleanup_writes_change_log_corrected_table_and_copy(spark, readings, tmp_path):
    outputs = Outputs(spark, tmp_path)
    corrected_df = store_corrected_tests(
        readings.withColumn("lab", lit("north")), outputs
    )
    assert (
        "above",
        "Clean",
        0.02,
        "Contaminated: Biological",
        "north",
    ) in collect_rows(corrected_df)
    assert_rows(outputs.table("well_pollution_copy").read(), collect_rows(corrected_df))
    assert_rows(
        outputs.table("well_pollution_changes").read(),
        [("above", "Clean", 0.02, "Clean", "north", False, True)],
    )


def test_cleanup_does_not_publish_table_when_validation_fails(
    spark, readings, tmp_path, monkeypatch
):
    monkeypatch.setattr(wells, "correct_tests", lambda df, limit: df)
    outputs = Outputs(spark, tmp_path)
    with pytest.raises(ValueError, match="still filed as clean"):
        store_corrected_tests(readings, outputs)
    assert not outputs.table("well_pollution").exists()
