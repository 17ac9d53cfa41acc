"""Tests for user-defined table updates: results, previews, logging and validation."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression

from standpipe import cli
from standpipe.operators.updates import Update, preview_updates
from standpipe.plans import tracker
from standpipe.plans.updates import apply_and_store_updates, update_stored_table
from standpipe.sources.outputs import FolderInUseError, Outputs
from standpipe.sources.schemas import SchemaError
from tests.support import (
    assert_rows,
    get_file_mtimes,
    collect_rows,
    stopping_before_commit,
    write_tables,
)

SCORES = [(1, 10, 1), (1, 10, 1), (2, 4, 2), (3, None, 0), (4, 7, None)]
SCORE_COLUMN = "subjective_quality_score"


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, tmp_path / "out")


@pytest.fixture
def update(spark, outputs, tmp_path):
    data_dir = write_tables(tmp_path / "in", {"water_quality": SCORES})

    def run_update(*assignments, condition=None, preview=False):
        args = "Water_Quality", assignments, condition, preview
        return update_stored_table(spark, data_dir, outputs.folder, *args)

    return run_update


def get_update_log_counts(outputs):
    log_df = outputs.table("update_log").read().orderBy("updated_at", "update_no")
    return collect_rows(log_df, "n_matched", "n_changed")


def test_updates_are_cumulative_and_do_not_modify_input(update, outputs, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path / "in")
    swapped_df = update(
        f"{SCORE_COLUMN} = visit_count",
        f"VISIT_COUNT={SCORE_COLUMN}",
        condition="visit_count >= 1",
    )
    assert_rows(swapped_df, [(1, 1, 10), (1, 1, 10), (2, 2, 4), *SCORES[3:]])
    update(f"{SCORE_COLUMN} = 20 / visit_count", condition="visit_count <> 0")
    update("visit_count = if(record_id = 4, NULL, '10')")
    final_df = update("record_id = 0", condition="NULL")
    assert_rows(
        final_df, [(1, 2, 10), (1, 2, 10), (2, 5, 10), (3, None, 10), (4, 7, None)]
    )
    assert final_df.dtypes == swapped_df.dtypes
    assert get_update_log_counts(outputs) == [(3, 3), (3, 3), (5, 2), (0, 0)]
    assert get_file_mtimes(tmp_path / "in") == mtimes_before


def test_preview_lists_old_and_new_values_without_writing(update, tmp_path):
    changes = update(f"{SCORE_COLUMN} = 4", condition="record_id < 4", preview=True)
    assert changes.columns == [
        "update_no",
        "record_id",
        SCORE_COLUMN,
        "visit_count",
        f"{SCORE_COLUMN}_becomes",
    ]
    assert_rows(changes, [(1, 1, 10, 1, 4), (1, 1, 10, 1, 4), (1, 3, None, 0, 4)])
    with pytest.raises(SchemaError, match="don't fit"):
        update(f"{SCORE_COLUMN} = 'high'", preview=True)
    assert not (tmp_path / "out").exists()


def test_preview_shows_changed_rows_after_each_update(spark):
    df = spark.range(2).selectExpr("id AS a", "id AS b")
    updates = [Update({"a": "1"}), Update({"b": "NULL"}, "a = b")]
    assert_rows(preview_updates(df, updates), [(1, 0, 0, 1, 0), (2, 1, 1, 1, None)])


@pytest.mark.parametrize(
    ("value", "condition", "message"),
    [
        ("absent = 1", None, "no column absent"),
        ("visit_count = absent", None, "absent"),
        ("visit_count", None, "column = value"),
        ("visit_count = 1", "record_id", "BOOLEAN"),
        ("visit_count = true", None, "can't take boolean"),
        ("visit_count = DATE'2024-01-01'", None, "can't take date"),
        ("visit_count = explode(array(1, 2))", None, "GENERATOR"),
        ("visit_count = max(visit_count)", None, "GROUP"),
        ("visit_count = 'many'", "record_id = 2", "1 new values of visit_count"),
        ("visit_count = record_id / 2", None, "3 new values"),
        ("visit_count = record_id * 1000000000", None, "2 new values"),
    ],
)
def test_invalid_update_writes_nothing(update, outputs, value, condition, message):
    with pytest.raises((SchemaError, AnalysisException), match=message):
        update(value, condition=condition)
    assert outputs.names() == []


def test_failed_or_interrupted_update_preserves_previous_version(update, outputs):
    update("record_id = record_id")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        update("record_id = 2 / visit_count")
    with stopping_before_commit("water_quality", "replace"):
        update("record_id = 0")
    assert_rows(outputs.table("water_quality").read(), SCORES)
    assert get_update_log_counts(outputs) == [(5, 0)]


def test_updates_share_one_commit_and_evaluate_random_condition_once(spark, outputs):
    df = spark.range(1000).selectExpr("0 AS `a.b`", "0 AS n", "DATE'2024-01-01' AS day")
    updates = [
        Update({"a.b": "1", "n": "1"}, "rand() < 0.5"),
        Update({"day": "TIMESTAMP_NTZ'2024-02-02 00:00:00'"}, "n = 1"),
    ]
    stored_df = apply_and_store_updates(outputs, "drawn", df, updates)
    assert set(collect_rows(stored_df)) == {
        (0, 0, date(2024, 1, 1)),
        (1, 1, date(2024, 2, 2)),
    }
    assert (
        get_update_log_counts(outputs) == [(stored_df.filter("n = 1").count(),) * 2] * 2
    )
    assert outputs.table("drawn").version() == 1
    assert apply_and_store_updates(outputs, "none", df.limit(0), updates).isEmpty()


def test_update_rejects_input_folder_and_job_managed_table(spark, outputs, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", {"project_progress": [(1,)], "project_updates": []}
    )
    tracker.project_status_merge(spark, data_dir, outputs.folder)
    for folder, message in (
        (data_dir, "would hide"),
        (outputs.folder, "another job keeps"),
    ):
        with pytest.raises(FolderInUseError, match=message):
            update_stored_table(
                spark, data_dir, folder, "project_progress", ["town = 'Ford'"]
            )


def test_cli_applies_update(update, outputs, tmp_path, caplog):
    command = [
        "update_stored_table",
        "--input",
        str(tmp_path / "in"),
        "--output",
        outputs.folder,
    ]
    command += ["--table", "water_quality", "--condition", f"{SCORE_COLUMN} = 10"]
    assert cli.main(command) == 1
    assert (
        cli.main([*command, "--values", f"{SCORE_COLUMN} = NULL", "visit_count = 9"])
        == 0
    )
    assert "2 rows matched, 2 changed" in caplog.text
    assert_rows(outputs.table("water_quality").read(), [(1, None, 9)] * 2 + SCORES[2:])


def test_ml_models_still_work_in_session_after_update(spark, update):
    update("visit_count = 0")
    train_df = spark.createDataFrame(
        [(n, Vectors.dense(n)) for n in range(3)], ["label", "features"]
    )
    assert len(LinearRegression().fit(train_df).transform(train_df).collect()) == 3
