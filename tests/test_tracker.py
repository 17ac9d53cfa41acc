"""Tests for the repair tracker: constraints, idempotent reruns and recovery from interruption."""

from datetime import date, datetime

import pytest

from standpipe.operators import tracker
from standpipe.plans import tracker as jobs
from standpipe.plans.progress import project_progress_report
from standpipe.sources.inputs import Inputs
from standpipe.sources.outputs import FolderInUseError, Outputs
from tests.support import (
    assert_rows,
    get_file_mtimes,
    make_df,
    collect_rows,
    stopping_before_commit,
    collect_column,
    write_tables,
)


def day(day_of_month):
    return datetime(2024, 7, day_of_month)


def test_reports_all_constraint_violations(spark):
    projects = make_df(
        spark,
        "project_progress",
        {"project_id": 1, "source_id": "S", "town": "🌊" * 30, "source_status": None},
        {
            "project_id": 2,
            "source_id": "s",
            "town": "🌊" * 31,
            "source_status": "COMPLETE",
        },
        *[{"project_id": 3, "source_id": "S"}] * 2,
        {"project_id": None, "source_id": None},
        {"project_id": None, "source_id": "S", "source_status": "Done" * 13},
    )
    assert_rows(
        tracker.project_violations(
            projects, make_df(spark, "water_source", ("S",), ("S",))
        ),
        [
            (2, "source_id", "unknown_source"),
            (2, "town", "too_long"),
            *[(3, "project_id", "duplicate")] * 2,
            *[(None, "project_id", "not_null")] * 2,
            (None, "source_id", "not_null"),
            (None, "source_status", "too_long"),
            (None, "source_status", "bad_status"),
        ],
    )


def build_river_tables(*sites):
    """Build input tables with one river source per (number, address) pair."""
    return {
        "water_source": [(f"S{n}", "river") for n, _ in sites],
        "visits": [(n, f"L{n}", f"S{n}", None, 1) for n, _ in sites],
        "locations": [(f"L{n}", address) for n, address in sites],
        "well_pollution": [],
    }


def test_backlog_is_valid_and_idempotent(spark, odd_dir, tmp_path):
    backlog = jobs.project_backlog(spark, odd_dir, tmp_path)
    assert tracker.project_violations(
        backlog, Inputs(spark, odd_dir).water_source
    ).isEmpty()
    assert_rows(jobs.project_backlog(spark, odd_dir, tmp_path), collect_rows(backlog))


def test_backlog_merge_preserves_ids_and_quarantines_overlong_values(spark, tmp_path):
    existing = [{"project_id": 40, "source_id": "S5", "improvement": "Drill well"}]
    tables = build_river_tables((5, "5 Mill Road"), (6, "x" * 51), (7, "x" * 50))
    tables["project_progress"] = existing
    data_dir = write_tables(tmp_path / "in", tables)
    out = tmp_path / "out"
    for commit in (("ordered_projects", "append"), ("project_progress", "replace")):
        with stopping_before_commit(*commit):
            jobs.project_backlog_merge(spark, data_dir, out)
    merged = jobs.project_backlog_merge(spark, data_dir, out)
    assert_rows(merged.select("project_id", "source_id"), [(40, "S5"), (41, "S7")])

    write_tables(tmp_path / "in", build_river_tables((1, "1 Mill Road")))
    merged = jobs.project_backlog_merge(spark, data_dir, out)
    assert_rows(
        merged.select("project_id", "source_id"), [(40, "S5"), (41, "S7"), (42, "S1")]
    )
    rejected = Outputs(spark, out).table("rejected_projects").read()
    violations = collect_rows(rejected, "address", "column_name", "rule")
    assert violations == [("x" * 51, "address", "too_long")]


def test_status_merge_updates_per_column_and_quarantines_invalid_rows(spark, tmp_path):
    updates = [
        (1, 7, day(2), "complete", date(2024, 7, 2), None),
        (2, 7, day(1), "In progress", None, "Crew on site"),
        (3, 7, day(3), "Done", None, "Rejected with its status"),
        (4, 8, day(3), "Complete"),
        (5, None, day(3), "Complete"),
    ]
    tables = {"project_progress": [(7, "S")], "project_updates": updates}
    data_dir = write_tables(tmp_path / "in", tables)
    out = tmp_path / "out"
    mtimes_before = get_file_mtimes(data_dir)
    for _ in range(2):
        merged = jobs.project_status_merge(spark, data_dir, out)
        assert collect_rows(merged, *tracker.REPORTED_COLUMNS) == [
            ("complete", date(2024, 7, 2), "Crew on site")
        ]
    assert_rows(
        Outputs(spark, out)
        .table("rejected_updates")
        .read()
        .select("update_id", "reason"),
        [(3, "bad_status"), (4, "unknown_project"), (5, "missing_project_id")],
    )
    assert get_file_mtimes(data_dir) == mtimes_before


def test_jobs_share_tracker_state(spark, tmp_path):
    tables = build_river_tables((5, "5 Mill Road")) | {
        "project_progress": [],
        "project_updates": [(1, 1, day(1), "Complete")],
        "source_changes": [(1, day(2), "rename", "S5", "S9")],
    }
    data_dir = write_tables(tmp_path / "in", tables)
    out = tmp_path / "out"
    for job in (
        jobs.project_backlog_merge,
        jobs.project_status_merge,
        jobs.cascade_source_changes,
    ):
        projects = job(spark, data_dir, out)
    assert collect_rows(projects, "project_id", "source_id", "source_status") == [
        (1, "S9", "Complete")
    ]
    assert collect_column(
        project_progress_report(spark, data_dir, out), "n_complete"
    ) == [1]
    assert jobs.project_violations(spark, data_dir, out).isEmpty()

    merged_again = jobs.project_backlog_merge(spark, data_dir, out)
    assert collect_rows(merged_again) == collect_rows(projects)


def test_late_arriving_rename_matches_full_recompute(spark, tmp_path):
    changes = [(1, day(2), "rename", "B", "C"), (2, day(3), "delete", "A")]
    tables = {"project_progress": [(1, "A")], "source_changes": changes}
    data_dir = write_tables(tmp_path / "in", tables)
    out = tmp_path / "out"
    assert jobs.cascade_source_changes(spark, data_dir, out).isEmpty()
    late_dir = write_tables(
        tmp_path / "late", {"source_changes": [(3, day(1), "rename", "A", "B")]}
    )
    assert collect_column(
        jobs.cascade_source_changes(spark, late_dir, out), "source_id"
    ) == ["C"]


def test_late_arriving_update_fills_nulls_without_overwriting_newer_values(
    spark, tmp_path
):
    updates = [(1, 7, day(9), "Complete"), (2, 8, day(9), "Complete")]
    tables = {"project_progress": [(7, "S")], "project_updates": updates}
    out = tmp_path / "out"
    jobs.project_status_merge(spark, write_tables(tmp_path / "in", tables), out)
    late_tables = {
        "project_updates": [(3, 7, day(1), "Backlog", None, "Parts ordered")]
    }
    merged = jobs.project_status_merge(
        spark, write_tables(tmp_path / "late", late_tables), out
    )
    assert collect_rows(merged, "source_status", "comments") == [
        ("Complete", "Parts ordered")
    ]
    rejected = Outputs(spark, out).table("rejected_updates").read()
    assert collect_column(rejected, "update_id") == [2]


def test_backlog_merge_rejects_tracker_not_seeded_from_input(spark, tmp_path):
    tables = build_river_tables((5, "5 Mill Road")) | {"project_progress": [(1, "S4")]}
    data_dir = write_tables(tmp_path / "in", tables)
    out = tmp_path / "out"
    jobs.project_backlog(spark, data_dir, out)
    with pytest.raises(FolderInUseError, match="was started empty"):
        jobs.project_backlog_merge(spark, data_dir, out)


def test_source_changes_are_applied_exactly_once(spark, tmp_path):
    # Applying these changes twice would delete the project whose source was renamed from A to B.
    changes = [(1, day(1), "delete", "B"), (2, day(2), "rename", "A", "B")]
    tables = {"project_progress": [(1, "A"), (2, "B")], "source_changes": changes}
    data_dir = write_tables(tmp_path / "in", tables)
    out = tmp_path / "out"
    assert collect_column(
        jobs.cascade_source_changes(spark, data_dir, out), "source_id"
    ) == ["B"]

    write_tables(
        tmp_path / "in",
        {"source_changes": [changes[0], (3, day(3), "rename", "B", "C")]},
    )
    with stopping_before_commit("project_progress", "replace"):
        jobs.cascade_source_changes(spark, data_dir, out)
    for _ in range(2):
        cascaded = jobs.cascade_source_changes(spark, data_dir, out)
        assert collect_rows(cascaded, "project_id", "source_id") == [(1, "C")]
