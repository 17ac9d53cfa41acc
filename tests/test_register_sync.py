"""The register and the tracker stay in step through late, repeated and stopped deliveries."""

from datetime import datetime

import pytest

from standpipe.sources.inputs import Inputs
from standpipe.sources.outputs import Outputs, StoredTable
from standpipe.sources.schemas import SCHEMAS
from standpipe.streaming import batches, register
from standpipe.streaming.register import Delivery, SyncedTables, tracker_register_sync
from tests.support import (
    assert_rows,
    get_file_mtimes,
    make_df,
    collect_rows,
    stopping_before_commit,
    write_tables,
)


def day(number):
    return datetime(2024, 7, number)


def test_late_rows_take_effect_at_their_own_time_in_both_tables(spark, tmp_path):
    start = {
        "water_source": [
            ("A", None, 1),
            ("A", None, 1),
            ("B", None, 2),
            ("D", None, 4),
        ],
        "project_progress": [
            (1, "A", "1 Mill Road"),
            *[(2, "B")] * 2,
            (3, "a"),
            (4, None),
        ],
        "source_changes": [(1, day(2), "rename", "B", "C"), (2, day(3), "DELETE", "A")],
        "project_updates": [(1, 2, day(5), "COMPLETE"), (2, 2, day(6), "Done")],
    }
    # A became B before B was renamed, and so escapes its deletion.
    late = {
        "source_changes": [(3, day(1), "rename", "A", "B"), start["source_changes"][0]],
        "project_updates": [(3, 2, day(4), "Backlog"), (4, 1, day(1), "In progress")],
    }
    first = write_tables(tmp_path / "first", start)
    second = write_tables(tmp_path / "second", late)
    out = tmp_path / "out"
    tables = SyncedTables(Outputs(spark, out))
    before = [
        *[("B", "C", 2, 2, None, "COMPLETE")] * 2,
        ("D", "D", 4, None, None, None),
    ]
    assert_rows(tracker_register_sync(spark, first, out), before)
    orphans = Outputs(spark, out).table("orphan_projects").read()
    assert_rows(orphans.select("project_id"), [(3,), (4,)])

    with stopping_before_commit("register_and_tracker", "append"):
        tracker_register_sync(spark, second, out)
    assert_rows(tables.overview(), before)

    after = [*before, ("A", "C", 1, 1, None, "In progress")]
    assert_rows(tracker_register_sync(spark, second, out), after)
    stored = get_file_mtimes(out)
    assert_rows(tracker_register_sync(spark, first, out), after)
    assert get_file_mtimes(out) == stored
    assert tables.register().columns[1:] == SCHEMAS["water_source"].names
    assert tables.tracker().columns[1:] == SCHEMAS["project_progress"].names
    assert ("C", "1 Mill Road") in collect_rows(
        tables.tracker(), "source_id", "address"
    )


def test_a_source_without_an_id_is_listed_once_and_nothing_refers_to_it(
    spark, tmp_path
):
    tables = {
        "water_source": [
            (None, None, 7),
            (None, None, 7),
            ("", None, 1),
            ("A", None, 2),
        ],
        "project_progress": [(1, None), (2, ""), (2, ""), (None, "A")],
        "source_changes": [(1, day(1), "delete", None), (2, day(2), "rename", "", "B")],
        "project_updates": [(1, 1, day(3), "Complete"), (2, None, day(3), "Complete")],
    }
    assert_rows(
        tracker_register_sync(
            spark, write_tables(tmp_path / "in", tables), tmp_path / "out"
        ),
        [
            (None, None, 7, None, None, None),
            *[("", "B", 1, 2, None, None)] * 2,
            ("A", "A", 2, None, None, None),
        ],
    )


@pytest.fixture
def backlog(spark, tmp_path):
    """Starting tables, and two deliveries of which the second alters what the first has done."""
    monday = {
        "water_source": [("A", None, 1), ("B", None, 2)],
        "project_progress": [(1, "A"), (2, "B")],
        "source_changes": [(1, day(2), "rename", "B", "C"), (2, day(3), "delete", "A")],
        "project_updates": [(1, 2, day(4), "In progress")],
    }
    tuesday = {
        "source_changes": [
            (3, day(1), "rename", "A", "B"),
            (4, day(4), "rename", "C", "D"),
        ],
        "project_updates": [(2, 2, day(5), "Complete")],
    }
    inputs = {
        name: Inputs(spark, write_tables(tmp_path / name, tables))
        for name, tables in {"monday": monday, "tuesday": tuesday}.items()
    }
    deliveries = {
        name: Delivery(own.source_changes, own.project_updates)
        for name, own in inputs.items()
    }
    return deliveries, inputs["monday"]


EXPECTED_SYNCED_ROWS = [
    ("A", "D", 1, 1, None, None),
    ("B", "D", 2, 2, None, "Complete"),
]


def test_no_commit_of_a_backlog_shows_a_later_delivery(
    spark, tmp_path, backlog, monkeypatch
):
    tables = SyncedTables(Outputs(spark, tmp_path / "out"))
    states = {}
    append = StoredTable.append

    def append_and_look(table, rows, batch="", check=None):
        append(table, rows, batch, check)
        if table.folder.endswith("register_and_tracker"):
            states[batch] = collect_rows(tables.overview())

    monkeypatch.setattr(StoredTable, "append", append_and_look)
    tables.catch_up(*backlog)
    assert list(states) == ["monday", "tuesday"]
    assert_rows(states["monday"], [("B", "C", 2, 2, None, "In progress")])
    assert_rows(states["tuesday"], EXPECTED_SYNCED_ROWS)


def test_a_stopped_backlog_loses_no_rename_that_was_followed_ahead(
    spark, tmp_path, backlog
):
    out = tmp_path / "out"
    tables = SyncedTables(Outputs(spark, out))
    with stopping_before_commit("register_and_tracker", "append"):
        tables.catch_up(*backlog)
    assert_rows(
        tables.overview(), [("A", "A", 1, 1, None, None), ("B", "B", 2, 2, None, None)]
    )

    tables.catch_up(*backlog)
    assert_rows(tables.overview(), EXPECTED_SYNCED_ROWS)
    stored = get_file_mtimes(out)
    tables.catch_up(*backlog)
    assert get_file_mtimes(out) == stored


def test_deliveries_that_share_a_scan_build_on_each_other(spark, tmp_path, monkeypatch):
    # Only the second delivery is looked up by id, and the pieces are merged after it.
    monkeypatch.setattr(batches, "MAX_LISTED_IDS", 1)
    monkeypatch.setattr(register, "MAX_PIECES", 2)
    sources = [(None, None, 7), ("", None, 3), *[("A", None, 1)] * 2, ("B", None, 2)]
    projects = [*[(1, "A")] * 2, (1, ""), (None, "B"), (2, "B"), (3, None)]
    changes = [
        [(1, day(5), "delete", "A"), (2, day(5), "rename", "", "C")],
        [],
        [
            (3, day(1), "rename", "A", "D"),
            (1, day(5), "delete", "A"),
            (4, day(1), "delete", None),
        ],
    ]
    updates = [
        [(1, 1, day(9), "Complete"), (2, None, day(9), "Complete")],
        [(3, 2, day(8), "In progress")],
        [(4, 1, day(2), "Backlog"), (5, 2, day(2), "Backlog")],
    ]
    deliveries = {
        f"day-{n}": Delivery(
            make_df(spark, "source_changes", *changes[n]),
            make_df(spark, "project_updates", *updates[n]),
        )
        for n in range(3)
    }
    tables = SyncedTables(Outputs(spark, tmp_path))
    tables.start(
        make_df(spark, "water_source", *sources),
        make_df(spark, "project_progress", *projects),
    )
    tables.catch_up(deliveries)
    assert_rows(
        tables.overview(),
        [
            (None, None, 7, None, None, None),
            ("", "C", 3, 1, None, "Complete"),
            *[("A", "D", 1, 1, None, "Complete")] * 2,
            ("B", "B", 2, None, None, None),
            ("B", "B", 2, 2, None, "In progress"),
        ],
    )
