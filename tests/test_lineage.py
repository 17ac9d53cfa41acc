"""Compare source rename and delete resolution with a sequential replay of the change log."""

import random
from datetime import datetime, timedelta

import pytest

from standpipe.operators import lineage
from standpipe.plans.tracker import source_id_lineage
from standpipe.sources.outputs import Outputs
from tests.support import MANY_PARTITIONS, assert_rows, make_df, settings, write_tables

START = datetime(2024, 7, 1)


def replay(source_id, changes):
    current_id = source_id
    n_renames = 0
    last_changed_at = None
    for _, changed_at, change_type, old_id, new_id in sorted(
        set(changes), key=lambda change: (change[1], change[0])
    ):
        if old_id == current_id and change_type.lower() == "delete":
            current_id, last_changed_at = None, changed_at
        elif (
            old_id == current_id
            and change_type.lower() == "rename"
            and new_id is not None
        ):
            current_id = new_id
            n_renames = n_renames + 1
            last_changed_at = changed_at
    return source_id, current_id, n_renames, last_changed_at


@pytest.mark.parametrize(("n_ids", "deletions"), [(4, 0), (60, 2)])
def test_lineage_and_cascade_match_sequential_replay(spark, n_ids, deletions):
    """Few IDs give long rename chains with merges and cycles; many give short, terminating ones."""
    rng = random.Random(n_ids)
    ids = [f"S{n}" for n in range(n_ids)]
    timestamps = [START + timedelta(days) for days in range(40)]
    change_types = ["rename"] * 9 + ["RENAME", "split"] + ["Delete"] * deletions
    changes = [
        (
            n,
            rng.choice(timestamps),
            rng.choice(change_types),
            rng.choice(ids),
            rng.choice([*ids, None]),
        )
        for n in range(250)
    ]
    changes += changes[:40]
    sources_df = make_df(
        spark, "water_source", *[(s, s) for s in [*ids, "unchanged"]] * 2
    )
    expected = [replay(source_id, changes) for source_id in [*ids, "unchanged"]]
    with settings(spark, MANY_PARTITIONS):
        resolved_df = lineage.resolve_source_ids(
            make_df(spark, "source_changes", *changes)
        )
    assert_rows(lineage.source_id_lineage(sources_df, resolved_df), expected)
    assert_rows(
        lineage.cascade_source_changes(sources_df, resolved_df),
        [
            (current_id, source_id, None)
            for source_id, current_id, _, _ in expected
            if current_id
        ]
        * 2,
    )


def test_long_rename_chain_resolves_in_few_iterations(spark, monkeypatch):
    materialize_calls = []
    original_materialize = lineage.materialize
    monkeypatch.setattr(
        lineage,
        "materialize",
        lambda df: materialize_calls.append(1) or original_materialize(df),
    )
    renames = [(n, START, "rename", f"S{n}", f"S{n + 1}") for n in range(1000)]
    changes_df = make_df(spark, "source_changes", *renames)
    assert_rows(
        lineage.resolve_source_ids(changes_df),
        [(f"S{n}", "S1000", 1000 - n, START) for n in range(1000)],
    )
    assert len(materialize_calls) <= 11


def test_register_is_written_with_current_source_ids(spark, tmp_path):
    tables = {
        "water_source": [("A", "well", 1), ("B", "river", 2), ("C", "well", 3)],
        "source_changes": [(1, START, "rename", "A", "Z"), (2, START, "delete", "B")],
    }
    source_id_lineage(spark, write_tables(tmp_path / "in", tables), tmp_path / "out")
    register_df = Outputs(spark, tmp_path / "out").table("current_water_source").read()
    assert_rows(register_df, [("Z", "well", 1), ("C", "well", 3)])
