"""Tests for saved views: persistence across sessions, data freshness and validation."""

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from standpipe import cli
from standpipe.plans import tables, updates, views
from standpipe.sources.outputs import FolderInUseError, Outputs
from standpipe.sources.saved_views import SavedViews
from standpipe.sources.schemas import SchemaError
from tests.support import (
    assert_rows,
    get_file_mtimes,
    make_df,
    collect_rows,
    write_tables,
)

LARGE = "SELECT * FROM water_source WHERE number_of_people_served > 100"
TOTAL = "SELECT sum(number_of_people_served) AS total FROM LARGE;"


@pytest.fixture
def folders(spark, tmp_path):
    """Return an input folder and an output folder with the saved views `large` and `total`."""
    sources = [("A", "well", 500), ("B", "river", 5)]
    data_dir = write_tables(tmp_path / "in", {"water_source": sources})
    out = str(tmp_path / "o ut")
    for name, query in (("Large", LARGE), ("total", TOTAL)):
        views.saved_views(spark, data_dir, out, name, query)
    return data_dir, out


def test_view_reflects_new_files_stored_tables_and_replaced_views(spark, folders):
    data_dir, out = folders

    def read_total():
        return collect_rows(views.read_view(spark.newSession(), out, "TOTAL"))

    assert read_total() == [(500,)]
    assert not list(Path(out).rglob("*.parquet"))
    write_tables(Path(data_dir), {"water_source": [("C", "well", 200)]})
    assert read_total() == [(700,)]
    updates.update_stored_table(
        spark, *folders, "water_source", ["number_of_people_served = 101"]
    )
    assert read_total() == [(303,)]
    Outputs(spark, out).table("water_source").append(
        make_df(spark, "water_source", ("D", None, 1000))
    )
    assert read_total() == [(1303,)]
    views.saved_views(
        spark, *folders, "large", f"{LARGE} AND source_id < 'C'", replace=True
    )
    assert read_total() == [(202,)]


def test_another_process_can_query_view_given_only_output_folder(
    spark, tmp_path, monkeypatch
):
    write_tables(tmp_path / "in", {"water_source": [("A", "well", 4321)]})
    folder_args = ["--input", str(tmp_path / "in"), "--output", str(tmp_path / "out")]
    assert (
        cli.main(["saved_views", *folder_args, "--name", "large", "--query", LARGE])
        == 0
    )
    monkeypatch.setenv("PYTHONPATH", str(Path(cli.__file__).parents[1]))
    command = [sys.executable, "-m", "standpipe", "sql", "--input", "out", TOTAL]
    assert "4321" in subprocess.check_output(
        command, cwd=tmp_path, text=True, timeout=300
    )


@pytest.mark.parametrize(
    ("name", "query", "replace", "error", "message"),
    [
        (
            "WATER_SOURCE",
            "SELECT 1",
            True,
            FolderInUseError,
            "a table named water_source",
        ),
        ("large", "SELECT 1", False, FolderInUseError, "a view named large"),
        ("../up", "SELECT 1", False, SchemaError, "can't be a name"),
        ("new", "SELECT * FROM absent", False, AnalysisException, "absent"),
        ("new", "SELECT absent FROM large", False, AnalysisException, "absent"),
        ("new", "DROP VIEW large", False, AnalysisException, "SYNTAX"),
        ("new", "SELECT 1 AS a, 2 AS A", False, SchemaError, "different names"),
        ("new", "SELECT * FROM new", False, AnalysisException, "new"),
        ("large", "SELECT * FROM large", True, SchemaError, "itself: large -> large"),
        ("large", "SELECT (FROM total)", True, SchemaError, "large -> total -> large"),
    ],
)
def test_invalid_view_writes_nothing(
    spark, folders, name, query, replace, error, message
):
    mtimes_before = get_file_mtimes(folders[1])
    with pytest.raises(error, match=message):
        views.saved_views(spark, *folders, name, query, replace)
    assert get_file_mtimes(folders[1]) == mtimes_before


def test_cte_or_column_named_like_view_is_not_a_dependency(spark, folders):
    query = "WITH large AS (SELECT 9 AS total) SELECT total AS number_of_people_served FROM large"
    views.saved_views(spark, *folders, "large", query, replace=True)
    assert collect_rows(views.read_view(spark, folders[1], "total")) == [(9,)]


def test_view_can_be_materialized_and_dropped_but_not_overwritten_by_table(
    spark, folders
):
    with pytest.raises(FolderInUseError, match="a view named"):
        tables.store_query_result(
            spark, *folders, "large", "water_source", replace=True
        )
    assert_rows(
        tables.store_query_result(spark, *folders, "kept", "large"),
        [("A", "well", 500)],
    )
    views.drop_view(spark, folders[1], "large")
    assert SavedViews(spark, folders[1]).names() == ["total"]
    assert views.register_folder_views(spark.newSession(), folders[1]) == ["kept"]
    with pytest.raises(AnalysisException, match="LARGE"):
        views.read_view(spark, folders[1], "total")


def test_caller_temp_views_are_isolated_and_preserved(spark, folders):
    caller_session = spark.newSession()
    for name in ("water_source", "mine"):
        caller_session.range(3).createTempView(name)
    assert collect_rows(views.read_view(caller_session, folders[1], "total")) == [
        (500,)
    ]
    with pytest.raises(AnalysisException, match="mine"):
        views.saved_views(caller_session, *folders, "new", "SELECT * FROM mine")
    assert caller_session.table("water_source").count() == 3


def test_stored_result_shadows_input_table_only_with_replace(spark, folders):
    empty_query = "SELECT * FROM water_source WHERE false"
    with pytest.raises(FolderInUseError, match="a table named Water_Source"):
        tables.store_query_result(spark, *folders, "Water_Source", empty_query)
    tables.store_query_result(
        spark, *folders, "Water_Source", empty_query, replace=True
    )
    assert tables.store_query_result(spark, *folders, "copy", "water_source").isEmpty()


def test_stored_result_preserves_special_column_names(spark, folders):
    query = (
        "SELECT 'kept' AS _commit, 2 AS `a.b`, 3 AS `tick``ed`, 4 AS _metadata, 2 + 3"
    )
    stored_df = tables.store_query_result(spark, *folders, "odd_names", query)
    assert stored_df.columns == ["_commit", "a.b", "tick`ed", "_metadata", "(2 + 3)"]
    assert collect_rows(views.run_query(spark, "FROM odd_names", folders[1])) == [
        ("kept", 2, 3, 4, 5)
    ]
