"""Tests for input readers, output tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullifzero, repeat

from standpipe.operators import skew
from standpipe.plans.tables import survey_load
from standpipe.sources import commits
from standpipe.sources.catalog import publish_table
from standpipe.sources.exports import write_csv
from standpipe.sources.files import SharedPath
from standpipe.sources.inputs import Inputs
from standpipe.sources.outputs import TableLayout, Outputs
from standpipe.sources.schemas import SCHEMAS, SURVEY_KEYS, SchemaError
from standpipe.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    release,
    get_checkpoint_folder,
)
from standpipe.streaming import batches, sinks
from tests.support import (
    assert_rows,
    get_file_mtimes,
    make_df,
    collect_rows,
    settings,
    stopping_before_commit,
    write_tables,
)


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, tmp_path / "out put")


def test_schema_error_reports_table_name_and_all_violations(spark, tmp_path):
    inputs = Inputs(spark, tmp_path)
    with pytest.raises(SchemaError, match="table water_source is missing"):
        inputs.read("water_source")
    invalid_df = make_df(spark, "water_source", ("S",)).withColumn(
        "number_of_people_served", lit("9")
    )
    invalid_df.drop("source_id").write.parquet(inputs.path("water_source"))
    message = (
        "water_source: column source_id is missing; .*_people_served is string, not int"
    )
    with pytest.raises(SchemaError, match=message):
        inputs.read("water_source")


@pytest.mark.parametrize("table", SCHEMAS)
def test_csv_round_trip_preserves_rows(spark, odd_dir, tmp_path, table):
    df = Inputs(spark, odd_dir).read(table)
    csv_inputs = Inputs(spark, tmp_path)
    write_csv(df, csv_inputs.path(table, "csv"))
    assert_rows(csv_inputs.read(table), collect_rows(df))
    assert_rows(
        csv_inputs.read(table).select(df.columns[-1]), collect_rows(df, df.columns[-1])
    )


def test_csv_resolves_columns_by_name_and_fails_on_malformed_values(spark, tmp_path):
    header = "note,number_of_people_served,type_of_water_source,source_id\n"
    (tmp_path / "water_source.csv").write_text(header + "007,\\N,well,S\n")
    assert collect_rows(Inputs(spark, tmp_path).water_source) == [
        ("007", None, "well", "S")
    ]
    (tmp_path / "water_source.csv").write_text(header + "007,many,well,S\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        Inputs(spark, tmp_path).water_source.collect()


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    inputs = Inputs(spark, write_tables(tmp_path, {"visits": [(1,)]}))
    initial_fingerprint = inputs.fingerprint("visits")
    assert inputs.fingerprint("visits") == initial_fingerprint
    write_tables(tmp_path, {"visits": [(2,)]})
    assert inputs.fingerprint("visits") != initial_fingerprint


def test_interrupted_write_preserves_previous_version(spark, outputs):
    table = outputs.table("numbers")
    previous_df = table.replace(spark.range(2))
    with stopping_before_commit("numbers", "replace"):
        table.replace(spark.range(5))
    assert table.read().count() == 2
    assert table.replace(spark.range(3)).count() == 3
    assert previous_df.count() == 2


def test_batch_append_is_idempotent_across_compaction(spark, outputs):
    table = outputs.table("numbers")
    for batch_id in ("a/1.x", "b", "a/1.x"):
        table.append(spark.range(2), batch_id)
    table.compact()
    table.append(spark.range(2), "b")
    assert table.batches() == ["a/1.x", "b"]
    assert spark.read.parquet(*table.data_folders()).count() == 4


def test_append_cost_does_not_grow_with_commit_history(spark, outputs, monkeypatch):
    monkeypatch.setattr(commits, "MARKERS_PER_FOLDER", 4)
    monkeypatch.setattr(sinks, "MAX_PIECES", 3)
    table = outputs.table("numbers")
    list_names = SharedPath.names
    listings = []
    with monkeypatch.context() as mp:
        mp.setattr(
            SharedPath,
            "names",
            lambda path: listings.append(list_names(path)) or listings[-1],
        )
        sinks.append_batch(table, spark.range(100, 100_000), "large")
        (large_folder,) = table.data_folders()
        for n in [*range(14), 0]:
            sinks.append_batch(table, spark.range(n, n + 1, numPartitions=1), str(n))
    assert max(map(len, listings)) == 4
    assert len(table.data_folders()) <= 3 and table.data_folders()[0] == large_folder
    assert table.batches() == ["large", *map(str, range(14))]
    assert_rows(table.read().filter("id < 100"), [(n,) for n in range(14)])


def test_append_allows_missing_columns_but_rejects_schema_changes(spark, outputs):
    table = outputs.table("numbers")
    table.replace(spark.range(1).withColumn("note", lit("kept")))
    table.append(spark.range(1, 2))
    with pytest.raises(SchemaError, match="note"):
        table.append(spark.range(1).withColumn("note", lit(7)))
    assert_rows(table.read(), [(0, "kept"), (1, None)])


def test_batch_lookup_prunes_unrelated_partitions(spark, outputs):
    schema = "key string, part int"
    sink = sinks.InsertOnceSink(outputs.table("keys"), schema, ["key"], ["part"])
    sink.insert(spark.createDataFrame([("a", 1), ("b", 2)], schema), "first")
    # Deliberately corrupt the other partition so that any scan of it fails.
    for file in Path(sink.table.data_folders()[0], "part=2").glob("*.parquet"):
        file.write_text("not Parquet")
    sink.insert(spark.createDataFrame([("a", 1), ("c", 1)], schema), "second")
    assert_rows(sink.table.read().filter("part = 1"), [("a", 1), ("c", 1)])


def test_batch_key_range_is_pushed_down_to_table_scan(
    spark, outputs, capsys, monkeypatch
):
    monkeypatch.setattr(batches, "MAX_LISTED_IDS", 3)
    sink = sinks.UpsertSink(outputs.table("ids"), "id bigint, n int", ["id"])
    sink.upsert(spark.range(100).withColumn("n", lit(1)), "first")
    matched_df = sink.look_up(spark.range(98, 102))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        matched_df.explain()
    assert (
        "GreaterThanOrEqual(id,98),LessThanOrEqual(id,101)" in capsys.readouterr().out
    )
    assert_rows(matched_df, [(98, 1), (99, 1)])
    assert sink.look_up(spark.range(0)).isEmpty()


def test_missing_table_raises_and_created_table_is_empty(spark, outputs):
    table = outputs.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(TableLayout(spark.range(1).schema))
    assert (table.read().dtypes, table.read().count()) == ([("id", "bigint")], 0)


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_upserts_write_only_changes_and_get_compacted(
    spark, outputs, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(sinks, "MAX_PIECES", 2)
    schema = "key string, part int, n bigint"
    table = outputs.table("totals")
    sink = sinks.UpsertSink(outputs.table("totals"), schema, ["key", "part"], ["part"])

    def merge_batch(batch_id, *rows):
        def sum_by_key(combined_df):
            return combined_df.groupBy("key", "part").agg(F.sum("n").alias("n"))

        sink.merge(spark.createDataFrame(rows, schema), sum_by_key, batch_id)

    merge_batch("first", ("a", 1, 1), ("b", 2, 1), (None, None, 1))
    merge_batch("second", ("a", 1, 10))
    merge_batch("second", ("a", 1, 10))
    assert collect_rows(spark.read.parquet(table.data_folders()[-1]), "key", "n") == [
        ("a", 11)
    ]
    assert_rows(table.read(), [("a", 1, 11), ("b", 2, 1), (None, None, 1)])
    merge_batch("third", ("a", 1, 100), (None, None, 100))
    assert len(table.data_folders()) == 1
    assert_rows(table.read(), [("a", 1, 111), ("b", 2, 1), (None, None, 101)])


@pytest.mark.parametrize("changed", [2, 5000])
def test_upsert_keeps_latest_row_for_small_and_large_batches(spark, outputs, changed):
    sink = sinks.UpsertSink(outputs.table("ids"), "id bigint, n int", ["id"])
    for n, size in enumerate([10_000, changed, 1]):
        ids = spark.range(0, size, numPartitions=1).select(nullifzero("id").alias("id"))
        sink.upsert(ids.withColumn("n", lit(n)), str(n))
    assert sink.table.has_many_changes() == (changed == 5000)
    counts = sink.table.read().groupBy("n").count()
    assert_rows(counts, [(0, 10_000 - changed), (1, changed - 1), (2, 1)])


@pytest.mark.parametrize("listing", [1, 2, 3])
def test_read_is_consistent_during_concurrent_compaction(
    spark, outputs, monkeypatch, listing
):
    sink = sinks.UpsertSink(outputs.table("ids"), "id bigint, n int", ["id"])
    for n in range(2):
        sink.upsert(spark.range(1).withColumn("n", lit(n)), str(n))
    list_names, listings = SharedPath.names, []

    def list_and_compact(folder):
        listings.append(list_names(folder))
        if len(listings) == listing:
            monkeypatch.undo()
            outputs.table("ids").compact()
        return listings[-1]

    monkeypatch.setattr(SharedPath, "names", list_and_compact)
    assert_rows(sink.table.read(), [(0, 1)])


def test_wide_rows_are_not_broadcast_despite_low_row_count(spark):
    def make_keys_df(length):
        return spark.range(1000).select(repeat(lit("x"), length).alias("key"))

    assert skew.are_few(make_keys_df(20)) and not skew.are_few(make_keys_df(50_000))


def test_survey_load_registers_tables_and_is_idempotent(spark, odd_tables, tmp_path):
    tables = {
        name: odd_tables[name] for name in SURVEY_KEYS if name != "global_water_access"
    }
    data_dir = write_tables(tmp_path / "in", tables)
    out = tmp_path / "out put"
    with pytest.raises(SchemaError, match="global_water_access"):
        survey_load(spark, data_dir, out, "loaded")
    assert not out.exists()

    access_df = make_df(spark, "global_water_access", ("Aland", 2020)).withColumn(
        "more", lit("kept")
    )
    access_df.write.parquet(Inputs(spark, data_dir).path("global_water_access"))
    inventory = collect_rows(survey_load(spark, data_dir, out, "loaded"))
    mtimes_before = get_file_mtimes(out)
    assert_rows(survey_load(spark, data_dir, out, "loaded"), inventory)
    assert get_file_mtimes(out) == mtimes_before
    assert_rows(
        spark.table("loaded.global_water_access"), [("Aland", 2020, None, None, "kept")]
    )
    assert_rows(
        spark.table("loaded.visits"), [tuple(v.values()) for v in tables["visits"]]
    )


def test_publish_does_not_replace_table_not_owned_by_standpipe(spark, outputs):
    spark.range(4).write.saveAsTable("someone_elses")
    outputs.table("numbers").replace(spark.range(1))
    with pytest.raises(ValueError, match="not published by standpipe"):
        publish_table(outputs.table("numbers"), "someone_elses")
    assert spark.table("someone_elses").count() == 4


def test_materialize_writes_to_checkpoint_folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: str(tmp_path))
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(name.startswith(tmp_path.as_uri()) for name in files)


def test_cleanup_deletes_only_unused_scratch_tables(spark, tmp_path):
    def files_exist(df):
        return all(SharedPath(spark, name).exists() for name in df.inputFiles())

    input_df = Inputs(spark, write_tables(tmp_path, {"visits": [(1,)]})).visits
    outer_df, inner_dfs = materialize(input_df), []
    result = materialize_with_cleanup(
        lambda: inner_dfs.append(materialize(outer_df)) or inner_dfs[0]
    )
    assert [files_exist(df) for df in (input_df, outer_df, *inner_dfs)] == [
        True,
        True,
        False,
    ]
    for df in (input_df, outer_df, result.select("record_id")):
        release(df)
    assert (files_exist(input_df), files_exist(outer_df), result.count()) == (
        True,
        False,
        1,
    )


def session_without_checkpoint_folder(master):
    folders = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: folders[-1],
        setCheckpointDir=folders.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_checkpoint_folder_is_optional_only_in_local_mode():
    local_session = session_without_checkpoint_folder("local[2]")
    assert Path(get_checkpoint_folder(local_session)).is_dir()
    assert get_checkpoint_folder(local_session) == get_checkpoint_folder(local_session)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session_without_checkpoint_folder("yarn"))
