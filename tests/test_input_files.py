"""Tests that one invalid input file among valid ones fails a job before anything is written."""

import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from standpipe.cli import find_jobs
from standpipe.sources.inputs import Inputs
from standpipe.sources.outputs import Outputs
from standpipe.sources.schemas import SCHEMAS, SchemaError
from tests.support import write_tables

JOBS = find_jobs()
# Synthetic, deliberately invalid column data, keyed by the expected error message.
SCHEMA_ERROR_CASES = {
    "is missing": {},
    "is string, not double": {"biological": ["5.0"]},
    "is float, not double": {"biological": pa.array([5.0], pa.float32())},
}


def add_invalid_well_test_file(data_dir, fault):
    row = {
        "source_id": ["S"],
        "description": ["Clean"],
        "results": ["Clean"],
        **SCHEMA_ERROR_CASES[fault],
    }
    temp_path = data_dir / "well_pollution.parquet" / ".draft"
    pq.write_table(pa.table(row), temp_path)
    temp_path.rename(temp_path.with_name("zz late.parquet"))


@pytest.mark.parametrize(
    ("job", "fault"),
    [
        *(("survey_load", fault) for fault in SCHEMA_ERROR_CASES),
        ("survey_full_run", "is missing"),
        ("stream_well_test_corrections", "is string, not double"),
        ("stream_repair_requests", "is missing"),
    ],
)
def test_schema_error_reports_file_and_column(spark, tmp_path, job, fault):
    tables = dict.fromkeys(SCHEMAS, []) | {"well_pollution": [("S",)] * 3}
    data_dir = write_tables(tmp_path / "in", tables, files=3)
    add_invalid_well_test_file(tmp_path / "in", fault)
    with pytest.raises(
        SchemaError, match=f"well_pollution: column biological {fault} .*zz late"
    ):
        JOBS[job](spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_scan_reports_invalid_file(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"well_pollution": [("S",)] * 3}, files=3)
    add_invalid_well_test_file(tmp_path, "is missing")
    with pytest.raises(SchemaError, match="biological is missing .*zz late"):
        JOBS["scan_table"](spark, data_dir, "well_pollution")


def test_running_stream_fails_when_invalid_file_arrives(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", {"well_pollution": [("S",)]})
    table = Outputs(spark, tmp_path / "out").table("well_tests")
    with ThreadPoolExecutor(1) as pool:
        job = JOBS["stream_well_test_corrections"]
        future = pool.submit(job, spark, data_dir, tmp_path / "out", "1 second")
        try:
            while not table.batches() and not future.done():
                time.sleep(0.1)
            add_invalid_well_test_file(tmp_path / "in", "is missing")
            with pytest.raises(SchemaError, match="biological is missing .*zz late"):
                future.result(timeout=120)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert table.read().count() == 1


def test_every_csv_file_is_validated_up_front(spark, tmp_path):
    table_dir = tmp_path / "water_source.csv"
    table_dir.mkdir()
    for name, people in (("a.csv", "12345"), ("b.csv", "many")):
        (table_dir / name).write_text(
            f"{','.join(SCHEMAS['water_source'].names)}\nS,well,{people}\n"
        )
    with pytest.raises(SchemaError, match="water_source: .*b.csv.*many"):
        Inputs(spark, tmp_path, check_every_file=True).read("water_source")
