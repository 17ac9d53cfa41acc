"""Check that no task reads a large share of a table, using the event log's shuffle metrics."""

from standpipe.models import bias
from standpipe.plans.audit import water_quality_restatement
from standpipe.plans.models import surveyor_bias_fit
from tests.support import (
    MANY_PARTITIONS,
    assert_rows,
    collect_rows,
    start_spark,
    write_tables,
)
from tests.test_costs import EVENT_LOG_SETTINGS, read_event_log

RECORDS = range(12_000)
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def run_and_measure_max_task_shuffle(folder, job, tables, extra_conf):
    data_dir = write_tables(folder / "in", tables)
    start_spark(folder).stop()
    spark = start_spark(
        folder, {**EVENT_LOG_SETTINGS, "spark.eventLog.dir": str(folder), **extra_conf}
    )
    try:
        conf_before = spark.conf.getAll
        result = job(spark, data_dir)
        assert result.sparkSession is spark and spark.conf.getAll == conf_before
        rows = collect_rows(result)
    finally:
        spark.stop()
    return rows, max(
        task.shuffled for task in read_event_log(next(folder.glob("local-*")))[None]
    )


def test_restatement_avoids_skew_from_revisits_and_unmatched_scores(tmp_path):
    tables = {
        "visits": [(n, f"L{n}", f"S{n}", None, 1 + n, 0, n) for n in RECORDS[::2]],
        "water_quality": [(n, 10) for n in RECORDS],
        "auditor_report": [("L0", None, 3)],
        "employee": [(0, "E0")],
    }
    rows, max_task_rows = run_and_measure_max_task_shuffle(
        tmp_path, water_quality_restatement, tables, NO_BROADCASTS | MANY_PARTITIONS
    )
    assert_rows(
        rows, [(0, 10, 3, "corrected"), *((n, 10, 10, "kept") for n in RECORDS[1:])]
    )
    assert 0 < max_task_rows < len(RECORDS) / 4


def test_bias_fit_scales_task_count_instead_of_task_size(tmp_path, monkeypatch):
    tables = {
        "visits": [(n, None, f"S{n // 2}", None, 1, 0, n % 2) for n in RECORDS],
        "water_quality": [(n, 4 + 2 * (n % 2)) for n in RECORDS],
    }
    monkeypatch.setattr(bias, "TASK_ROWS", 1000)
    rows, max_task_rows = run_and_measure_max_task_shuffle(
        tmp_path, surveyor_bias_fit, tables, NO_BROADCASTS
    )
    n_visits = len(RECORDS) // 2
    assert_rows(
        rows,
        [
            (0, n_visits, 4.0, -n_visits / (n_visits + 1)),
            (1, n_visits, 6.0, n_visits / (n_visits + 1)),
        ],
    )
    assert 0 < max_task_rows < 2500
