"""No task is left with a row that makes up a third of its table, by Spark's event log."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from standpipe.llm import boilerplate, decontamination, jaccard, jobs
from standpipe.llm.tables import read_table
from tests.llm.support import generate_text
from tests.support import run_all, start_spark
from tests.test_skew import CLUSTER_SETTINGS, N_PARTITIONS, read_event_log

N_ROWS = 4000
SHARED_PASSAGE = generate_text(N_ROWS, 72)


def without_boilerplate(spark, folder):
    return boilerplate.drop_boilerplate(
        read_table(spark, folder, "documents"), col("source")
    )


def without_near_duplicates(spark, folder):
    return jaccard.drop_near_duplicates(read_table(spark, folder, "documents"))


def without_leaks(spark, folder):
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return decontamination.drop_contaminated(*tables)


def without_near_copies(spark, folder):
    return jaccard.drop_near_duplicates(
        spark.read.parquet(f"{folder}/near_copies.parquet")
    )


# Each job with the number of rows that it returns.
JOBS = {
    without_near_duplicates: N_ROWS + 1,
    without_near_copies: 1,
    without_boilerplate: 1.5 * N_ROWS,
    without_leaks: N_ROWS,
    jobs.repeat_report: 1.5 * N_ROWS,
    jobs.license_report: 1.5 * N_ROWS,
    jobs.contamination_report: 1.5 * N_ROWS,
    jobs.quality_report: 1.5 * N_ROWS,
    jobs.personal_data_report: 1.5 * N_ROWS,
    jobs.filter_report: 4 * 600,
    jobs.whitening_report: 3 * N_ROWS,
    jobs.source_mixture: pytest.approx(1.5 * N_ROWS, abs=2),
    jobs.formatted_chats: N_ROWS // 4 + 2,
}


def corpus() -> dict[str, list[dict]]:
    # All texts and turns are made up for the test.
    hot = {
        "doc_id": 10**6,
        "text": f"Menu\nMIT License {SHARED_PASSAGE}",
        "source": "a",
    }
    docs = [
        {"doc_id": n, "text": f"Menu\n{generate_text(n, 74)}", "source": "abcd"[n % 4]}
        for n in range(N_ROWS)
    ]
    turns = [
        {"conv_id": n // 4, "turn": n, "role": "user", "text": "hi"}
        for n in range(N_ROWS)
    ]
    labelled = [*range(100), *[10**6] * (N_ROWS // 2)]
    vectors = [{"vec_id": n, "embedding": [n / 64, n % 7.0]} for n in range(N_ROWS)]
    return {
        "documents": [
            doc | {"lang": doc["source"]} for doc in docs + [hot] * (N_ROWS // 2)
        ],
        "near_copies": [
            {"doc_id": n, "text": f"{generate_text(0, 14)} {n}"} for n in range(N_ROWS)
        ],
        "labels": [{"doc_id": n, "quality": 1, "toxic": 0} for n in labelled],
        "embeddings": vectors + vectors[:1] * (N_ROWS // 2),
        "benchmark": [{"item_id": 1, "text": SHARED_PASSAGE}] * 12,
        "conversations": turns + [turns[0] | {"conv_id": -1}] * (N_ROWS // 2),
    }


@pytest.fixture(scope="module")
def observed(tmp_path_factory):
    """How many rows every job returned, and how many each of its tasks read."""
    folder = tmp_path_factory.mktemp("repeated")
    for name, rows in corpus().items():
        (folder / f"{name}.parquet").mkdir()
        for part in range(12):
            file = folder / f"{name}.parquet" / f"{part}.parquet"
            pq.write_table(pa.Table.from_pylist(rows[part::12]), file)
    start_spark(folder).stop()
    spark = start_spark(folder, {**CLUSTER_SETTINGS, "spark.eventLog.dir": str(folder)})

    def run(job):
        spark.sparkContext.setLocalProperty("job", job.__name__)
        job(spark, str(folder)).write.parquet(str(folder / job.__name__))
        return pq.read_table(folder / job.__name__).num_rows

    try:
        runs = run_all(JOBS, run)
    finally:
        spark.stop()
    return runs, read_event_log(next(folder.glob("local-*")))[0]


@pytest.mark.parametrize("job", JOBS)
def test_no_task_reads_much_more_than_its_share(observed, job):
    _, sizes = observed
    assert sizes[job.__name__]
    for tasks in sizes[job.__name__].values():
        assert max(tasks) <= max(1000, 3 * sum(tasks) / N_PARTITIONS)


@pytest.mark.parametrize("job", JOBS)
def test_results_stay_whole(observed, job):
    runs, _ = observed
    assert runs[job].result() == JOBS[job]
