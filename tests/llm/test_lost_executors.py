"""Multi-stage operators return correct results when Spark retries stages after executor loss."""

import re
from concurrent.futures import ThreadPoolExecutor, wait
from itertools import count
from pathlib import Path

import numpy as np
import pytest

from standpipe.llm.jaccard import group_near_duplicates
from standpipe.llm.jobs import filter_report
from standpipe.llm.repeats import remove_duplicate_substrings
from standpipe.llm.whitening import fit_whitening
from tests.llm import test_filter_audit as filters
from tests.llm import test_jaccard as sets
from tests.llm import test_repeats as passages
from tests.llm import test_whitening as vectors
from tests.llm.support import documents, collect_records
from tests.support import (
    MANY_PARTITIONS,
    assert_rows,
    collect_rows,
    run_all,
    start_spark,
)

N_EXECUTOR_LOSSES = 12


def count_retried_stages(log_dir: Path) -> int:
    event_log = next(log_dir.glob("local-*")).read_text(errors="ignore")
    return len(set(re.findall(r'"Stage ID":\d+,"Stage Attempt ID":[1-9]', event_log)))


@pytest.fixture(scope="module")
def troubled_runs(tmp_path_factory):
    """Run each operator under repeated shuffle loss; return the futures and retried stage count."""
    folder = tmp_path_factory.mktemp("loss")
    retry_conf = {
        "spark.stage.maxConsecutiveAttempts": str(10 * N_EXECUTOR_LOSSES),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.dir": str(folder),
    }
    start_spark(folder).stop()
    spark = start_spark(folder, MANY_PARTITIONS | retry_conf)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    corpus = filters.write_corpus(
        spark, folder / "corpus", filters.DOCS, filters.LABELS
    )
    operators = {
        "groups": lambda: collect_rows(
            group_near_duplicates(documents(spark, sets.NEAR_DUPLICATE_ROWS))
        ),
        "repeats": lambda: collect_records(
            remove_duplicate_substrings(documents(spark, passages.ROWS))
        ),
        "audit": lambda: collect_rows(filter_report(spark, corpus)),
        "whitening": lambda: fit_whitening(vectors.embeddings(spark, vectors.VECTORS)),
    }
    try:
        with ThreadPoolExecutor(1) as pool:
            runs_future = pool.submit(
                run_all, operators, lambda name: operators[name]()
            )
            for n_losses in count():
                # A loss between jobs has no effect, so keep injecting them until a stage is retried.
                should_stop = n_losses >= N_EXECUTOR_LOSSES and count_retried_stages(
                    folder
                )
                if (
                    should_stop
                    or wait(
                        [runs_future],
                        timeout=1 if n_losses < N_EXECUTOR_LOSSES else 0.2,
                    ).done
                ):
                    break
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
    finally:
        spark.stop()
    return runs_future.result(), count_retried_stages(folder)


def test_stages_were_retried(troubled_runs):
    assert troubled_runs[1] > 0


def test_near_duplicate_groups_match_brute_force(troubled_runs):
    groups = [row[:3] for row in troubled_runs[0]["groups"].result()]
    assert_rows(groups, sets.brute_force_groups(sets.NEAR_DUPLICATE_ROWS, 5, "0.8"))


def test_duplicate_substring_removal_matches_brute_force(troubled_runs):
    cleaned = troubled_runs[0]["repeats"].result()
    assert passages.outcome(cleaned) == passages.brute_force(passages.ROWS, 50)


def test_filter_audit_counts_each_document_once(troubled_runs):
    expected = filters.brute_force(filters.DOCS, filters.LABELS)
    assert_rows(troubled_runs[0]["audit"].result(), expected)


def test_covariance_counts_each_vector_once(troubled_runs):
    training_vectors = np.array(vectors.VECTORS)
    _, explained = vectors.brute_force(training_vectors, training_vectors, 20)
    np.testing.assert_allclose(
        troubled_runs[0]["whitening"].result().explained, explained, 1e-8
    )
