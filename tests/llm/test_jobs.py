"""End-to-end tests for the LLM jobs and the corpus pipeline."""

import hashlib
import re

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from standpipe.llm import jobs
from standpipe.llm.__main__ import main
from standpipe.llm.license_templates import LICENSE_PHRASES
from standpipe.llm.tables import read_table
from standpipe.sources.schemas import SchemaError
from standpipe.sources.scratch import materialize
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    run_corpus_sql,
    documents,
    tokenize_words,
    generate_text,
    collect_records,
    table,
)
from tests.llm.test_quality import brute_force_counts
from tests.llm.test_repeats import brute_force as brute_repeats
from tests.llm.test_secret_scans import pattern_spans
from tests.support import assert_rows, collect_rows, run_all, get_reference_sql

# For each job, a SQL fragment that selects one key per expected output row.
OUTPUT_GRAIN = {
    "near_duplicate_report": "doc_id FROM documents",
    "repeat_report": "doc_id FROM documents",
    "contamination_report": "doc_id FROM documents",
    "license_report": "doc_id FROM documents",
    "quality_report": "doc_id FROM documents",
    "secret_report": "doc_id FROM documents",
    "personal_data_report": "doc_id FROM documents",
    "whitening_report": "vec_id FROM embeddings, range(16)",
    "page_texts": "page_id FROM pages",
    "page_contents": "page_id FROM pages",
    "formatted_chats": "DISTINCT conv_id FROM conversations",
}
JOBS_WITHOUT_UDFS = (
    "license_report",
    "contamination_report",
    "quality_report",
    "source_mixture",
)


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    def run_job(name: str):
        result = getattr(jobs, name)(spark, sample_dir)
        return result, collect_rows(result)

    return run_all([*OUTPUT_GRAIN, "source_mixture", "filter_report"], run_job)


@pytest.mark.parametrize("name", OUTPUT_GRAIN)
def test_job_output_covers_all_input_keys(results, sample_dir, name):
    ids = [row[:1] for row in results[name].result()[1]]
    assert_rows(ids, run_corpus_sql(sample_dir, f"SELECT {OUTPUT_GRAIN[name]}")[1])


@pytest.mark.parametrize(
    "name", ["near_duplicate_report", "contamination_report", "filter_report"]
)
def test_job_matches_reference_sql(results, sample_dir, name):
    result, rows = results[name].result()
    columns, expected = run_corpus_sql(
        sample_dir, get_reference_sql(getattr(jobs, name))
    )
    assert result.columns == columns
    assert_rows(rows, expected)


def expected_licenses(docs):
    for doc_id, text in docs:
        words = tokenize_words(text)
        matches = {
            start: label
            for phrase, label in LICENSE_PHRASES.items()
            for start, word in enumerate(words)
            if phrase.startswith(word)
            and words[start:][: len(phrase.split())] == phrase.split()
        }
        first_and_last = min(matches, default=None), max(matches, default=None)
        yield doc_id, len(words), len(matches), *first_and_last, ",".join(
            sorted({*matches.values()})
        )


def expected_repeats(docs):
    sizes = {doc_id: len((text or "").encode()) for doc_id, text in docs}
    for doc_id, spans, retained_bytes in brute_repeats(docs, 50):
        digest = hashlib.sha256(retained_bytes).hexdigest()
        yield doc_id, sizes[doc_id], sizes[doc_id] - len(retained_bytes), len(
            spans
        ), digest


def expected_secrets(docs):
    for doc_id, text in docs:
        spans = pattern_spans(text or "", whole_matches=True)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end, _ in spans
        )
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        yield doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


REFERENCE_IMPLEMENTATIONS = {
    "license_report": expected_licenses,
    "repeat_report": expected_repeats,
    "secret_report": expected_secrets,
    "quality_report": lambda docs: (
        (doc_id, *brute_force_counts(text)) for doc_id, text in docs
    ),
}


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_report_leading_columns_match_brute_force(results, sample_dir, name):
    docs = run_corpus_sql(sample_dir, "SELECT doc_id, text FROM documents")[1]
    expected = list(REFERENCE_IMPLEMENTATIONS[name](docs))
    assert_rows(
        [row[: len(expected[0])] for row in results[name].result()[1]], expected
    )


def test_secret_assignment_span_starts_at_variable_name(spark, tmp_path):
    # These credentials are fake test data.
    texts = [
        f"é😀 Token = '{'ab' * 12}'",
        f"apikey:AKIA{'X' * 16}",
        "password=short",
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings = [
        (0, 1, 0, 1, "assign:3:36,hex:12:36"),
        (1, 1, 1, 0, "assign:0:27,access:7:27"),
        (2, 0, 0, 0, ""),
        (3, 0, 0, 0, ""),
    ]
    expected = [
        (*row, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for *row, spans in findings
    ]
    assert_rows(jobs.secret_report(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("name", JOBS_WITHOUT_UDFS)
def test_native_job_plan_has_no_python_udfs_or_cross_joins(results, capsys, name):
    results[name].result()[0].explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_job_runs_from_cli(spark, results, sample_dir, tmp_path):
    main(["secret_report", "--input", sample_dir, "--output", str(tmp_path / "report")])
    assert_rows(
        spark.read.parquet(str(tmp_path / "report")),
        results["secret_report"].result()[1],
    )


def test_schema_error_names_missing_column(spark, tmp_path):
    spark.range(1).toDF("doc_id").write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(SchemaError, match="documents lacks the columns text"):
        read_table(spark, tmp_path, "documents")


# Synthetic corpus with rows injected to exercise every pipeline stage.
BANNER = "Subscribe to the newsletter of this site to hear about all our news"
QUESTION = generate_text(0, 15)
ARTICLE = "\n".join(generate_text(n, 30) for n in range(400, 410))
CLEAN = [
    (n, generate_text(n, 80), "web" if n < 170 else "books") for n in range(100, 200)
]
LOW_QUALITY_ROWS = [
    (n, generate_text(n, 80).replace(" ", " | "), "web") for n in range(1, 13)
]
INJECTED_ROWS = [
    *((n, f"{BANNER}\n{generate_text(n, 80)}", "books") for n in range(20, 26)),
    (26, BANNER, "books"),
    (28, f"{BANNER}\nposted today", "books"),
    (27, f"{BANNER}\n{generate_text(27, 80)}", None),
    (300, generate_text(100, 80), "books"),
    (301, generate_text(100, 78), "web"),
    (302, f"{generate_text(302, 80)} {QUESTION}", "web"),
    *((n, f"{ARTICLE}\nposted {n}", "web") for n in range(400, 408)),
]
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (None, generate_text(3, 30_000), "a"),
    *[(4, generate_text(4, 40), "a")] * 2,
]


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    labels = [(row[0], int(row in CLEAN)) for row in LOW_QUALITY_ROWS[:9] + CLEAN[::2]]
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = table(spark, "item_id long, text string", [(1, QUESTION)])
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")

    def create_corpus(rows):
        return documents(spark, rows, ", source string").withColumn(
            "n_chars", length("text")
        )

    def run_stages() -> list[list[dict]]:
        docs = create_corpus(CLEAN + LOW_QUALITY_ROWS + INJECTED_ROWS)
        stage_outputs = []
        for _, stage in corpus_pipeline.STAGES:
            docs = materialize(stage(spark, docs, data_dir))
            stage_outputs.append(collect_records(docs))
        return stage_outputs

    create_corpus([]).write.parquet(f"{data_dir}/documents.parquet")
    runs = {
        "planted": run_stages,
        "empty": lambda: collect_records(corpus_pipeline.run(spark, data_dir)),
    }
    for name, stage in corpus_pipeline.STAGES:
        runs[name] = lambda stage=stage: collect_records(
            stage(spark, create_corpus(EDGE_CASE_ROWS), data_dir)
        )
    return run_all(runs, lambda name: runs[name]())


def test_each_stage_removes_only_its_injected_rows(staged):
    stage_outputs = staged["planted"].result()
    ids = [{row[0] for row in CLEAN + LOW_QUALITY_ROWS + INJECTED_ROWS}]
    ids += [{row["doc_id"] for row in rows} for rows in stage_outputs[:4]]
    removed = [before - after for before, after in zip(ids, ids[1:])]
    assert removed == [set(range(1, 13)), {26, 28}, {300, 301, *range(401, 408)}, {302}]
    assert [row["text"] for row in stage_outputs[3] if "posted" in row["text"]] == [
        f"{ARTICLE}\nposted 400"
    ]
    assert [row["doc_id"] for row in stage_outputs[3] if BANNER in row["text"]] == [27]
    assert all(row["n_chars"] == len(row["text"]) for row in stage_outputs[4])
    assert sum(row["source"] == "web" for row in stage_outputs[4]) < 65
    assert list(stage_outputs[3][0]) == list(stage_outputs[0][0])


@pytest.mark.parametrize(
    "stage, kept",
    list(
        zip(
            dict(corpus_pipeline.STAGES),
            [
                EDGE_CASE_ROWS[2:],
                EDGE_CASE_ROWS,
                EDGE_CASE_ROWS[:4],
                EDGE_CASE_ROWS,
                EDGE_CASE_ROWS[2:],
            ],
            strict=True,
        )
    ),
)
def test_each_stage_handles_edge_case_rows(staged, stage, kept):
    rows = staged[stage].result()
    assert_rows([(row["doc_id"], row["text"], row["source"]) for row in rows], kept)
    assert_conflicting_columns_preserved(rows)


def test_empty_corpus_produces_empty_mixture(staged):
    assert staged["empty"].result() == []
