import math

import numpy as np
import pytest

from standpipe.llm.jobs import whitening_report
from standpipe.llm.whitening import (
    deduplicate_embeddings,
    fit_whitening,
    identity_error,
    whiten,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_records,
    table,
    add_conflicting_columns,
)

RNG = np.random.default_rng(0)
VECTORS = (
    (RNG.normal(size=(300, 20)) @ RNG.normal(size=(20, 20)) / 8).astype("f4").tolist()
)
INVALID_VECTORS = [
    None,
    [],
    *([invalid] + [0.0] * 19 for invalid in (None, math.nan, -math.inf)),
    [1.0, 2.0],
]


def embeddings(spark, vectors, element_type="float"):
    df = table(
        spark, f"vec_id long, embedding array<{element_type}>", enumerate(vectors)
    )
    return add_conflicting_columns(df).repartition(3)


def brute_force(
    training_vectors: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, components = np.linalg.eigh(np.cov(training_vectors.T, bias=True))
    top_eigenvalues = eigenvalues[::-1][:k]
    components = components[:, ::-1][:, :k]
    components *= np.sign(
        components[np.abs(components).argmax(axis=0), range(len(top_eigenvalues))]
    )
    return (vectors - training_vectors.mean(axis=0)) @ components / np.sqrt(
        top_eigenvalues
    ), top_eigenvalues / eigenvalues.sum()


def report(spark, folder, vectors):
    embeddings(spark, vectors).write.parquet(str(folder / "embeddings.parquet"))
    return collect_records(
        whitening_report(spark, str(folder)).orderBy("vec_id", "component")
    )


def test_whitening_matches_dense_solver_with_large_mean_offset(spark):
    vectors = np.array(VECTORS + VECTORS[:1] * 150) + 1e6
    df = embeddings(spark, vectors.tolist() + INVALID_VECTORS, "double")
    model = fit_whitening(df)
    result = collect_records(
        whiten(df.withColumn("whitened", df["vec_id"]), model).orderBy("vec_id")
    )
    expected, explained = brute_force(vectors, vectors, 20)
    assert_conflicting_columns_preserved(result)
    np.testing.assert_allclose(
        [row["whitened"] for row in result[:450]], expected, 0, 1e-6
    )
    np.testing.assert_allclose(model.explained, explained, 1e-9)
    assert [row["whitened"] for row in result[450:]] == [None] * len(INVALID_VECTORS)
    assert identity_error(df, model) < 1e-9
    assert identity_error(deduplicate_embeddings(df), model) > 0.1


def test_report_fits_on_deduplicated_quantized_vectors(spark, tmp_path):
    vectors = VECTORS + VECTORS[:1] * 150
    rows = report(spark, tmp_path, vectors + INVALID_VECTORS + [[3e38] * 20])
    quantized = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    distinct_vectors = np.unique(quantized, axis=0)
    whitened, explained = brute_force(distinct_vectors, quantized, 16)
    deviation = ((300 * quantized - distinct_vectors.sum(axis=0)) ** 2).sum(axis=1)
    expected = [(n, k, 300, deviation[n]) for n in range(450) for k in range(1, 17)]
    assert [tuple(row.values())[:4] for row in rows] == expected
    np.testing.assert_allclose(
        [row["whitened"] for row in rows], whitened.ravel(), 0, 1e-8
    )
    np.testing.assert_allclose(
        [row["explained"] for row in rows], np.tile(explained, 450), 1e-10
    )
    (error,) = {row["identity_error"] for row in rows}
    assert error < 1e-10


def test_zero_variance_components_are_dropped(spark):
    df = embeddings(spark, [[n, 2 * n, 5] for n in range(9)], "long")
    model = fit_whitening(df)
    assert (model.n, model.sums) == (9, [36, 72, 45])
    assert model.explained == pytest.approx([1])


def test_whitening_handles_equal_variances(spark):
    df = embeddings(spark, np.vstack([np.eye(4), -np.eye(4)]).tolist())
    model = fit_whitening(df)
    assert model.explained == pytest.approx([0.25] * 4)
    assert identity_error(df, model) < 1e-12


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    rows = report(spark, tmp_path, [[1e17], [1.2e17]])
    assert [(row["deviation"], round(row["whitened"])) for row in rows] == [
        (None, -1),
        (None, 1),
    ]


@pytest.mark.parametrize("vectors", [[], [None, []], [[1.0, 2.0]] * 3])
def test_report_is_empty_for_input_without_variance(spark, tmp_path, vectors):
    assert report(spark, tmp_path, vectors) == []


def test_rejects_vectors_exceeding_max_dimensions(spark):
    with pytest.raises(ValueError, match="max_dimensions"):
        fit_whitening(embeddings(spark, VECTORS), max_dimensions=19)
