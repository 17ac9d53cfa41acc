"""Regression on low-cardinality factors and one high-cardinality group (e.g. tap, street, surveyor).

Rows are first aggregated into cells, one per combination of factor levels. MLlib fits that small
table, so the cost per iteration is independent of the input size. The number of groups grows with
the data and is too large for a coefficient vector. Instead, each group's offset is estimated from
its residuals with one aggregation and one join, and shrunk towards zero for small groups.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    exp,
    floor,
    lit,
    log2,
    posexplode,
    xxhash64,
    zeroifnull,
)

from standpipe.operators.skew import MAX_BROADCAST_ROWS, skew_join
from standpipe.sources.scratch import materialize

Factor = Sequence[Column | str]

_NUM_HASH_FEATURES = 2**14
_FIT_PARAMS = {
    "weightCol": "weight",
    "standardization": False,
    "maxIter": 20,
    "tol": 1e-5,
}


@dataclass(frozen=True)
class Family:
    """A GLM family, which relates the linear predictor (the score) to the target."""

    fit: Callable[[DataFrame, int, int], DataFrame]
    mean: Callable[[Column], Column]
    variance: Callable[[Column], Column]


def _fit_linear(cells: DataFrame, n_cells: int, n_known: int) -> DataFrame:
    if not n_known:
        return cells.withColumn("_score", lit(None).cast("double"))
    training_df = cells.filter(col("known") > 0).select(
        "features",
        (col("total") / col("known")).alias("label"),
        col("known").alias("weight"),
    )
    regression = LinearRegression(
        regParam=0.1 / n_known, predictionCol="_score", **_FIT_PARAMS
    )
    return regression.fit(training_df).transform(cells)


def _fit_logistic(cells: DataFrame, n_cells: int, n_known: int) -> DataFrame:
    if not n_known:
        return cells.withColumn("_score", lit(0.0))
    # A pseudocount of one per class keeps the fit finite when only one class is observed.
    class_weights = array(
        col("known") - col("total") + 1 / n_cells, col("total") + 1 / n_cells
    )
    training_df = cells.select(
        "features", posexplode(class_weights).alias("label", "weight")
    )
    model = LogisticRegression(regParam=1 / n_known, **_FIT_PARAMS).fit(training_df)
    return model.transform(cells).withColumn(
        "_score", vector_to_array("rawPrediction")[1]
    )


LINEAR = Family(_fit_linear, mean=lambda score: score, variance=lambda mean: lit(1.0))
LOGISTIC = Family(
    _fit_logistic,
    mean=lambda score: 1 / (1 + exp(-score)),
    variance=lambda p: p * (1 - p),
)


def fit_predict(
    df: DataFrame,
    family: Family,
    target: Column,
    factors: Mapping[str, Factor],
    group: Factor,
    shrinkage: float,
    keep: Sequence[str],
) -> DataFrame:
    """Fit on rows with a non-null `target`; return the `keep` columns and `prediction` for all rows.

    Each factor, like the group, is a list of columns whose value combinations define its levels.
    `shrinkage` is the strength of the prior that pulls each group's offset towards zero.
    """
    levels = {name: xxhash64(*columns) for name, columns in factors.items()}
    encoded = materialize(
        df.select(
            *keep,
            *(level.alias(name) for name, level in levels.items()),
            xxhash64(*group).alias("_group"),
            target.cast("double").alias("_target"),
        )
    )
    scored = encoded.join(_score_cells(encoded, family, list(levels)), list(levels))
    expected = family.mean(col("_score"))
    residual_sum = F.sum(col("_target") - expected)
    variance_sum = F.sum(family.variance(expected))
    offsets = (
        scored.filter(col("_target").isNotNull())
        .groupBy("_group")
        .agg((residual_sum / (variance_sum + shrinkage)).alias("_offset"))
    )
    prediction = family.mean(col("_score") + zeroifnull("_offset"))
    return skew_join(scored, offsets, "_group", "left").select(
        *keep, prediction.alias("prediction")
    )


def log_bucket(value: Column | str, per_doubling: int) -> Column:
    """Bucket a positive number into equal-width bins on a log scale, for use as a factor level."""
    return floor(log2(value) * per_doubling)


def _score_cells(encoded: DataFrame, family: Family, factors: list[str]) -> DataFrame:
    """Return each observed combination of factor levels with its fitted `_score`."""
    cells = materialize(
        encoded.groupBy(factors).agg(
            count("_target").alias("known"), zeroifnull(F.sum("_target")).alias("total")
        )
    )
    n_cells, n_known = cells.agg(count("*"), F.sum("known")).first()
    hasher = FeatureHasher(
        inputCols=factors,
        categoricalCols=factors,
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    scores = family.fit(hasher.transform(cells), n_cells, n_known).select(
        *factors, "_score"
    )
    return broadcast(scores) if n_cells <= MAX_BROADCAST_ROWS else scores
