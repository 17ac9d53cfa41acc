"""Estimate each surveyor's scoring bias, controlling for the sources they visited.

The model is `score = mean + source effect + surveyor bias`, fitted by least squares with a unit
ridge penalty. For fixed biases, a source's optimal effect is the sum of its residuals divided by
its score count plus one. Substituting this leaves one linear system, `S bias = excess`, in the
biases alone, which is solved by the preconditioned conjugate gradient method. `S` has an entry for
every pair of surveyors who share a source, so it is never built explicitly: each matrix-vector
product is one aggregation by source and one by surveyor.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, when, zeroifnull

from standpipe.functions.water import MAX_QUALITY_SCORE
from standpipe.operators.skew import are_few, deduplicate_by_key, skew_join
from standpipe.session import bind_to_session, build_session_for_row_count
from standpipe.sources.scratch import materialize

# Target rows (visits, scores or source-surveyor pairs) per shuffle task, regardless of survey size.
TASK_ROWS = 1_000_000

_SURVEYOR = "assigned_employee_id"
_SCORE = "subjective_quality_score"


def surveyor_bias_fit(
    visits: DataFrame, scores: DataFrame, tolerance: float = 0.015, max_steps: int = 200
) -> DataFrame:
    """Return each surveyor's score count, mean score and `bias`, accurate to within `tolerance`.

    `S` is diagonally dominant, so the error in any bias is bounded by the maximum ratio of a
    residual to its row sum. The solver uses this bound as its convergence criterion, and raises
    `RuntimeError` if it does not converge within `max_steps`.
    """
    spark = visits.sparkSession
    valid_visits = visits.select("record_id", "source_id", _SURVEYOR).dropna()
    valid_scores = scores.select("record_id", _SCORE).filter(
        col(_SCORE).between(0, MAX_QUALITY_SCORE)
    )
    fit_session = build_session_for_row_count(
        spark, visits.count() + scores.count(), TASK_ROWS
    )
    pairs = materialize(
        _aggregate_source_surveyor_scores(
            bind_to_session(valid_visits, fit_session),
            bind_to_session(valid_scores, fit_session),
        )
    )
    return bind_to_session(_fit_biases(pairs, tolerance, max_steps), spark)


def _fit_biases(pairs: DataFrame, tolerance: float, max_steps: int) -> DataFrame:
    state = materialize(_aggregate_surveyor_totals(pairs))
    shared = pairs.filter(col("n") < col("source_n")).drop("total", "source_total")
    if not are_few(state.select(_SURVEYOR)):
        return _solve_conjugate_gradient(
            state, partial(_add_source_effects_with_joins, shared), tolerance, max_steps
        )
    # A source has at most one row per surveyor. With few surveyors its rows fit in one task, so
    # partition by source once and reuse that partitioning in every iteration.
    shared = shared.repartition("source_id").sortWithinPartitions("source_id").persist()
    try:
        # Spark only uses a cached DataFrame's partitioning once the cache is populated.
        shared.count()
        return _solve_conjugate_gradient(
            state, partial(_add_source_effects_broadcast, shared), tolerance, max_steps
        )
    finally:
        shared.unpersist()


def _solve_conjugate_gradient(
    state: DataFrame,
    add_source_effects: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    global_mean = state.agg(F.sum("total") / F.sum("n_scores")).first()[0] or 0.0
    state = state.withColumns(
        {
            "bias": lit(0.0),
            "residual": col("excess") - global_mean * (col("row_sum") - 1),
            "direction": lit(0.0),
        }
    )
    residual = col("residual")
    direction = col("direction")
    matvec = col("image")
    preconditioned_residual = residual / col("diagonal")
    previous_squared_norm = float("inf")
    for _ in range(max_steps):
        error_bound, squared_norm = state.agg(
            F.max(F.abs(residual) / col("row_sum")),
            F.sum(residual * preconditioned_residual),
        ).first()
        if error_bound is None or error_bound <= tolerance:
            mean_score = (col("total") / col("n_scores")).alias("mean_score")
            return state.select(_SURVEYOR, "n_scores", mean_score, "bias")
        state = state.withColumn(
            "direction",
            preconditioned_residual
            + direction * (squared_norm / previous_squared_norm),
        )
        state = materialize(_apply_system_matrix(state, add_source_effects))
        step_size = squared_norm / state.agg(F.sum(direction * matvec)).first()[0]
        state = state.withColumns(
            {
                "bias": col("bias") + direction * step_size,
                "residual": residual - matvec * step_size,
            }
        )
        previous_squared_norm = squared_norm
    raise RuntimeError(f"the biases are not within {tolerance} after {max_steps} steps")


def _aggregate_source_surveyor_scores(
    visits: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return the score count and sum per source-surveyor pair, along with the source's totals."""
    pairs = materialize(
        deduplicate_by_key(visits, "record_id")
        .join(deduplicate_by_key(scores, "record_id"), "record_id")
        .groupBy("source_id", _SURVEYOR)
        .agg(count("*").alias("n"), F.sum(_SCORE).alias("total"))
    )
    source_totals = pairs.groupBy("source_id").agg(
        F.sum("n").alias("source_n"), F.sum("total").alias("source_total")
    )
    return skew_join(pairs, source_totals, "source_id")


def _source_effect_weight() -> Column:
    """Return the change in a source's effect per unit increase in one surveyor's scores for it."""
    return col("n") / (col("source_n") + 1)


def _aggregate_surveyor_totals(pairs: DataFrame) -> DataFrame:
    """Return each surveyor's score totals and the constant terms of their row in the linear system."""
    regularized_count = F.sum("n") + 1
    is_sole_surveyor = col("n") == col("source_n")
    return pairs.groupBy(_SURVEYOR).agg(
        F.sum("n").alias("n_scores"),
        F.sum("total").alias("total"),
        F.sum(col("total") - _source_effect_weight() * col("source_total")).alias(
            "excess"
        ),
        (F.sum(_source_effect_weight()) + 1).alias("row_sum"),
        (regularized_count - F.sum(col("n") * _source_effect_weight())).alias(
            "diagonal"
        ),
        # Sources with a single surveyor are accounted for here and excluded from the iterations.
        (
            regularized_count
            - F.sum(
                when(is_sole_surveyor, col("n") * _source_effect_weight()).otherwise(0)
            )
        ).alias("own_weight"),
    )


def _add_source_effects_broadcast(
    shared: DataFrame, directions: DataFrame
) -> DataFrame:
    """Add the source `effect` implied by the search directions to each pair, via a broadcast join."""
    effect = F.sum(_source_effect_weight() * col("direction")).over(
        Window.partitionBy("source_id")
    )
    return shared.join(broadcast(directions), _SURVEYOR).withColumn("effect", effect)


def _add_source_effects_with_joins(
    shared: DataFrame, directions: DataFrame
) -> DataFrame:
    """Add the same `effect` as `_add_source_effects_broadcast`, for any number of surveyors."""
    effects = (
        shared.join(directions, _SURVEYOR)
        .groupBy("source_id")
        .agg(F.sum(_source_effect_weight() * col("direction")).alias("effect"))
    )
    return skew_join(shared, effects, "source_id")


def _apply_system_matrix(
    state: DataFrame, add_source_effects: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Set `image` to the matrix-vector product of `S` and `direction`."""
    effect_totals = (
        add_source_effects(state.select(_SURVEYOR, "direction"))
        .groupBy(_SURVEYOR)
        .agg(F.sum(col("n") * col("effect")).alias("absorbed"))
    )
    matvec = col("own_weight") * col("direction") - zeroifnull("absorbed")
    return (
        state.join(effect_totals, _SURVEYOR, "left")
        .withColumn("image", matvec)
        .drop("absorbed")
    )
