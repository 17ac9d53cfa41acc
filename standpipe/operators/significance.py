"""Exact binomial tests across many groups, with false discovery rate control."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, reflect, try_divide, when

from standpipe.operators.shaping import count_by
from standpipe.operators.skew import skew_join
from standpipe.operators.windows import SortedSlices, group_sum, suffix_min, running_sum
from standpipe.sources.scratch import materialize

# Apache Commons Math is bundled with Spark.
_BETA_JAVA_CLASS = "org.apache.commons.math3.special.Beta"


def binomial_tail(successes: Column, trials: Column, rate: Column) -> Column:
    """Return the upper-tail probability P(X >= successes) for X ~ Binomial(trials, rate).

    Uses the regularized incomplete beta function, which avoids summing over the trials and stays
    precise in the extreme tail.
    """
    shape_params = (
        count.cast("double") for count in (successes, trials - successes + 1)
    )
    tail = reflect(lit(_BETA_JAVA_CLASS), lit("regularizedBeta"), rate, *shape_params)
    return when((successes == 0) | (rate == 1), 1.0).otherwise(tail.cast("double"))


def run_binomial_tests(
    groups: DataFrame, trials_col: str, successes_col: str
) -> DataFrame:
    """Test whether each group's success rate exceeds the pooled rate of all groups.

    Adds the pooled `base_rate`, the one-sided `p_value` and the Benjamini-Hochberg `q_value`.
    Among groups with a q-value up to q, the expected share of false positives is at most q.
    The test is computed once for all groups with identical counts.
    """
    groups = materialize(groups)
    base_rate = groups.agg(try_divide(F.sum(successes_col), F.sum(trials_col))).scalar()
    tests = (
        count_by(groups, "n_groups", trials_col, successes_col)
        .withColumn("base_rate", base_rate)
        .withColumn(
            "p_value",
            binomial_tail(col(successes_col), col(trials_col), col("base_rate")),
        )
    )
    sorted_tests = SortedSlices(tests, "p_value")
    n_groups = col("n_groups")
    ranked = sorted_tests.window(
        [], rank=running_sum(n_groups), n_tests=group_sum(n_groups)
    )
    # The last of any tied p-values has the highest rank; suffix_min gives its q-value to the rest.
    raw_q_value = col("p_value") * col("n_tests") / col("rank")
    adjusted = sorted_tests.window([], ranked, q_value=suffix_min(raw_q_value))
    results = adjusted.select(
        trials_col, successes_col, "base_rate", "p_value", "q_value"
    )
    return skew_join(groups, results, [trials_col, successes_col])
