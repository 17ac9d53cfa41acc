"""Segment water sources by usage and contamination with k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from standpipe.operators.register import deduplicate_sources
from standpipe.operators.wells import get_worst_well_results
from standpipe.sources.scratch import materialize

FEATURES = ("people", "avg_queue", "max_biological")
_SCALED_FEATURES = tuple(f"{name}_z" for name in FEATURES)
# The fit has converged when no centre moves further than this, in standard deviations.
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 100
# A fit that produces an empty cluster is retried with the next seed.
_MAX_FITS = 10

Centres = list[list[float]]


def source_segments(
    sources: DataFrame, visits: DataFrame, tests: DataFrame, k: int = 5, seed: int = 0
) -> DataFrame:
    """Return each source with its three features and its `segment`, from 0 to `k - 1`.

    The centres are fitted on all sources. With fewer than `k` distinct points, each point forms its
    own segment.
    """
    scaled_features = _standardise_features(
        materialize(_build_features(sources, visits, tests))
    )
    segment = _nearest_centre_index(_fit_centres(scaled_features, k, seed))
    return scaled_features.select("source_id", *FEATURES, segment.alias("segment"))


def segment_profile(segmented: DataFrame) -> DataFrame:
    """Return the source count and feature means for each segment."""
    means = [avg(name).alias(f"mean_{name}") for name in FEATURES]
    return segmented.groupBy("segment").agg(count("*").alias("n_sources"), *means)


def _build_features(
    sources: DataFrame, visits: DataFrame, tests: DataFrame
) -> DataFrame:
    avg_queue_times = (
        visits.filter(col("time_in_queue") > 0)
        .select("record_id", "source_id", "time_in_queue")
        .distinct()
        .groupBy("source_id")
        .agg(avg("time_in_queue").alias("avg_queue"))
    )
    return (
        deduplicate_sources(sources)
        .withColumnRenamed("number_of_people_served", "people")
        .join(avg_queue_times, "source_id", "left")
        .join(
            get_worst_well_results(tests.filter(_is_positive("biological"))),
            "source_id",
            "left",
        )
        .select("source_id", *map(_positive_or_zero, FEATURES))
    )


def _is_positive(name: str) -> Column:
    """Check that the value is positive and finite, which excludes NaN and infinity."""
    return (col(name) > 0) & (col(name) < float("inf"))


def _positive_or_zero(name: str) -> Column:
    return when(_is_positive(name), col(name)).otherwise(0).alias(name)


def _standardise_features(features: DataFrame) -> DataFrame:
    """Add a z-score column per feature: its `log1p`, scaled to mean 0 and variance 1."""
    log_features = [log1p(name) for name in FEATURES]
    moments = features.agg(
        *(array(avg(log), stddev_pop(log)) for log in log_features)
    ).first()
    return features.withColumns(
        {
            scaled_name: (log - mean) / stddev if stddev else lit(0.0)
            for scaled_name, log, (mean, stddev) in zip(
                _SCALED_FEATURES, log_features, moments, strict=True
            )
        }
    )


def _nearest_centre_index(centres: Centres) -> Column:
    """Return the index of the cluster centre nearest to each row."""

    def squared_distance(centre: list[float]) -> Column:
        deltas = [
            col(name) - value
            for name, value in zip(_SCALED_FEATURES, centre, strict=True)
        ]
        return sum(delta * delta for delta in deltas).alias("distance")

    candidates = [
        struct(squared_distance(centre), lit(i).alias("index"))
        for i, centre in enumerate(centres)
    ]
    return array_min(array(candidates))["index"]


def _fit_centres(scaled_features: DataFrame, k: int, seed: int) -> Centres:
    """Fit the cluster centres and sort them, so that segment numbering doesn't depend on the seed."""
    distinct_points = scaled_features.select(*_SCALED_FEATURES).distinct().take(k + 1)
    if len(distinct_points) <= k or k == 1:
        return sorted(map(list, distinct_points[:k])) or [[0.0] * len(_SCALED_FEATURES)]
    vectors = scaled_features.select(
        array_to_vector(array(*_SCALED_FEATURES)).alias("features")
    )
    kmeans = KMeans(k=k, initSteps=k, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS)
    for attempt in range(_MAX_FITS):
        model = kmeans.setSeed(seed + attempt).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return sorted(centre.tolist() for centre in model.clusterCenters())
    raise RuntimeError(f"none of {_MAX_FITS} fits used all {k} segments")
