"""PCA whitening: project embeddings onto uncorrelated, unit-variance principal components.

Each task centres its vectors and accumulates their outer products, which Spark sums element-wise.
The covariance matrix, whose size depends only on the dimension, is eigendecomposed by `spectral`.
The resulting projection is broadcast, so whitening itself needs no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, forall, posexplode, when
from pyspark.sql.types import IntegralType

from standpipe.llm.arrays import lengths_to_offsets
from standpipe.llm.rows import pack_rows, unpack_rows
from standpipe.llm.spectral import leading_eigenpairs
from standpipe.sources.scratch import materialize

# Limits the driver-side covariance matrix and the broadcast projection to 128 MB each.
MAX_DIMENSIONS = 4096

# Larger values would overflow the sums of squares on a large table.
_MAX_ABS_VALUE = 1e140
# A variance below this fraction of the largest is treated as rounding noise.
_VARIANCE_TOLERANCE = 1e-11


class WhiteningModel(NamedTuple):
    """A model fitted on `n` vectors. The per-dimension `sums` are exact for integer vectors.

    The columns of `components` are unit eigenvectors of the covariance matrix, in descending order
    of `variances`.
    """

    n: int
    sums: list[int] | list[float]
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def is_valid_vector(vector: Column, largest: float = _MAX_ABS_VALUE) -> Column:
    """Check that the vector is non-empty and holds only numbers of magnitude below `largest`."""
    in_range = forall(vector, lambda x: F.abs(x.cast("double")) < largest)
    return ((F.size(vector) > 0) & in_range).eqNullSafe(True)


def deduplicate_embeddings(df: DataFrame) -> DataFrame:
    """Materialize the distinct `embedding` values, so that duplicate texts don't bias a fit."""
    return materialize(df.select("embedding").distinct())


def fit_whitening(
    df: DataFrame, n_components: int | None = None, max_dimensions: int = MAX_DIMENSIONS
) -> WhiteningModel:
    """Fit the top `n_components` principal components (all by default) on the valid embeddings.

    Uses the population covariance (divisor n). Duplicate rows are counted each time; see
    `deduplicate_embeddings`. Vectors that are null or empty, or have a null or non-finite element,
    are excluded. So are vectors that don't have the most common length, with ties going to the
    longer length. Zero-variance components are dropped, so an empty table or a single vector yields
    no components.
    """
    vector = col("embedding")
    valid_df = df.select(vector).filter(is_valid_vector(vector))
    length_counts = valid_df.groupBy(F.size(vector).alias("length")).count()
    length, n = length_counts.orderBy(desc("count"), desc("length")).first() or (0, 0)
    if length > max_dimensions:
        raise ValueError(
            f"vectors of {length} entries need max_dimensions raised to that"
        )
    vectors = valid_df.filter(F.size(vector) == length)
    sums = _sum_by_dimension(vectors)
    mean, covariance = _compute_mean_and_covariance(
        vectors, np.array([total / n for total in sums])
    )
    n_requested = length if n_components is None else n_components
    variances, components = leading_eigenpairs(covariance, n_requested)
    has_variance = variances > _VARIANCE_TOLERANCE * variances.max(initial=0)
    return WhiteningModel(
        n,
        sums,
        mean,
        components[:, has_variance],
        variances[has_variance],
        covariance.trace(),
    )


def whiten(df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add `whitened`: the centred `embedding` projected onto each component, in standard deviations.

    Returns one row per input row, so duplicates are preserved and empty input gives empty output.
    The value is null for vectors that the fit would exclude. Other columns are passed through, and
    an existing `whitened` column is replaced.
    """
    projection = model.components / np.sqrt(model.variances)
    broadcast_params = df.sparkSession.sparkContext.broadcast((model.mean, projection))

    def project(vectors: pa.Array) -> pa.Array:
        mean, matrix = broadcast_params.value
        whitened = (_to_matrix(vectors, len(mean)) - mean) @ matrix
        lengths = vectors.is_valid().to_numpy(zero_copy_only=False) * matrix.shape[1]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), whitened.ravel(), mask=vectors.is_null()
        )

    vector = col("embedding")
    valid_vector = when(
        (F.size(vector) == len(model.sums)) & is_valid_vector(vector), vector
    )
    whitened = arrow_udf(project, "array<double>")(valid_vector.cast("array<double>"))
    return unpack_rows(pack_rows(df, whitened=whitened), whitened=col("whitened"))


def scaled_squared_distance(vector: Column, model: WhiteningModel) -> Column:
    """Return exactly n² times the squared distance from the mean, or null on 64-bit overflow.

    Both the input and the fitted vectors must be integer vectors of the model's dimension.
    """
    # Intermediate products may wrap around without affecting a result that fits in 64 bits.
    n = model.n
    mean = model.mean
    sums = np.array([s % 2**64 for s in model.sums], np.uint64)

    def compute_distances(vectors: pa.Array) -> pa.Array:
        matrix = _to_matrix(vectors, len(mean))
        exact = np.square(n * matrix - sums.view(np.int64)).sum(axis=1)
        approximate = np.square(n * (matrix - mean)).sum(axis=1)
        return pa.array(exact, mask=(exact < 0) | (approximate > 1.5 * 2**63))

    return arrow_udf(compute_distances, "long")(vector.cast("array<long>"))


def identity_error(df: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    On the training data this validates the fit. On new data it measures drift.
    """
    k = len(model.variances)
    whitened = whiten(df.select("embedding"), model).select("whitened")
    _, covariance = _compute_mean_and_covariance(whitened, np.zeros(k))
    return float(np.abs(covariance - np.eye(k)).max(initial=0))


def _sum_by_dimension(vectors: DataFrame) -> list[int] | list[float]:
    is_integral = isinstance(vectors.schema[0].dataType.elementType, IntegralType)
    total = F.sum(col("col").cast("decimal(20,0)" if is_integral else "double"))
    totals = vectors.select(posexplode("embedding")).groupBy("pos").agg(total).collect()
    return [int(value) if is_integral else value for _, value in sorted(totals)]


def _compute_mean_and_covariance(
    vectors: DataFrame, centre: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance of a vector column whose mean is near `centre`, skipping nulls.

    A 1 is prepended to each centred vector so that the Gram matrix also holds the count and sums.
    """
    size = len(centre) + 1

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((size, size))
        for batch in batches:
            centred = np.insert(
                _to_matrix(batch[0], len(centre)) - centre, 0, 1, axis=1
            )
            partial_gram += centred.T @ centred
        flat_indices = np.flatnonzero(np.triu(partial_gram))
        yield pa.record_batch(
            {"cell": flat_indices, "product": partial_gram.ravel()[flat_indices]}
        )

    double_vectors = vectors.select(vectors[0].cast("array<double>"))
    partial_sums = double_vectors.mapInArrow(
        compute_partial_gram, "cell long, product double"
    )
    totals = (
        partial_sums.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    gram = np.zeros((size, size))
    gram.flat[totals["cell"].to_numpy()] = totals["product"].to_numpy()
    moments = (gram + np.triu(gram, 1).T) / max(gram[0, 0], 1)
    offset = moments[0, 1:]
    return centre + offset, moments[1:, 1:] - np.outer(offset, offset)


def _to_matrix(vectors: pa.ListArray, length: int) -> np.ndarray:
    """Convert the vectors to a matrix with one row per non-null vector."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors) - vectors.null_count, length)
