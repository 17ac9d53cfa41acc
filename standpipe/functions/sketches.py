"""Fixed-size sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, when, xxhash64

# 2**14 registers: 16 KB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def hll_sketch_agg(value: Column | str) -> Column:
    """Aggregate function: build a mergeable HyperLogLog sketch of the non-null values.

    Values are hashed first because Spark's sketch supports few types and ignores empty strings.
    """
    return F.hll_sketch_agg(when(isnotnull(value), xxhash64(value)), _HLL_LG_CONFIG_K)
