"""Table profiling and integrity checks for the assumptions that the analysis relies on."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, IntegerType, StructField

from standpipe.functions.ratios import sum_or_zero
from standpipe.functions.sketches import hll_sketch_agg
from standpipe.functions.water import SHARED_TAP, WELL, is_first_visit, is_source_type
from standpipe.operators.shaping import count_by, union_by_name

# Maximum number of partial aggregates in the final merge of a column profile.
MERGE_GROUPS = 1024


def preview_table(
    df: DataFrame, n: int = 10, order_by: Sequence[Column | str] | None = None
) -> DataFrame:
    """Return `n` arbitrary rows, or the first `n` by `order_by` for a repeatable result."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def table_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's name and row count."""
    return union_by_name(
        *(
            df.agg(lit(name).alias("table_name"), count("*").alias("n_rows"))
            for name, df in tables.items()
        )
    )


def key_inventory(
    tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count each table's rows, rows with a null key column, and distinct fully non-null keys."""

    def profile_keys(name: str) -> DataFrame:
        has_null_key = greatest(lit(False), *(isnull(column) for column in keys[name]))
        return count_by(tables[name], "_rows", *keys[name]).agg(
            lit(name).alias("table_name"),
            sum_or_zero("_rows").alias("n_rows"),
            sum_or_zero(when(has_null_key, col("_rows"))).alias("n_null_keys"),
            count_if(~has_null_key).alias("n_keys"),
        )

    return union_by_name(*map(profile_keys, tables))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column: nulls, approximate distinct count and, for measures, range and mean.

    Each table is scanned once. Per-task totals and sketches are first merged into a fixed number
    of groups, which bounds the input to each column's final merge regardless of table size.
    """

    def compute_partial_stats(name: str) -> DataFrame:
        stats = array([_column_stats(field) for field in tables[name].schema])
        grouped = tables[name].withColumn("_group", spark_partition_id() % MERGE_GROUPS)
        group_stats = grouped.groupBy("_group").agg(stats.alias("columns"))
        # An empty table has no groups, but its columns must still appear in the profile.
        empty_stats = tables[name].limit(0).agg(stats.alias("columns"))
        return union_by_name(group_stats, empty_stats).select(
            lit(name).alias("table_name"), inline("columns")
        )

    return (
        union_by_name(*map(compute_partial_stats, tables))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(col("n_rows") - col("n_values")).alias("n_null"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
            F.min("least").alias("min_value"),
            F.max("greatest").alias("max_value"),
            try_divide(F.sum("total"), F.sum("n_values")).alias("mean_value"),
        )
    )


def _column_stats(field: StructField) -> Column:
    value = col(f"`{field.name}`")
    is_measure = isinstance(field.dataType, IntegerType | DoubleType)
    numeric_value = (value if is_measure else lit(None)).cast("double")
    return struct(
        lit(field.name).alias("column_name"),
        count("*").alias("n_rows"),
        count(value).alias("n_values"),
        hll_sketch_agg(value).alias("sketch"),
        F.min(numeric_value).alias("least"),
        F.max(numeric_value).alias("greatest"),
        F.sum(numeric_value).alias("total"),
    )


def survey_integrity_check(
    visits: DataFrame,
    scores: DataFrame,
    sources: DataFrame,
    locations: DataFrame,
    tests: DataFrame,
    employees: DataFrame,
    audit: DataFrame,
) -> DataFrame:
    """Return one row per integrity check with the number of rows that fail it.

    Tables that share a key are unioned and counted per key instead of joined. Hot keys and
    duplicates are then pre-aggregated before the only shuffle, and can't inflate counts by fan-out.
    """
    checks = (
        _check_location_integrity(visits, audit, locations),
        _check_employee_integrity(visits, employees),
        _check_record_integrity(visits, scores),
        _check_source_integrity(visits, sources, tests),
    )
    return union_by_name(
        *(df.unpivot([], df.columns, "check_name", "n_rows") for df in checks)
    )


def _tally(key: str, *more: Column, **tables: DataFrame) -> DataFrame:
    """Count rows per key, with one count column per table plus the aggregates in `more`."""
    unioned = union_by_name(
        *(table.withColumn(name, lit(1)) for name, table in tables.items())
    )
    return unioned.groupBy(key).agg(
        *(count(name).alias(name) for name in tables), *more
    )


def _count_rows_where(table: str, condition: Column) -> Column:
    return sum_or_zero(when(condition, col(table)))


def _count_orphan_rows(table: str, referenced_table: str) -> Column:
    return _count_rows_where(table, col(referenced_table) == 0)


def _check_location_integrity(
    visits: DataFrame, audit: DataFrame, locations: DataFrame
) -> DataFrame:
    key = "location_id"
    key_counts = _tally(
        key,
        visits=visits.select(key),
        audits=audit.select(key),
        locations=locations.select(key),
    )
    return key_counts.agg(
        _count_orphan_rows("visits", "locations").alias("visit_without_location"),
        _count_orphan_rows("audits", "locations").alias("audit_without_location"),
    )


def _check_employee_integrity(visits: DataFrame, employees: DataFrame) -> DataFrame:
    key = "assigned_employee_id"
    key_counts = _tally(key, visits=visits.select(key), employees=employees.select(key))
    return key_counts.agg(
        _count_orphan_rows("visits", "employees").alias("visit_without_employee")
    )


def _check_record_integrity(visits: DataFrame, scores: DataFrame) -> DataFrame:
    key_counts = _tally(
        "record_id",
        (F.max("visit_count") != F.max("copied_count")).alias("disagrees"),
        visits=visits.select("record_id", "visit_count"),
        scores=scores.select("record_id", col("visit_count").alias("copied_count")),
    )
    return key_counts.agg(
        _count_orphan_rows("visits", "scores").alias("visit_without_score"),
        _count_orphan_rows("scores", "visits").alias("score_without_visit"),
        _count_rows_where("scores", col("disagrees")).alias("ordinal_disagrees"),
    )


def _check_source_integrity(
    visits: DataFrame, sources: DataFrame, tests: DataFrame
) -> DataFrame:
    first_visit_id = when(is_first_visit(), col("record_id"))
    key_counts = _tally(
        "source_id",
        count_if(col("visit_count") > 1).alias("revisits"),
        F.min(first_visit_id).alias("lowest_first_visit"),
        F.max(first_visit_id).alias("highest_first_visit"),
        count_if(is_source_type(WELL)).alias("wells"),
        count_if(is_source_type(SHARED_TAP)).alias("shared_taps"),
        visits=visits.select("source_id", "record_id", "visit_count"),
        sources=sources.select("source_id", "type_of_water_source"),
        tests=tests.select("source_id"),
    )
    is_other_type = col("sources") > col("shared_taps")
    min_first_id = col("lowest_first_visit")
    max_first_id = col("highest_first_visit")
    return key_counts.agg(
        _count_orphan_rows("visits", "sources").alias("visit_without_source"),
        _count_orphan_rows("tests", "wells").alias("test_without_well"),
        _count_rows_where("revisits", is_other_type).alias("revisit_not_shared_tap"),
        _count_rows_where("sources", min_first_id.isNull()).alias("no_first_visit"),
        _count_rows_where("sources", min_first_id != max_first_id).alias(
            "several_first_visits"
        ),
    )
