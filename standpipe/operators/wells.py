"""Well lab test operators: detect and correct contaminated wells mislabelled as clean."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_and,
    coalesce,
    col,
    get,
    lit,
    lower,
    nullifzero,
    regexp_replace,
    when,
)

from standpipe.functions.ratios import rounded_percentage
from standpipe.functions.text import (
    has_proper_prefix,
    normalize_text,
    is_one_of,
    starts_with,
    map_labels,
)
from standpipe.functions.water import (
    BIOLOGICAL,
    CLEAN,
    SAFE_POLLUTION_THRESHOLD,
    TEST_RESULTS,
    WELL,
    is_source_type,
)
from standpipe.operators.shaping import count_by
from standpipe.operators.skew import deduplicate_by_key

# Maps descriptions entered with an erroneous "Clean" prefix to their corrected values.
DESCRIPTION_FIXES = {
    "Clean Bacteria: E. coli": "Bacteria: E. coli",
    "Clean Bacteria: Giardia Lamblia": "Bacteria: Giardia Lamblia",
}
# Descriptions that indicate parasites or unspecified biological contamination.
PARASITE_FINDINGS = ("Parasite: Cryptosporidium", "biologically contaminated")


def is_mislabelled_clean(limit: float = SAFE_POLLUTION_THRESHOLD) -> Column:
    """Return whether a test is labelled clean although its biological reading exceeds `limit`."""
    return is_one_of("results", CLEAN) & (col("biological") > limit)


def fix_pollution_descriptions(
    tests: DataFrame, fixes: Mapping[str, str] = DESCRIPTION_FIXES
) -> DataFrame:
    """Replace known mistyped descriptions with their corrected values."""
    corrected = coalesce(map_labels("description", fixes), "description")
    return tests.withColumn("description", corrected)


def fix_pollution_results(
    tests: DataFrame, limit: float = SAFE_POLLUTION_THRESHOLD
) -> DataFrame:
    """File clean results with an unsafe reading as biologically contaminated."""
    corrected = when(is_mislabelled_clean(limit), BIOLOGICAL).otherwise(col("results"))
    return tests.withColumn("results", corrected)


def correct_tests(
    tests: DataFrame, limit: float = SAFE_POLLUTION_THRESHOLD
) -> DataFrame:
    """Apply the description and result corrections. This is idempotent."""
    return fix_pollution_results(fix_pollution_descriptions(tests), limit)


def flag_corrections(
    tests: DataFrame, limit: float = SAFE_POLLUTION_THRESHOLD
) -> DataFrame:
    """Add `description_fixed` and `results_fixed` flags for values that `correct_tests` changes."""
    return tests.withColumns(
        {
            "description_fixed": map_labels(
                "description", DESCRIPTION_FIXES
            ).isNotNull(),
            "results_fixed": is_mislabelled_clean(limit).eqNullSafe(True),
        }
    )


def mislabelled_clean_wells(
    tests: DataFrame, limit: float = SAFE_POLLUTION_THRESHOLD
) -> DataFrame:
    """Return tests both described and labelled as clean despite a reading above `limit`."""
    return tests.filter(is_mislabelled_clean(limit) & starts_with("description", CLEAN))


def suspect_pollution_records(
    tests: DataFrame, limit: float = SAFE_POLLUTION_THRESHOLD
) -> DataFrame:
    """Return tests described as 'Clean' followed by more text, or mislabelled as clean."""
    return tests.filter(
        has_proper_prefix("description", CLEAN) | is_mislabelled_clean(limit)
    )


def clean_prefixed_or_safe_wells(
    tests: DataFrame, limit: float = SAFE_POLLUTION_THRESHOLD
) -> DataFrame:
    """Return tests described as 'Clean' followed by more text, or clean and below `limit`."""
    is_safe = is_one_of("results", CLEAN) & (col("biological") < limit)
    return tests.filter(has_proper_prefix("description", CLEAN) | is_safe)


def parasite_or_mislabelled_wells(
    tests: DataFrame,
    findings: Sequence[str] = PARASITE_FINDINGS,
    limit: float = SAFE_POLLUTION_THRESHOLD,
) -> DataFrame:
    """Return tests whose description is in `findings`, or that are mislabelled as clean."""
    return tests.filter(
        is_one_of("description", *findings) | is_mislabelled_clean(limit)
    )


def well_result_share(tests: DataFrame) -> DataFrame:
    """Return the test count and rounded percentage of all tests for each result."""
    # The unpartitioned window is safe because its input has only one row per result.
    total_tests = F.sum("n_wells").over(Window.partitionBy())
    return count_by(tests, "n_wells", "results").withColumn(
        "pct_wells", rounded_percentage(col("n_wells"), total_tests)
    )


def _add_severity(tests: DataFrame) -> DataFrame:
    """Correct the results and add `severity`: 1 for clean, higher for worse, null if invalid."""
    known_results = lit([result.lower() for result in TEST_RESULTS])
    severity = nullifzero(array_position(known_results, lower("results"))).cast("int")
    return fix_pollution_results(tests).withColumn("severity", severity)


def _severity_to_result(severity: Column) -> Column:
    return get(lit(list(TEST_RESULTS)), severity - 1)


def get_worst_well_results(tests: DataFrame) -> DataFrame:
    """Aggregate raw or corrected tests to one row per tested source.

    Retests have no timestamp and may conflict, so `verdict` is the worst corrected result, or null
    if no result is valid. `all_clean` is true if every test is clean, and `max_biological` is the
    highest reading.
    """
    return (
        _add_severity(tests)
        .groupBy("source_id")
        .agg(
            _severity_to_result(F.max("severity")).alias("verdict"),
            bool_and(col("severity").eqNullSafe(1)).alias("all_clean"),
            F.max("biological").alias("max_biological"),
        )
    )


def get_well_contaminants(tests: DataFrame) -> DataFrame:
    """Return the distinct (`source_id`, `finding`) pairs from contaminated tests.

    A finding is the lowercased, trimmed description with any erroneous 'Clean' prefix removed.
    """
    finding = regexp_replace(normalize_text("description"), r"\Aclean( |\z)", "").alias(
        "finding"
    )
    contaminated_df = _add_severity(tests).filter(col("severity") > 1)
    return (
        contaminated_df.select("source_id", finding)
        .filter(col("finding") != "")
        .distinct()
    )


def conflicting_well_tests(sources: DataFrame, tests: DataFrame) -> DataFrame:
    """Return wells whose valid, corrected results conflict, with their best and worst result."""
    result_ranges = (
        _add_severity(tests)
        .groupBy("source_id")
        .agg(
            _severity_to_result(F.min("severity")).alias("best_result"),
            _severity_to_result(F.max("severity")).alias("worst_result"),
        )
    )
    wells = sources.filter(is_source_type(WELL)).select(
        "source_id", "number_of_people_served"
    )
    conflicts = result_ranges.filter(col("best_result") != col("worst_result"))
    return deduplicate_by_key(wells, "source_id").join(conflicts, "source_id")


def untested_wells(sources: DataFrame, tests: DataFrame) -> DataFrame:
    """Return wells with no valid test result, with a `reason`: no tests or only invalid ones."""
    worst_results = get_worst_well_results(tests).withColumn(
        "reason", lit("no_usable_result")
    )
    return (
        deduplicate_by_key(sources.filter(is_source_type(WELL)), "source_id")
        .join(worst_results, "source_id", "left")
        .filter(col("verdict").isNull())
        .select(
            "source_id",
            "number_of_people_served",
            coalesce("reason", lit("no_test")).alias("reason"),
        )
    )
