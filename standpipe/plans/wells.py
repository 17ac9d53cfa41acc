"""Jobs that clean and analyse laboratory well test results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from standpipe.functions.water import SAFE_POLLUTION_THRESHOLD
from standpipe.operators import wells
from standpipe.plans.common_sql import CORRECTED_TESTS_CTE
from standpipe.sources import catalog
from standpipe.sources.inputs import Inputs
from standpipe.sources.outputs import Outputs

_MISLABELLED_CLEAN_CONDITION = "(lower(results) = 'clean' AND biological > 0.01)"


def _read_raw_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).well_pollution


def store_corrected_tests(
    tests_df: DataFrame,
    outputs: Outputs,
    batch_id: str = "",
    limit: float = SAFE_POLLUTION_THRESHOLD,
) -> DataFrame:
    """Write the affected raw rows, the corrected table and a copy. Return the corrected table."""

    def validate_corrections(df: DataFrame) -> None:
        if not df.filter(wells.is_mislabelled_clean(limit)).isEmpty():
            raise ValueError("a test with an unsafe reading is still filed as clean")

    flagged_df = wells.flag_corrections(tests_df, limit)
    changes_df = flagged_df.filter(col("description_fixed") | col("results_fixed"))
    outputs.table("well_pollution_changes").replace(changes_df, batch_id)
    corrected_df = outputs.table("well_pollution").replace(
        wells.correct_tests(tests_df, limit), batch_id, check=validate_corrections
    )
    outputs.table("well_pollution_copy").replace(corrected_df, batch_id)
    return corrected_df


def well_pollution_cleanup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: float = SAFE_POLLUTION_THRESHOLD,
) -> DataFrame:
    """Correct tests that label a contaminated well as clean, and write the result.

    Writes `well_pollution_changes` (the affected rows before correction), `well_pollution`
    (validated before it is committed) and `well_pollution_copy`.
    """
    return store_corrected_tests(
        _read_raw_tests(spark, data_dir), Outputs(spark, output_dir), "", limit
    )


WELL_POLLUTION_CLEANUP_SQL = f"WITH {CORRECTED_TESTS_CTE} FROM corrected"


def snapshot_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a snapshot of the corrected tests to `well_pollution_copy` and read it back."""
    corrected_df = wells.correct_tests(_read_raw_tests(spark, data_dir))
    return Outputs(spark, output_dir).table("well_pollution_copy").replace(corrected_df)


SNAPSHOT_TABLE_SQL = WELL_POLLUTION_CLEANUP_SQL


def publish_view(
    spark: SparkSession, data_dir: str, name: str = "corrected_well_pollution"
) -> DataFrame:
    """Register the corrected tests as a temp view without materialising them."""
    return catalog.publish_view(
        wells.correct_tests(_read_raw_tests(spark, data_dir)), name
    )


PUBLISH_VIEW_SQL = WELL_POLLUTION_CLEANUP_SQL


def fix_pollution_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tests with only their mistyped descriptions corrected."""
    return wells.fix_pollution_descriptions(_read_raw_tests(spark, data_dir))


FIX_POLLUTION_DESCRIPTIONS_SQL = f"""
WITH {CORRECTED_TESTS_CTE}
SELECT raw.source_id, corrected.description, raw.biological, raw.results
FROM well_pollution AS raw POSITIONAL JOIN corrected
"""


def fix_pollution_results(
    spark: SparkSession, data_dir: str, limit: float = SAFE_POLLUTION_THRESHOLD
) -> DataFrame:
    """Return the tests with only the results mislabelled as clean corrected."""
    return wells.fix_pollution_results(_read_raw_tests(spark, data_dir), limit)


FIX_POLLUTION_RESULTS_SQL = f"""
WITH {CORRECTED_TESTS_CTE}
SELECT raw.source_id, raw.description, raw.biological, corrected.results
FROM well_pollution AS raw POSITIONAL JOIN corrected
"""


def mislabelled_clean_wells(
    spark: SparkSession, data_dir: str, limit: float = SAFE_POLLUTION_THRESHOLD
) -> DataFrame:
    """Find raw tests with a clean description and result but an unsafe reading."""
    return wells.mislabelled_clean_wells(_read_raw_tests(spark, data_dir), limit)


MISLABELLED_CLEAN_WELLS_SQL = f"""
FROM well_pollution WHERE {_MISLABELLED_CLEAN_CONDITION} AND starts_with(lower(description), 'clean')
"""


def suspect_pollution_records(
    spark: SparkSession, data_dir: str, limit: float = SAFE_POLLUTION_THRESHOLD
) -> DataFrame:
    """List raw tests to review before correction: 'Clean'-prefixed or mislabelled as clean."""
    return wells.suspect_pollution_records(_read_raw_tests(spark, data_dir), limit)


SUSPECT_POLLUTION_RECORDS_SQL = f"""
FROM well_pollution WHERE description ILIKE 'clean_%' OR {_MISLABELLED_CLEAN_CONDITION}
"""


def clean_prefixed_or_safe_wells(
    spark: SparkSession, data_dir: str, limit: float = SAFE_POLLUTION_THRESHOLD
) -> DataFrame:
    """List corrected tests that are clean with a safe reading or still have a 'Clean' prefix."""
    corrected_df = wells.correct_tests(_read_raw_tests(spark, data_dir), limit)
    return wells.clean_prefixed_or_safe_wells(corrected_df, limit)


CLEAN_PREFIXED_OR_SAFE_WELLS_SQL = f"""{WELL_POLLUTION_CLEANUP_SQL}
WHERE description ILIKE 'clean_%' OR (lower(results) = 'clean' AND biological < 0.01)
"""


def parasite_or_mislabelled_wells(
    spark: SparkSession, data_dir: str, limit: float = SAFE_POLLUTION_THRESHOLD
) -> DataFrame:
    """List corrected tests with parasites or unspecified pathogens, and any still mislabelled."""
    corrected_df = wells.correct_tests(_read_raw_tests(spark, data_dir), limit)
    return wells.parasite_or_mislabelled_wells(corrected_df, limit=limit)


PARASITE_OR_MISLABELLED_WELLS_SQL = f"""{WELL_POLLUTION_CLEANUP_SQL}
WHERE lower(description) IN ('parasite: cryptosporidium', 'biologically contaminated')
   OR {_MISLABELLED_CLEAN_CONDITION}
"""


def well_result_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of corrected tests for each result."""
    return wells.well_result_share(
        wells.correct_tests(_read_raw_tests(spark, data_dir))
    )


WELL_RESULT_SHARE_SQL = f"""
WITH {CORRECTED_TESTS_CTE}
SELECT results, count(*) AS n_wells,
       round(100 * count(*) / (SELECT count(*) FROM corrected))::BIGINT AS pct_wells
FROM corrected GROUP BY results
"""


def untested_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List wells with no valid test result, so that they can be sampled."""
    inputs = Inputs(spark, data_dir)
    return wells.untested_wells(inputs.water_source, inputs.well_pollution)


UNTESTED_WELLS_SQL = """
SELECT DISTINCT source_id, number_of_people_served,
       if(source_id IN (SELECT source_id FROM well_pollution), 'no_usable_result', 'no_test')
           AS reason
FROM water_source
ANTI JOIN (
    FROM well_pollution
    WHERE lower(results) IN ('clean', 'contaminated: chemical', 'contaminated: biological')
) USING (source_id)
WHERE lower(type_of_water_source) = 'well'
"""


def conflicting_well_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List wells with conflicting results, so they can be retested before a filter is bought."""
    inputs = Inputs(spark, data_dir)
    return wells.conflicting_well_tests(inputs.water_source, inputs.well_pollution)


CONFLICTING_WELL_TESTS_SQL = f"""
WITH {CORRECTED_TESTS_CTE},
scale (label, severity) AS (
    VALUES ('Clean', 1), ('Contaminated: Chemical', 2), ('Contaminated: Biological', 3)
)
SELECT source_id, number_of_people_served, arg_min(label, severity) AS best_result,
       arg_max(label, severity) AS worst_result
FROM water_source JOIN corrected USING (source_id) JOIN scale ON lower(results) = lower(label)
WHERE lower(type_of_water_source) = 'well'
GROUP BY ALL HAVING count(DISTINCT label) > 1
"""
