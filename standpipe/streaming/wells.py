"""Streaming job that corrects laboratory test results for wells."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from standpipe.functions.water import SAFE_POLLUTION_THRESHOLD
from standpipe.operators.wells import correct_tests, flag_corrections
from standpipe.plans.common_sql import CORRECTED_TESTS_CTE
from standpipe.sources.inputs import Inputs
from standpipe.sources.outputs import TableLayout, Outputs
from standpipe.streaming.batches import run_stream
from standpipe.streaming.sinks import append_batch


def stream_well_test_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    limit: float = SAFE_POLLUTION_THRESHOLD,
) -> DataFrame:
    """Correct incoming test results so that no unsafe well is written to `well_tests` as clean."""
    inputs = Inputs(spark, data_dir, check_every_file=True)
    table = Outputs(spark, output_dir).table("well_tests")
    tests_stream = inputs.stream("well_pollution", table)
    corrected_tests = correct_tests(flag_corrections(tests_stream, limit), limit)
    table.create(TableLayout(corrected_tests.schema))
    return run_stream(
        inputs, corrected_tests, table, partial(append_batch, table), every
    )


STREAM_WELL_TEST_CORRECTIONS_SQL = f"""
WITH {CORRECTED_TESTS_CTE}
SELECT corrected.*,
       corrected.description IS DISTINCT FROM raw.description AS description_fixed,
       corrected.results IS DISTINCT FROM raw.results AS results_fixed
FROM corrected POSITIONAL JOIN well_pollution AS raw
"""
