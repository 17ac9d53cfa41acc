"""Jobs that train machine learning models on the survey data."""

from pyspark.sql import DataFrame, SparkSession

from standpipe.models import bias, predictions, segments, themes
from standpipe.models.predictions import CUTOFF_DATE
from standpipe.sources.inputs import Inputs
from standpipe.sources.outputs import Outputs


def surveyor_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each surveyor's scoring bias without using audit data."""
    inputs = Inputs(spark, data_dir)
    return bias.surveyor_bias_fit(inputs.visits, inputs.water_quality)


def source_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster all water sources by usage and contamination to find those with similar needs.

    Writes each segment's size and feature means to the `segment_profile` table.
    """
    inputs = Inputs(spark, data_dir, check_every_file=True)
    segmented = segments.source_segments(
        inputs.water_source, inputs.visits, inputs.well_pollution, k, seed
    )
    Outputs(spark, output_dir).table("segment_profile").replace(
        segments.segment_profile(segmented)
    )
    return segmented


def queue_time_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF_DATE
) -> DataFrame:
    """Forecast queue times at shared taps from `cutoff` onward, for tanker planning."""
    inputs = Inputs(spark, data_dir)
    return predictions.queue_time_forecast(inputs.visits, inputs.water_source, cutoff)


def untested_well_risk(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF_DATE
) -> DataFrame:
    """Predict each well's probability of contamination, to prioritize testing."""
    return predictions.untested_well_risk(
        *Inputs(spark, data_dir).site_tables(), cutoff
    )


def audit_mismatch_risk(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF_DATE
) -> DataFrame:
    """Predict the probability that each first-visit score is wrong, to target the next audit."""
    inputs = Inputs(spark, data_dir)
    return predictions.audit_mismatch_risk(
        inputs.auditor_report,
        inputs.visits,
        inputs.water_quality,
        inputs.water_source,
        cutoff,
    )


def statement_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring topics from resident statements, with their distribution by province."""
    inputs = Inputs(spark, data_dir)
    return themes.statement_themes(inputs.auditor_report, inputs.locations)
