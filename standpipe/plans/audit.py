"""Jobs that compare surveyor scores with the independent audit."""

from pyspark.sql import DataFrame, SparkSession

from standpipe.operators import audit, spellings
from standpipe.operators.audit import BRIBE_KEYWORD, FALSE_DISCOVERY_RATE
from standpipe.operators.spellings import IGNORE_CASE_AND_ACCENTS
from standpipe.sources.catalog import publish_view
from standpipe.sources.inputs import Inputs
from standpipe.sources.outputs import Outputs
from standpipe.sources.scratch import materialize

_MISTAKES_CTE = """
audited AS (
    SELECT visits.*, type_of_water_source AS auditor_source, statements,
           true_water_source_score AS auditor_score, subjective_quality_score AS surveyor_score
    FROM visits JOIN water_quality USING (record_id) JOIN auditor_report USING (location_id)
),
disputed AS (FROM audited WHERE visit_count = 1 AND auditor_score <> surveyor_score),
mistakes AS (FROM disputed JOIN employee USING (assigned_employee_id)),
tally AS (
    SELECT employee_name, count(employee_name) AS number_of_mistakes,
           avg(count(employee_name)) OVER () AS avg_mistakes,
           count(*) FILTER (statements ILIKE '%cash%') AS n_cash_statements
    FROM mistakes GROUP BY employee_name
),
suspects AS (FROM tally WHERE number_of_mistakes > avg_mistakes)"""


def _tally(inputs: Inputs) -> DataFrame:
    return audit.count_mistakes(audit.get_distinct_mistakes(*inputs.audit_tables()))


def _materialize_mistake_counts(
    inputs: Inputs, collation: str | None = None
) -> DataFrame:
    # The counts are read twice (mean, then rows), so materialize them to run the joins only once.
    return materialize(audit.mistakes_per_employee(_tally(inputs), collation))


def _get_suspects_and_evidence(
    inputs: Inputs, keyword: str
) -> tuple[DataFrame, DataFrame]:
    """Return the suspects and related statements from a single scan of the visits and scores."""
    mistakes = materialize(audit.get_distinct_mistakes(*inputs.audit_tables(), keyword))
    suspects = audit.build_suspect_report(materialize(audit.count_mistakes(mistakes)))
    keyword_records = audit.get_keyword_records(
        inputs.auditor_report, mistakes, keyword
    )
    return suspects, audit.suspect_statements(keyword_records, suspects, keyword)


def audit_investigation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keyword: str = BRIBE_KEYWORD,
) -> DataFrame:
    """Flag surveyors with an above-average mistake count and collect the supporting evidence.

    Publishes all mistakes as the `incorrect_records` view. Resident statements that mention
    `keyword` at the suspects' locations are written to the `suspect_statements` table.
    """
    inputs = Inputs(spark, data_dir, check_every_file=True)
    publish_view(audit.incorrect_records(*inputs.audit_tables()), "incorrect_records")
    suspects, evidence = _get_suspects_and_evidence(inputs, keyword)
    Outputs(spark, output_dir).table("suspect_statements").replace(evidence)
    return suspects


AUDIT_INVESTIGATION_SQL = f"WITH {_MISTAKES_CTE} FROM suspects"


def incorrect_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish first visits whose score differs from the audit as the `incorrect_records` view."""
    mistakes = audit.incorrect_records(*Inputs(spark, data_dir).audit_tables())
    return publish_view(mistakes, "incorrect_records")


INCORRECT_RECORDS_SQL = f"""
WITH {_MISTAKES_CTE}
SELECT location_id, record_id, employee_name, auditor_score, surveyor_score, statements
FROM mistakes
"""


def audit_score_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the auditor and surveyor scores for every visit to an audited location."""
    return audit.audit_score_comparison(*Inputs(spark, data_dir).audit_tables())


AUDIT_SCORE_COMPARISON_SQL = f"""
WITH {_MISTAKES_CTE}
SELECT location_id, record_id, employee_name, auditor_score, surveyor_score AS employee_score
FROM audited JOIN employee USING (assigned_employee_id)
"""


def audit_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the audited and surveyed source types for first visits with mismatched scores."""
    inputs = Inputs(spark, data_dir)
    return audit.audit_source_comparison(
        inputs.auditor_report, inputs.visits, inputs.water_quality, inputs.water_source
    )


AUDIT_SOURCE_COMPARISON_SQL = f"""
WITH {_MISTAKES_CTE}
SELECT location_id, auditor_source, type_of_water_source AS survey_source, record_id,
       auditor_score, surveyor_score
FROM disputed JOIN water_source USING (source_id)
"""


def mistakes_per_employee(
    spark: SparkSession, data_dir: str, collation: str | None = None
) -> DataFrame:
    """Count first visits whose score differs from the audit, grouped by employee name."""
    return audit.mistakes_per_employee(_tally(Inputs(spark, data_dir)), collation)


MISTAKES_PER_EMPLOYEE_SQL = (
    f"WITH {_MISTAKES_CTE} SELECT employee_name, number_of_mistakes FROM tally"
)


def avg_mistakes(
    spark: SparkSession, data_dir: str, collation: str | None = None
) -> DataFrame:
    """Return the suspect threshold: the mean mistake count among employees with any mistakes."""
    return audit.avg_mistakes(mistakes_per_employee(spark, data_dir, collation))


AVG_MISTAKES_SQL = (
    f"WITH {_MISTAKES_CTE} SELECT max(avg_mistakes) AS avg_mistakes FROM tally"
)


def suspect_list(
    spark: SparkSession,
    data_dir: str,
    collation: str | None = None,
    false_discovery_rate: float | None = None,
) -> DataFrame:
    """Return the employee names with an above-average mistake count.

    If `false_discovery_rate` is set, return the employees that `surveyor_error_significance`
    flags at that rate instead. Their counts exclude unflagged employees with the same name.
    """
    inputs = Inputs(spark, data_dir)
    if false_discovery_rate is None:
        return audit.suspect_list(_materialize_mistake_counts(inputs, collation))
    *score_tables, employees = inputs.audit_tables()
    significance = audit.surveyor_error_significance(
        *score_tables, employees, false_discovery_rate
    )
    mistakes = audit.get_distinct_mistakes(
        *score_tables, significance.filter("flagged")
    )
    return audit.mistakes_per_employee(audit.count_mistakes(mistakes), collation)


SUSPECT_LIST_SQL = (
    f"WITH {_MISTAKES_CTE} SELECT employee_name, number_of_mistakes FROM suspects"
)


def surveyor_error_significance(
    spark: SparkSession,
    data_dir: str,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Flag surveyors whose audit mismatch rate is significantly higher than the overall rate.

    Runs a one-sided binomial test per surveyor. The expected proportion of false positives
    among those flagged is at most `false_discovery_rate`.
    """
    tables = Inputs(spark, data_dir).audit_tables()
    return audit.surveyor_error_significance(*tables, false_discovery_rate)


SURVEYOR_ERROR_SIGNIFICANCE_SQL = f"""
WITH {_MISTAKES_CTE},
records AS (
    SELECT assigned_employee_id, employee_name, count(DISTINCT record_id) AS n_trials,
           count(DISTINCT record_id) FILTER (auditor_score <> surveyor_score) AS n_mismatched,
           sum(n_mismatched) OVER () / sum(n_trials) OVER () AS base_rate
    FROM audited JOIN employee USING (assigned_employee_id)
    WHERE visit_count = 1 AND auditor_score IS NOT NULL AND surveyor_score IS NOT NULL
    GROUP BY assigned_employee_id, employee_name
),
tests AS (
    SELECT *, CASE WHEN n_mismatched = 0 OR base_rate = 1 THEN 1 ELSE list_sum([
        exp(lgamma(n_trials + 1) - lgamma(k + 1) - lgamma(n_trials - k + 1)
            + k * ln(base_rate) + (n_trials - k) * ln(1 - base_rate))
        FOR k IN range(n_mismatched, n_trials + 1)
    ]) END AS p_value
    FROM records
),
bounds AS (SELECT *, p_value / cume_dist() OVER (ORDER BY p_value) AS bound FROM tests)
SELECT * EXCLUDE (bound), min(bound) OVER (ORDER BY p_value DESC) AS q_value,
       q_value <= 0.05 AS flagged
FROM bounds
"""


def merged_spelling_report(
    spark: SparkSession, data_dir: str, collation: str = IGNORE_CASE_AND_ACCENTS
) -> DataFrame:
    """Count employees, locations and mistakes, ignoring case and accents when grouping names."""
    inputs = Inputs(spark, data_dir)
    mistakes = audit.mistakes_per_employee(_tally(inputs))
    return spellings.merged_spelling_report(
        inputs.employee, inputs.locations, mistakes, collation
    )


# The DuckDB query strips accents instead of using a collation. The results match except for
# letters such as o with stroke (U+00F8) or sharp s (U+00DF).
MERGED_SPELLING_REPORT_SQL = f"""
WITH {_MISTAKES_CTE},
named(report, province_name, town_name, employee_name) AS (
    SELECT 'employees_per_town', NULL, town_name, NULL FROM employee
    UNION ALL SELECT 'locations_per_town', NULL, town_name, NULL FROM locations
    UNION ALL SELECT 'locations_per_province', province_name, NULL, NULL FROM locations
    UNION ALL SELECT 'locations_per_province_town', province_name, town_name, NULL FROM locations
    UNION ALL SELECT 'mistakes_per_employee', NULL, NULL, employee_name FROM mistakes
)
SELECT * EXCLUDE (n),
       if(report = 'mistakes_per_employee' AND employee_name IS NULL, 0, sum(n) OVER alike)::BIGINT
           AS n_rows,
       count(*) OVER alike AS n_spellings
FROM (SELECT *, count(*) AS n FROM named GROUP BY ALL)
WINDOW alike AS (
    PARTITION BY report, strip_accents(lower(province_name)), strip_accents(lower(town_name)),
                 strip_accents(lower(employee_name))
)
QUALIFY row_number() OVER (alike ORDER BY n DESC, province_name, town_name, employee_name) = 1
"""


def suspect_statements(
    spark: SparkSession, data_dir: str, keyword: str = BRIBE_KEYWORD
) -> DataFrame:
    """Return statements that mention `keyword` at locations a suspect scored incorrectly."""
    _, evidence = _get_suspects_and_evidence(Inputs(spark, data_dir), keyword)
    return evidence


SUSPECT_STATEMENTS_SQL = f"""
WITH {_MISTAKES_CTE}
SELECT employee_name, location_id, statements
FROM mistakes SEMI JOIN suspects USING (employee_name) WHERE statements ILIKE '%cash%'
"""


def water_quality_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace surveyor scores with audited scores and null out the suspects' unverified scores.

    Writes the result to the `restated_water_quality` table.
    """
    inputs = Inputs(spark, data_dir, check_every_file=True)
    suspects = audit.suspect_list(_materialize_mistake_counts(inputs))
    restated_scores = audit.restate_scores(*inputs.audit_tables(), suspects)
    return (
        Outputs(spark, output_dir)
        .table("restated_water_quality")
        .replace(restated_scores)
    )


WATER_QUALITY_RESTATEMENT_SQL = f"""
WITH {_MISTAKES_CTE},
agreed AS (
    SELECT location_id, min(true_water_source_score) AS audited_score, 1 AS visit_count
    FROM auditor_report GROUP BY location_id HAVING count(DISTINCT true_water_source_score) = 1
),
judged AS (
    SELECT *, CASE
        WHEN audited_score IS NOT NULL
            THEN if(audited_score = surveyor_score, 'confirmed', 'corrected')
        WHEN employee_name IN (SELECT employee_name FROM suspects) THEN 'withheld'
        ELSE 'kept'
    END AS basis
    FROM (SELECT DISTINCT record_id, subjective_quality_score AS surveyor_score FROM water_quality)
    LEFT JOIN (SELECT DISTINCT * FROM visits) USING (record_id)
    LEFT JOIN agreed USING (location_id, visit_count)
    LEFT JOIN employee USING (assigned_employee_id)
)
SELECT record_id, surveyor_score,
       if(basis = 'kept', surveyor_score, audited_score) AS restated_score, basis
FROM judged
"""


def cash_statement_check(
    spark: SparkSession, data_dir: str, keyword: str = BRIBE_KEYWORD
) -> DataFrame:
    """Check for non-suspect employees whose locations have statements mentioning `keyword`."""
    inputs = Inputs(spark, data_dir)
    return audit.cash_statement_check(
        inputs.auditor_report,
        inputs.visits,
        inputs.employee,
        _materialize_mistake_counts(inputs),
        keyword,
    )


CASH_STATEMENT_CHECK_SQL = f"""
WITH {_MISTAKES_CTE}
SELECT employee_name, coalesce(max(number_of_mistakes), 0) AS number_of_mistakes,
       count(DISTINCT record_id) AS n_cash_visits
FROM visits
JOIN auditor_report USING (location_id)
JOIN employee USING (assigned_employee_id)
LEFT JOIN tally USING (employee_name)
WHERE visit_count = 1 AND statements ILIKE '%cash%' AND employee_name IS NOT NULL
  AND employee_name NOT IN (SELECT employee_name FROM suspects)
GROUP BY employee_name
"""


def suspect_recheck_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suspects' first visits to unaudited locations, so they can be resurveyed."""
    inputs = Inputs(spark, data_dir)
    suspects = audit.suspect_list(_materialize_mistake_counts(inputs))
    return audit.suspect_recheck_list(*inputs.audit_tables(), suspects)


SUSPECT_RECHECK_LIST_SQL = f"""
WITH {_MISTAKES_CTE}
SELECT DISTINCT record_id, location_id, source_id, employee_name,
       subjective_quality_score AS surveyor_score
FROM visits
JOIN employee USING (assigned_employee_id)
SEMI JOIN suspects USING (employee_name)
ANTI JOIN auditor_report USING (location_id)
LEFT JOIN water_quality USING (record_id)
WHERE visits.visit_count = 1 AND location_id IS NOT NULL
"""


def surveyor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each surveyor's mismatch rate and mean signed error.

    Using rates per employee ID avoids penalizing high workloads or shared names.
    """
    return audit.surveyor_scorecard(*Inputs(spark, data_dir).audit_tables())


SURVEYOR_SCORECARD_SQL = f"""
WITH {_MISTAKES_CTE},
comparisons AS (
    SELECT DISTINCT assigned_employee_id, record_id, surveyor_score::BIGINT - auditor_score AS gap
    FROM audited WHERE visit_count = 1
),
workload AS (
    SELECT assigned_employee_id, count(DISTINCT record_id) AS n_visits FROM visits GROUP BY ALL
)
SELECT assigned_employee_id, employee_name, n_visits, count(gap) AS n_compared,
       count(*) FILTER (gap <> 0) AS n_mismatched, count(*) FILTER (gap > 0) AS n_inflated,
       n_mismatched / nullif(n_compared, 0) AS mismatch_rate, avg(gap) AS mean_gap
FROM employee
JOIN workload USING (assigned_employee_id)
LEFT JOIN comparisons USING (assigned_employee_id)
GROUP BY 1, 2, 3
"""


def audit_sample(
    spark: SparkSession, data_dir: str, share: float = 0.05, seed: int = 0
) -> DataFrame:
    """Sample unaudited locations for the next audit, stratified by province and location type."""
    inputs = Inputs(spark, data_dir)
    return audit.audit_sample(inputs.locations, inputs.auditor_report, share, seed)
