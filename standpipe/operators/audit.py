"""Compare surveyors' scores with the independent audit to find mistakes, suspects and evidence.

A mistake is a first visit by a known employee whose score differs from an audit of its location.
Duplicate rows and repeat audits each count separately. Row-level outputs contain every such
combination; aggregates multiply the duplicate counts instead, to avoid join fan-out.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from standpipe.functions.text import mentions
from standpipe.functions.water import is_first_visit
from standpipe.operators.bloom import bloom_prefilter
from standpipe.operators.shaping import count_by, union_by_name
from standpipe.operators.significance import run_binomial_tests
from standpipe.operators.skew import (
    null_safe_join,
    deduplicate_by_key,
    repeated,
    skew_join,
    skew_semi_join,
    skew_anti_join,
)
from standpipe.operators.spellings import apply_collation
from standpipe.operators.windows import SortedSlices
from standpipe.sources.scratch import materialize

# Keyword in residents' statements that suggests a bribe.
BRIBE_KEYWORD = "cash"
# Acceptable expected share of false positives among flagged surveyors.
FALSE_DISCOVERY_RATE = 0.05

_AUDIT_KEY_COLUMNS = ("location_id", "auditor_score")
_STRATUM_COLUMNS = ("province_name", "location_type")
# Right-shifting a 64-bit hash by this many bits yields 256 buckets.
_BUCKET_SHIFT_BITS = 56


def _names(employees: DataFrame) -> DataFrame:
    return employees.select("assigned_employee_id", "employee_name")


def _select_surveyor_scores(scores: DataFrame) -> DataFrame:
    return scores.select(
        "record_id", col("subjective_quality_score").alias("surveyor_score")
    )


def _is_score_mismatch() -> Column:
    return col("auditor_score") != col("surveyor_score")


def _prefilter_by_audit(
    audit: DataFrame, visits: DataFrame, scores: DataFrame, eager: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Drop most unaudited visits and scores with Bloom filters, before any shuffle."""
    filtered_visits = bloom_prefilter(visits, audit, "location_id")
    if eager and filtered_visits is not visits:
        filtered_visits = materialize(filtered_visits)
    return filtered_visits, bloom_prefilter(scores, filtered_visits, "record_id")


def _join_audited_visits(
    audit: DataFrame, visits: DataFrame, scores: DataFrame, eager: bool = False
) -> DataFrame:
    """Join each audit to every visit to its location and to that visit's scores."""
    visits = visits.select(
        "record_id", "location_id", "source_id", "assigned_employee_id"
    )
    visits, scores = _prefilter_by_audit(audit, visits, scores, eager)
    findings = audit.select(
        "location_id",
        col("type_of_water_source").alias("auditor_source"),
        col("true_water_source_score").alias("auditor_score"),
        "statements",
    )
    return visits.join(findings, "location_id").join(
        _select_surveyor_scores(scores), "record_id"
    )


def audit_score_comparison(
    audit: DataFrame, visits: DataFrame, scores: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return both scores for every visit to an audited location, whether or not they match."""
    return (
        _join_audited_visits(audit, visits, scores)
        .join(_names(employees), "assigned_employee_id")
        .select(
            "location_id",
            "record_id",
            "employee_name",
            "auditor_score",
            col("surveyor_score").alias("employee_score"),
        )
    )


def audit_source_comparison(
    audit: DataFrame, visits: DataFrame, scores: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return first visits with mismatched scores, with the audited and surveyed source types."""
    source_types = sources.select(
        "source_id", col("type_of_water_source").alias("survey_source")
    )
    return (
        _join_audited_visits(audit, visits.filter(is_first_visit()), scores)
        .filter(_is_score_mismatch())
        .join(source_types, "source_id")
        .select(
            "location_id",
            "auditor_source",
            "survey_source",
            "record_id",
            "auditor_score",
            "surveyor_score",
        )
    )


def incorrect_records(
    audit: DataFrame,
    visits: DataFrame,
    scores: DataFrame,
    employees: DataFrame,
    eager: bool = False,
) -> DataFrame:
    """Return one row per mistake, with the surveyor's name and the residents' statements.

    With `eager`, the prefiltered visits are materialized immediately. The full visits table is then
    scanned once instead of twice, and the Bloom filter on scores is sized for the remaining visits.
    """
    return (
        _join_audited_visits(audit, visits.filter(is_first_visit()), scores, eager)
        .filter(_is_score_mismatch())
        .join(_names(employees), "assigned_employee_id")
        .select(
            "location_id",
            "record_id",
            "employee_name",
            "auditor_score",
            "surveyor_score",
            "statements",
        )
    )


def _build_score_comparisons(
    audit: DataFrame, visits: DataFrame, scores: DataFrame, keyword: str = BRIBE_KEYWORD
) -> DataFrame:
    """Return one row per distinct scored first visit and auditor score for its location.

    Each row represents `copies` pairs of raw visit and score rows. Each pair matches `audits` audit
    rows, of which `accusing_audits` have statements that mention the keyword.
    """
    findings = (
        audit.filter(col("true_water_source_score").isNotNull())
        .groupBy("location_id", col("true_water_source_score").alias("auditor_score"))
        .agg(
            count("*").alias("audits"),
            count_if(mentions("statements", keyword)).alias("accusing_audits"),
        )
    )
    visits, scores = _prefilter_by_audit(audit, visits.filter(is_first_visit()), scores)
    first_visits = visits.select("record_id", "location_id", "assigned_employee_id")
    audited_visits = skew_join(first_visits, findings, "location_id")
    record_scores = (
        _select_surveyor_scores(scores)
        .filter(col("surveyor_score").isNotNull())
        .groupBy("record_id")
        .agg(
            F.max("surveyor_score").alias("surveyor_score"),
            count("*").alias("score_copies"),
        )
    )
    return (
        count_by(audited_visits, "visit_copies", *audited_visits.columns)
        .join(record_scores, "record_id")
        .withColumn("copies", col("visit_copies") * col("score_copies"))
    )


def get_distinct_mistakes(
    audit: DataFrame,
    visits: DataFrame,
    scores: DataFrame,
    employees: DataFrame,
    keyword: str = BRIBE_KEYWORD,
) -> DataFrame:
    """Return mistakes deduplicated by visit and auditor score, with their duplicate counts."""
    return (
        _build_score_comparisons(audit, visits, scores, keyword)
        .filter(_is_score_mismatch())
        .join(_names(employees), "assigned_employee_id")
        .select(
            "employee_name", *_AUDIT_KEY_COLUMNS, "copies", "audits", "accusing_audits"
        )
    )


def count_mistakes(mistakes: DataFrame) -> DataFrame:
    """Count total mistakes and those mentioning the keyword, per name in `get_distinct_mistakes`.

    Employees with the same name are merged. Null names form one group with a mistake count of 0.
    """
    copies = col("copies")
    mistake_count = when(isnotnull("employee_name"), copies * col("audits")).otherwise(
        0
    )
    return mistakes.groupBy("employee_name").agg(
        F.sum(mistake_count).alias("number_of_mistakes"),
        F.sum(copies * col("accusing_audits")).alias("n_cash_statements"),
    )


def count_mistakes_from_records(
    records: DataFrame, keyword: str = BRIBE_KEYWORD
) -> DataFrame:
    """Compute the same result as `count_mistakes` from already materialized `incorrect_records`."""
    return records.groupBy("employee_name").agg(
        count("employee_name").alias("number_of_mistakes"),
        count_if(mentions("statements", keyword)).alias("n_cash_statements"),
    )


def mistakes_per_employee(
    mistake_counts: DataFrame, collation: str | None = None
) -> DataFrame:
    """Select names and counts from `count_mistakes`, merging names under `collation` if given."""
    counts = mistake_counts.select("employee_name", "number_of_mistakes")
    return apply_collation(counts, "number_of_mistakes", collation)


def avg_mistakes(mistake_counts: DataFrame) -> DataFrame:
    """Return a single row with the mean mistake count across names that have mistakes."""
    return mistake_counts.agg(avg("number_of_mistakes").alias("avg_mistakes"))


def build_suspect_report(mistake_counts: DataFrame) -> DataFrame:
    """Return the `count_mistakes` rows that are above the mean, with the mean as a column."""
    return mistake_counts.select(
        "employee_name",
        "number_of_mistakes",
        avg_mistakes(mistake_counts).scalar().alias("avg_mistakes"),
        "n_cash_statements",
    ).filter(col("number_of_mistakes") > col("avg_mistakes"))


def suspect_list(mistake_counts: DataFrame) -> DataFrame:
    """Return names and mistake counts that are above the mean. Does not require statements."""
    above_mean = col("number_of_mistakes") > avg_mistakes(mistake_counts).scalar()
    return mistakes_per_employee(mistake_counts).filter(above_mean)


def surveyor_error_significance(
    audit: DataFrame,
    visits: DataFrame,
    scores: DataFrame,
    employees: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Apply `run_binomial_tests` to each employee's mismatches and add a `flagged` column.

    A trial is a distinct scored first visit to a location with an auditor score. It is a mismatch
    if any audit of that location differs. Employees with the same name are tested separately, and
    a high visit count alone does not get an employee flagged.
    """
    trial_counts = (
        _build_score_comparisons(audit, visits, scores)
        .groupBy("record_id", "assigned_employee_id")
        .agg(bool_or(_is_score_mismatch()).alias("is_mismatch"))
        .groupBy("assigned_employee_id")
        .agg(
            count("*").alias("n_trials"), count_if("is_mismatch").alias("n_mismatched")
        )
    )
    employee_trials = _names(employees).join(trial_counts, "assigned_employee_id")
    test_results = run_binomial_tests(employee_trials, "n_trials", "n_mismatched")
    return test_results.withColumn("flagged", col("q_value") <= false_discovery_rate)


def get_keyword_records(
    audit: DataFrame, mistakes: DataFrame, keyword: str = BRIBE_KEYWORD
) -> DataFrame:
    """Expand `get_distinct_mistakes` into the `incorrect_records` that mention the keyword."""
    statements = audit.filter(mentions("statements", keyword)).select(
        "location_id",
        col("true_water_source_score").alias("auditor_score"),
        "statements",
    )
    keyword_mistakes = mistakes.filter(col("accusing_audits") > 0).drop(
        "audits", "accusing_audits"
    )
    return repeated(keyword_mistakes, "copies").join(
        statements, list(_AUDIT_KEY_COLUMNS)
    )


def suspect_statements(
    records: DataFrame, suspects: DataFrame, keyword: str = BRIBE_KEYWORD
) -> DataFrame:
    """Return the statements in the suspects' `incorrect_records` that mention the keyword."""
    keyword_statements = records.filter(mentions("statements", keyword)).select(
        "employee_name", "location_id", "statements"
    )
    return skew_semi_join(keyword_statements, suspects, "employee_name")


def restate_scores(
    audit: DataFrame,
    visits: DataFrame,
    scores: DataFrame,
    employees: DataFrame,
    suspects: DataFrame,
) -> DataFrame:
    """Return one row per scored record, with its `restated_score` and the `basis` for it.

    A first visit to a location whose audits agree takes the auditor's score, with basis `confirmed`
    if it matches the surveyor's and `corrected` if not. Any other score is `withheld` if the
    surveyor's name is in `suspects`, and `kept` otherwise.
    """
    auditor_score = col("auditor_score")
    surveyor_score = col("surveyor_score")
    min_score = F.min("true_water_source_score")
    max_score = F.max("true_water_source_score")
    consensus_scores = (
        audit.groupBy("location_id")
        .agg(when(min_score == max_score, min_score).alias("auditor_score"))
        .filter(auditor_score.isNotNull())
    )
    suspect_employees = skew_semi_join(_names(employees), suspects, "employee_name")
    # Select the visits for each rule separately, then merge them with the scores by record_id. An
    # outer join on location or surveyor would shuffle all null-key records to a single task.
    first_visits = visits.filter(is_first_visit()).select("record_id", "location_id")
    audited_visits = skew_join(first_visits, consensus_scores, "location_id")
    suspect_visits = skew_semi_join(visits, suspect_employees, "assigned_employee_id")
    merged = (
        union_by_name(
            _select_surveyor_scores(scores).withColumn("is_scored", lit(True)),
            audited_visits.select("record_id", auditor_score),
            suspect_visits.select("record_id", lit(True).alias("is_suspect")),
        )
        .groupBy("record_id")
        .agg(
            F.max(surveyor_score).alias("surveyor_score"),
            F.max(auditor_score).alias("auditor_score"),
            bool_or("is_scored").alias("is_scored"),
            bool_or("is_suspect").isNotNull().alias("is_suspect"),
        )
        .filter("is_scored")
    )
    basis = (
        when(auditor_score == surveyor_score, "confirmed")
        .when(auditor_score.isNotNull(), "corrected")
        .when(col("is_suspect"), "withheld")
        .otherwise("kept")
    )
    restated = coalesce(auditor_score, when(~col("is_suspect"), surveyor_score))
    return merged.select(
        "record_id",
        surveyor_score,
        restated.alias("restated_score"),
        basis.alias("basis"),
    )


def cash_statement_check(
    audit: DataFrame,
    visits: DataFrame,
    employees: DataFrame,
    mistake_counts: DataFrame,
    keyword: str = BRIBE_KEYWORD,
) -> DataFrame:
    """Return non-suspect names with first visits to locations where residents used the keyword."""
    first_visits = visits.filter(is_first_visit()).select(
        "record_id", "location_id", "assigned_employee_id"
    )
    keyword_visit_counts = (
        skew_semi_join(
            first_visits, audit.filter(mentions("statements", keyword)), "location_id"
        )
        .groupBy("assigned_employee_id")
        .agg(count_distinct("record_id").alias("visits"))
        .join(
            _names(employees).filter(col("employee_name").isNotNull()),
            "assigned_employee_id",
        )
        .groupBy("employee_name")
        .agg(F.sum("visits").alias("n_cash_visits"))
    )
    return (
        keyword_visit_counts.join(
            suspect_list(mistake_counts), "employee_name", "left_anti"
        )
        .join(mistakes_per_employee(mistake_counts), "employee_name", "left")
        .select(
            "employee_name",
            zeroifnull("number_of_mistakes").alias("number_of_mistakes"),
            "n_cash_visits",
        )
    )


def suspect_recheck_list(
    audit: DataFrame,
    visits: DataFrame,
    scores: DataFrame,
    employees: DataFrame,
    suspects: DataFrame,
) -> DataFrame:
    """Return distinct first visits to unaudited locations by employees named in `suspects`."""
    suspect_employees = skew_semi_join(_names(employees), suspects, "employee_name")
    suspect_visits = (
        visits.filter(is_first_visit() & col("location_id").isNotNull())
        .select("record_id", "location_id", "source_id", "assigned_employee_id")
        .join(suspect_employees, "assigned_employee_id")
        .drop("assigned_employee_id")
    )
    unaudited = deduplicate_by_key(
        skew_anti_join(suspect_visits, audit, "location_id"), "record_id"
    )
    return unaudited.join(
        deduplicate_by_key(_select_surveyor_scores(scores), "record_id"),
        "record_id",
        "left",
    )


def surveyor_scorecard(
    audit: DataFrame, visits: DataFrame, scores: DataFrame, employees: DataFrame
) -> DataFrame:
    """Summarize how often and in which direction each employee with visits differs from the audit.

    Unlike `count_mistakes`, this keeps employees with the same name separate and counts duplicate
    rows once.
    """
    visit_counts = visits.groupBy("assigned_employee_id").agg(
        count_distinct("record_id").alias("n_visits")
    )
    score_diff = col("surveyor_score").cast("long") - col("auditor_score")
    mismatch_stats = (
        _build_score_comparisons(audit, visits, scores)
        .groupBy("assigned_employee_id")
        .agg(
            count("*").alias("n_compared"),
            count_if(score_diff != 0).alias("n_mismatched"),
            count_if(score_diff > 0).alias("n_inflated"),
            avg((score_diff != 0).cast("int")).alias("mismatch_rate"),
            avg(score_diff).alias("mean_gap"),
        )
    )
    return (
        _names(employees)
        .join(visit_counts, "assigned_employee_id")
        .join(mismatch_stats, "assigned_employee_id", "left")
        .fillna(0, ["n_compared", "n_mismatched", "n_inflated"])
    )


def audit_sample(
    locations: DataFrame, audit: DataFrame, share: float = 0.05, seed: int = 0
) -> DataFrame:
    """Draw a sample of unaudited locations, stratified by province and location type.

    Each stratum contributes `share` of its locations, rounded up. Locations are ordered by a seeded
    hash of their ids, so the sample depends on the seed but not on file order or partitioning.
    """
    candidates = skew_anti_join(
        locations.select(*_STRATUM_COLUMNS, "location_id"), audit, "location_id"
    )
    bucketed = candidates.withColumn(
        "lot", xxhash64(lit(seed), "location_id")
    ).withColumn("band", shiftright("lot", _BUCKET_SHIFT_BITS))
    # Only the hash buckets needed to fill the quota have to be sorted.
    pruned = null_safe_join(
        bucketed,
        materialize(_compute_stratum_quotas(bucketed, share)),
        _STRATUM_COLUMNS,
    ).filter(col("band") <= col("last_band"))
    return (
        SortedSlices(pruned, *_STRATUM_COLUMNS, "lot", "location_id")
        .numbered(_STRATUM_COLUMNS, "draw_no")
        .filter(col("draw_no") <= col("quota"))
        .select(*_STRATUM_COLUMNS, "draw_no", "location_id", "stratum_size")
    )


def _compute_stratum_quotas(bucketed: DataFrame, share: float) -> DataFrame:
    """Return each stratum's size, its quota and the last hash bucket needed to fill the quota."""
    stratum_window = Window.partitionBy(*_STRATUM_COLUMNS)
    size = F.sum("lots").over(stratum_window)
    # Use Decimal: in floating point, 7% of 100 is slightly more than 7 and would round up to 8.
    quota = ceil(size * lit(Decimal(str(share))))
    preceding_count = F.sum("lots").over(stratum_window.orderBy("band")) - col("lots")
    return (
        count_by(bucketed, "lots", *_STRATUM_COLUMNS, "band")
        .withColumns({"stratum_size": size, "quota": quota, "earlier": preceding_count})
        .filter(col("earlier") < col("quota"))
        .groupBy(*_STRATUM_COLUMNS, "stratum_size", "quota")
        .agg(F.max("band").alias("last_band"))
    )
