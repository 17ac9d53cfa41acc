"""Validate the trained models against exact solutions and holdout data."""

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import coalesce, col, expr, lit, when

from standpipe.models import bias, predictions, segments, themes
from standpipe.plans import models as jobs
from standpipe.plans.common_sql import ENRICHED_SOURCES_CTE
from standpipe.sources.inputs import Inputs
from standpipe.sources.outputs import Outputs
from tests.support import assert_rows, make_df, collect_rows, sql_rows, collect_column

HOLDOUT_CONDITION = "coalesce(time_of_record >= '2025-01-01', false)"
TAP_QUEUES_SQL = """
    SELECT DISTINCT record_id, source_id, time_in_queue
    FROM visits JOIN water_source USING (source_id)
    WHERE lower(type_of_water_source) = 'shared_tap' AND time_in_queue BETWEEN 1 AND 1440"""
EARLY = datetime(2024, 1, 1)
LATE = datetime(2025, 1, 1)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    """Return each dataset's path. The edge-case data is random, so only the sample has signal."""
    return request.getfixturevalue(request.param)


def compute_holdout_auc(rows):
    labelled_holdout = [row for row in rows if row[2] and row[1] is not None]
    labels = np.array([row[1] for row in labelled_holdout])
    risks = np.array([row[3] for row in labelled_holdout])
    return (np.sign(risks[labels, None] - risks[None, ~labels]).mean() + 1) / 2


def test_biases_match_exact_least_squares_solution(spark, data_dir):
    observations = sql_rows(
        data_dir,
        """SELECT DISTINCT record_id, source_id, assigned_employee_id, subjective_quality_score
           FROM visits JOIN water_quality USING (record_id)
           WHERE source_id IS NOT NULL AND assigned_employee_id IS NOT NULL
             AND subjective_quality_score BETWEEN 0 AND 10""",
    )
    scores_pdf = pd.DataFrame(
        observations, columns=["record", "source", "surveyor", "score"]
    )
    (source_idx, _), (surveyor_idx, surveyor_ids) = (
        scores_pdf.source.factorize(),
        scores_pdf.surveyor.factorize(),
    )
    centred = (scores_pdf.score - scores_pdf.score.mean()).to_numpy()
    exact_biases = np.zeros(len(surveyor_ids))
    for _ in range(1000):
        source_effects = np.bincount(
            source_idx, centred - exact_biases[surveyor_idx]
        ) / (np.bincount(source_idx) + 1)
        exact_biases = np.bincount(
            surveyor_idx, centred - source_effects[source_idx]
        ) / (np.bincount(surveyor_idx) + 1)

    fitted_rows = collect_rows(jobs.surveyor_bias_fit(spark, data_dir))
    surveyor_stats = scores_pdf.groupby("surveyor").score.agg(["size", "mean"])
    assert_rows(
        [row[:3] for row in fitted_rows], list(surveyor_stats.itertuples(name=None))
    )
    fitted_biases = {row[0]: row[3] for row in fitted_rows}
    assert [fitted_biases[n] for n in surveyor_ids] == pytest.approx(
        exact_biases, abs=0.015
    )


def test_biases_are_unchanged_without_surveyor_broadcast(spark, odd_dir, monkeypatch):
    expected = collect_rows(jobs.surveyor_bias_fit(spark, odd_dir))
    monkeypatch.setattr(bias, "are_few", lambda df: False)
    assert_rows(jobs.surveyor_bias_fit(spark, odd_dir), expected)


def test_bias_fit_raises_when_not_converged(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    with pytest.raises(RuntimeError, match="not within"):
        bias.surveyor_bias_fit(
            inputs.visits, inputs.water_quality, tolerance=1e-9, max_steps=1
        )


def test_segments_are_compact_and_converged(spark, data_dir, tmp_path):
    rows = collect_rows(jobs.source_segments(spark, data_dir, tmp_path))
    features_sql = """
        SELECT DISTINCT source_id, greatest(number_of_people_served, 0), greatest(wait, 0),
               greatest(reading, 0)
        FROM water_source
        LEFT JOIN (SELECT source_id, avg(time_in_queue) AS wait FROM (SELECT DISTINCT * FROM visits)
                   WHERE time_in_queue > 0 GROUP BY 1) USING (source_id)
        LEFT JOIN (SELECT source_id, max(biological) AS reading FROM well_pollution GROUP BY 1)
            USING (source_id)"""
    assert_rows([row[:4] for row in rows], sql_rows(data_dir, features_sql))

    features = np.array([row[1:4] for row in rows])
    segment_ids = np.array([row[4] for row in rows])
    scaled = (np.log1p(features) - np.log1p(features).mean(0)) / np.log1p(features).std(
        0
    )
    assert set(segment_ids) == set(range(5))
    centroids = np.array([scaled[segment_ids == n].mean(0) for n in range(5)])
    sq_distances = ((scaled[:, None] - centroids) ** 2).sum(2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), segment_ids]
    assert (assigned_sq_distances <= sq_distances.min(1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.45 * (scaled**2).sum()
    assert_rows(
        Outputs(spark, tmp_path).table("segment_profile").read(),
        [
            (n, (segment_ids == n).sum(), *features[segment_ids == n].mean(0))
            for n in range(5)
        ],
    )


@pytest.mark.parametrize("sizes", [[7], [0, 7, 9], [0, 5000, 5001, 5002, 5003]])
def test_few_distinct_points_get_one_segment_each(spark, sizes):
    rows = [(str(n), None, size) for n, size in enumerate(sizes * 3)]
    sources_df = make_df(spark, "water_source", *rows)
    segments_df = segments.source_segments(
        sources_df, make_df(spark, "visits"), make_df(spark, "well_pollution")
    )
    assignments = set(collect_rows(segments_df, "people", "segment"))
    assert sorted(segment for _, segment in assignments) == list(range(len(sizes)))


def test_max_reading_ignores_nan(spark):
    pollution_df = make_df(
        spark, "well_pollution", ("S", None, 50.0), ("S", None, float("nan"))
    )
    sources_df = make_df(spark, "water_source", ("S",))
    segments_df = segments.source_segments(
        sources_df, make_df(spark, "visits"), pollution_df
    )
    assert collect_rows(segments_df) == [("S", 0, 0.0, 50.0, 0)]


def test_forecast_beats_median_baseline(spark, data_dir, sample_dir):
    rows = collect_rows(jobs.queue_time_forecast(spark, data_dir))
    assert_rows(
        [row[:3] for row in rows],
        sql_rows(data_dir, f"{TAP_QUEUES_SQL} AND {HOLDOUT_CONDITION}"),
    )
    actual, predicted = np.array([row[2:] for row in rows], dtype=float).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    if data_dir == sample_dir:
        training_rows = sql_rows(
            data_dir, f"{TAP_QUEUES_SQL} AND time_of_record < '2025-01-01'"
        )
        median = np.median([row[2] for row in training_rows])
        assert abs(actual - predicted).mean() <= 0.5 * abs(actual - median).mean()


def test_forecast_has_no_target_leakage(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    holdout_override = when(
        expr(f"{HOLDOUT_CONDITION} AND time_in_queue BETWEEN 1 AND 1440"), 777
    )
    perturbed_visits_df = inputs.visits.withColumn(
        "time_in_queue", coalesce(holdout_override, "time_in_queue")
    )
    baseline_df, perturbed_df = (
        predictions.queue_time_forecast(visits_df, inputs.water_source).orderBy(
            "record_id"
        )
        for visits_df in (inputs.visits, perturbed_visits_df)
    )
    expected = pytest.approx(collect_column(baseline_df, "predicted_queue"))
    assert collect_column(perturbed_df, "predicted_queue") == expected


@pytest.mark.parametrize(
    ("history", "forecast"), [([], None), ([40, 40], pytest.approx(40))]
)
def test_forecast_for_unseen_tap_with_little_training_data(spark, history, forecast):
    training_rows = [
        (n, "L", "old", EARLY, 1, queue_time) for n, queue_time in enumerate(history)
    ]
    visits_df = make_df(spark, "visits", *training_rows, (9, "L", "new", LATE, 1, 5))
    sources_df = make_df(
        spark, "water_source", ("old", "shared_tap", 0), ("new", "shared_tap", None)
    )
    forecast_df = predictions.queue_time_forecast(visits_df, sources_df)
    assert collect_column(forecast_df, "predicted_queue") == [forecast]


def test_well_risk_labels_and_holdout_auc(spark, data_dir, sample_dir):
    rows = collect_rows(jobs.untested_well_risk(spark, data_dir))
    labels_sql = f"""
        WITH {ENRICHED_SOURCES_CTE}
        SELECT source_id, CASE WHEN any_biological OR any_chemical THEN true
                               WHEN any_clean THEN false END, {HOLDOUT_CONDITION}
        FROM placed WHERE kind = 'well'"""
    assert_rows([row[:3] for row in rows], sql_rows(data_dir, labels_sql))
    assert all(0 <= row[3] <= 1 for row in rows)
    assert data_dir != sample_dir or compute_holdout_auc(rows) >= 0.7


def test_mismatch_risk_labels_and_holdout_auc(spark, data_dir, sample_dir):
    rows = collect_rows(jobs.audit_mismatch_risk(spark, data_dir))
    labels_sql = f"""
        SELECT record_id, bool_or(true_water_source_score <> subjective_quality_score), {HOLDOUT_CONDITION}
        FROM visits JOIN water_quality USING (record_id) JOIN water_source USING (source_id)
        LEFT JOIN auditor_report USING (location_id)
        WHERE visits.visit_count = 1 AND subjective_quality_score IS NOT NULL GROUP BY ALL"""
    assert_rows([row[:3] for row in rows], sql_rows(data_dir, labels_sql))
    assert all(0 <= row[3] <= 1 for row in rows)
    assert data_dir != sample_dir or compute_holdout_auc(rows) >= 0.78


@pytest.mark.parametrize(("audited", "highest_risk"), [("late", 0.5), ("early", 0.4)])
def test_risk_with_no_training_labels_or_single_class(spark, audited, highest_risk):
    risks_df = predictions.audit_mismatch_risk(
        make_df(spark, "auditor_report", (audited, None, 5)),
        make_df(
            spark, "visits", (1, "early", "S", EARLY, 1), (2, "late", "S", LATE, 1)
        ),
        make_df(spark, "water_quality", (1, 5), (2, 5)),
        make_df(spark, "water_source", ("S",)),
    )
    first_risk, second_risk = collect_column(risks_df, "risk")
    assert first_risk == second_risk and highest_risk - 0.3 < first_risk <= highest_risk


def test_forecast_recovers_synthetic_effects(spark):
    """Each tap has a base queue time, which doubles on Saturdays and again in the morning."""
    rng = random.Random(2)
    visits = []
    for n in range(3000):
        tap, visit_time = rng.randrange(20), datetime(2024, 6, 1) + timedelta(
            hours=rng.randrange(6000)
        )
        queue_time = (
            (20 + 5 * tap)
            * (1 + (visit_time.weekday() == 5))
            * (1 + (visit_time.hour < 9))
        )
        visits.append(
            (
                n,
                None,
                str(tap),
                visit_time,
                1,
                rng.choice([queue_time] * 9 + [None, 0, 9999]),
            )
        )
    sources_df = make_df(
        spark, "water_source", *[(str(tap), "Shared_tap") for tap in range(20)] * 2
    )
    forecast_df = predictions.queue_time_forecast(
        make_df(spark, "visits", *visits * 2), sources_df
    )
    actual, predicted = np.array(
        collect_rows(forecast_df, "time_in_queue", "predicted_queue")
    ).T
    assert len(actual) > 200 and np.mean(abs(predicted / actual - 1)) < 0.08


def test_well_risk_learns_town_and_street_effects(spark):
    """Wells are contaminated throughout one town, and on one street in the other town."""
    rng = random.Random(4)
    wells = [
        (
            str(n),
            rng.choice(["Ford", None]),
            rng.choice(["Mill Road", "Öd Lane", "Tannery Row"]),
        )
        for n in range(900)
    ]
    readings = [
        (n, 5.0 if town or "Tannery" in street else 0.0)
        for n, town, street in wells[100:]
    ]
    risks_df = predictions.untested_well_risk(
        make_df(spark, "water_source", *((n, "well") for n, _, _ in wells)),
        make_df(
            spark,
            "visits",
            *((int(n), n, n, rng.choice([EARLY, LATE]), 1) for n, _, _ in wells),
        ),
        make_df(
            spark,
            "locations",
            *((n, f"{n} {street}", None, town) for n, town, street in wells),
        ),
        make_df(
            spark,
            "well_pollution",
            *((n, None, reading, "Clean") for n, reading in readings),
        ),
    )
    assert compute_holdout_auc(collect_rows(risks_df)) == 1


def test_mismatch_risk_learns_score_and_surveyor_effects(spark):
    """The audit disagrees with every score of 10 and with every score from one surveyor."""
    rng = random.Random(6)
    scores = [
        (n, rng.choice([1, 2, 3, None]), rng.choice([4, 5, 10])) for n in range(900)
    ]
    audit_rows = [
        (str(n), None, 0 if surveyor == 3 or score == 10 else score)
        for n, surveyor, score in scores
    ]
    visits = [
        (n, str(n), "S", rng.choice([EARLY, LATE, None]), 1, 0, surveyor)
        for n, surveyor, _ in scores
    ]
    risks_df = predictions.audit_mismatch_risk(
        make_df(spark, "auditor_report", *audit_rows[100:]),
        make_df(spark, "visits", *visits),
        make_df(spark, "water_quality", *((n, score) for n, _, score in scores)),
        make_df(spark, "water_source", ("S",)),
    )
    assert compute_holdout_auc(collect_rows(risks_df)) == 1


def test_synthetic_themes_are_detected_in_expected_provinces(spark):
    # The statements are synthetic. Bribery is mentioned only in the South province.
    rng = random.Random(5)
    remarks = [
        "stomach illness is common",
        "the queue forms before sunrise",
        "the old pipe leaks",
    ]
    bribery_remark = "an official took cash"

    def make_sentence(remark):
        return f"{rng.choice(['A brick maker', 'The café owner', 'One elder'])} said that {remark}."

    statements = [
        " ".join(map(make_sentence, rng.sample(remarks, 2))) for _ in range(200)
    ]
    statements[:20] = [
        f"{text} {make_sentence(bribery_remark)}" for text in statements[:20]
    ]
    statements[20] = f"{statements[20]}\n" * 200 + make_sentence(bribery_remark).upper()
    audit_rows = [(str(n), None, None, text) for n, text in enumerate(statements)]
    audit_df = make_df(
        spark,
        "auditor_report",
        *audit_rows,
        audit_rows[0],
        ("0", None, None, ""),
        (None,),
    )
    location_rows = [(str(n), None, "South" if n < 50 else "North") for n in range(200)]
    locations_df = make_df(spark, "locations", *location_rows)

    theme_rows = collect_rows(themes.statement_themes(audit_df, locations_df))
    assert {row[0] for row in theme_rows} == {
        "cash / official / took",
        "common / illness / stomach",
        "forms / queue / sunrise",
        "leaks / old / pipe",
    }
    assert_rows(
        [row[2:] for row in theme_rows if "cash" in row[1]], [("South", 21, 42.0, 4.0)]
    )
    north_illness_count = sum("illness" in text for text in statements[50:])
    assert ("common / illness / stomach", "North", north_illness_count) in {
        (r[0], *r[2:4]) for r in theme_rows
    }


def test_rare_theme_in_large_corpus_is_not_merged_on_shared_keyword(spark):
    # Synthetic data: 50 bribery statements, in two wordings, among 100,000 other statements.
    remarks = [
        "Stomach illness is common.",
        "The queue forms before sunrise.",
        "The old pipe leaks.",
        "The committee has no cash for spare parts.",
    ]
    id_col = col("id")
    statement_col = (
        when(id_col < 30, "An official took cash.")
        .when(id_col < 50, "The official took cash quietly.")
        .otherwise(lit(remarks)[(id_col % 4).cast("int")])
    )
    audit_df = (
        spark.range(100_050)
        .select(id_col.cast("string"), statement_col)
        .toDF("location_id", "statements")
    )
    themes_df = themes.statement_themes(audit_df, make_df(spark, "locations"))
    assert_rows(
        themes_df.where(col("keywords").contains("cash")).select(
            "keywords", "n_statements"
        ),
        [
            ("official took cash, official took cash quietly", 50),
            ("committee cash spare parts", 25_000),
        ],
    )


def test_tokenizer_does_not_truncate_sentences(spark):
    # The statement is synthetic.
    statement = "The official demanded cash and said nothing. Cholera deaths were reported last week"
    text_df = spark.range(1).select(lit(statement).alias("text"))
    assert text_df.select(themes.tokenize_sentences("text")).first()[0] == [
        ["official", "demanded", "cash", "said", "nothing"],
        ["cholera", "deaths", "reported", "last", "week"],
    ]
