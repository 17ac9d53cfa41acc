"""Check the repair progress reports against hand-computed expected values."""

from datetime import date, datetime

from standpipe.operators import progress, repairs
from tests.support import assert_rows, make_df


def day(day_of_month):
    return datetime(2024, 7, day_of_month)


def test_history_merges_consecutive_updates_with_same_status(spark):
    updates_df = make_df(
        spark,
        "project_updates",
        (5, 7, day(1), "backlog"),
        *[(4, 7, day(2), "Backlog")] * 2,
        (9, 7, day(2), "Paused"),
        (1, 7, day(3), "Complete"),
        (2, 7, day(3), "Backlog"),
        (3, None, day(3), "Backlog"),
    )
    assert_rows(
        progress.project_status_history(updates_df),
        [
            (7, 1, "Backlog", day(1), day(3), 2),
            (7, 2, "Complete", day(3), day(3), 1),
            (7, 3, "Backlog", day(3), None, 1),
        ],
    )


def test_cycle_times_account_for_every_tracker_row(spark):
    updates_df = make_df(
        spark,
        "project_updates",
        (1, 7, day(1), "Backlog"),
        (2, 7, day(2), "In progress"),
        (3, 8, day(1), "Backlog"),
        (4, 8, day(5), "Complete"),
        (5, 9, day(3), "backlog"),
        (6, 10, day(3), "In progress"),
        (7, 10, day(6), "Complete"),
    )
    initial_statuses = [(7, None), (7, None), (8, "Complete")] + [
        (n, "Backlog") for n in (9, 10, 11, None)
    ]
    projects = [
        {"project_id": n, "improvement": "Drill well", "source_status": s}
        for n, s in initial_statuses
    ]
    history_df = progress.project_status_history(updates_df)
    assert_rows(
        progress.project_cycle_times(
            make_df(spark, "project_progress", *projects), history_df
        ),
        [
            ("Drill well", "Backlog", 4, 3, 4, 2, 4),
            ("Drill well", "In progress", 1, 2, 0, 3, 3),
        ],
    )


def test_unsupported_projects_distinguishes_contradicted_from_unverifiable(spark):
    source_types = ("river", "tap_in_home", "shared_tap", "well")
    needs_df = repairs.assess_source_needs(
        make_df(
            spark, "water_source", *((t, t) for t in source_types), ("unseen", "river")
        ),
        make_df(
            spark,
            "visits",
            *((n, None, t, None, 1, 95) for n, t in enumerate(source_types)),
        ),
        make_df(spark, "well_pollution", ("well", None, None, "pending")),
    )
    projects = [
        (1, "river", "DRILL WELL", "Backlog"),
        (2, "shared_tap", "Install 1 tap nearby", "Backlog"),
        (3, "tap_in_home", "Drill well", "Complete"),
        (4, "tap_in_home", "Drill well", "Backlog"),
        (5, "river", "Install RO filter", "in progress"),
        (6, "river", "Paint the pump", "Backlog"),
        (7, "well", "Install RO filter", "Backlog"),
        (8, "unseen", "Drill well", "Backlog"),
        (9, None, "Drill well", "Backlog"),
    ]
    columns = ["project_id", "source_id", "improvement", "source_status"]
    unsupported_df = progress.unsupported_projects(
        spark.createDataFrame(projects, columns), needs_df
    )
    assert_rows(
        unsupported_df.select("project_id", "verdict", "reason"),
        [
            (4, "contradicted", "no_need"),
            (5, "contradicted", "other_work_needed"),
            (6, "cannot_judge", "work_without_rule"),
            (7, "cannot_judge", "not_assessed"),
            (8, "cannot_judge", "not_assessed"),
            (9, "cannot_judge", "unknown_source"),
        ],
    )


def test_burndown_counts_projects_by_latest_status_per_month(spark):
    initial_statuses = [
        (7, "backlog"),
        (7, "backlog"),
        (8, "Paused"),
        (None, "Complete"),
    ]
    projects = [
        {"project_id": n, "province": "North", "source_status": s}
        for n, s in initial_statuses
    ]
    updates_df = make_df(
        spark,
        "project_updates",
        (1, 7, day(20), "Complete"),
        (2, 7, day(2), "In progress"),
        (3, 7, datetime(2024, 9, 1), "In progress"),
        (4, 8, datetime(2024, 9, 2), "Backlog"),
        (5, 8, datetime(2024, 10, 1), "Done"),
        (6, 9, datetime(2024, 11, 1), "Complete"),
    )
    assert_rows(
        progress.project_burndown(
            make_df(spark, "project_progress", *projects), updates_df
        ),
        [
            ("North", None, 2, 0, 1),
            ("North", date(2024, 7, 1), 0, 0, 3),
            ("North", date(2024, 9, 1), 1, 2, 1),
        ],
    )


def test_impact_excludes_visits_during_repairs_and_invalid_readings(spark):
    first_completion = date(2024, 7, 10)
    last_completion = date(2024, 7, 12)
    projects = [
        {"source_id": "S", "source_status": status, "date_of_completion": completed_on}
        for status, completed_on in [
            ("Complete", first_completion),
            ("COMPLETE", last_completion),
            ("Backlog", date.min),
        ]
    ]
    queue_time_by_day = {1: 80, 9: 40, 10: 500, 12: 500, 13: 0, 14: 10, 15: 9999}
    score_by_day = {1: 2, 9: 3, 13: 99, 15: 8}
    visits = [
        (n, "S", day(n), queue_time, score_by_day.get(n))
        for n, queue_time in queue_time_by_day.items()
    ]
    impact_df = progress.repair_impact(
        make_df(spark, "project_progress", *projects),
        make_df(spark, "follow_up_visits", *visits, visits[0]),
    )
    assert_rows(
        impact_df, [("S", first_completion, last_completion, 2, 60, 2.5, 3, 5, 8)]
    )
