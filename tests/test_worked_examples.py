"""Test report jobs on a small synthetic survey against hand-calculated expected rows."""

from datetime import date, datetime

import pytest

from standpipe.cli import find_jobs
from tests.support import assert_rows, collect_rows, run_all, write_tables

JAN, FEB, APR = (datetime(2024, month, 5, 8) for month in (1, 2, 4))
CHEMICAL = "Contaminated: Chemical"
BIOLOGICAL = "Contaminated: Biological"

INPUT_TABLES = {
    # Two provinces have a town named Ford. L4's type has a trailing space, and L5 has only an ID.
    "locations": [
        ("L1", "1 Mill Road", "North", "Ford", "Rural"),
        ("L2", "2 Mill Road", "North", "Ford", "URBAN"),
        ("L3", "3 Mill Road", "South", "Ford", "rural"),
        ("L4", "4 Mill Road", "South", "Bay", "Rural "),
        ("L5",),
    ],
    "water_source": [
        *[("R1", "river", 100)] * 2,
        ("R2", "RIVER", 100),
        ("R3", "river", 900),
        ("T1", "shared_tap", 300),
        ("T2", "Shared_Tap", 300),
        ("T3", "shared_tap", None),
        *[("H1", "tap_in_home", 100)] * 2,
        ("B1", "Tap_in_home_broken", 40),
        ("W1", "well", 60),
        ("W2", "well", 100),
        ("W3", "well", None),
        ("W4", "well", 7),
        ("N1", None, 5),
    ],
    # R2 has two first visits, R3 references an unknown location, and N1 has only a revisit.
    "visits": [
        *[(1, "L1", "R1", JAN, 1, 0, 1)] * 2,
        (2, "L3", "R2", JAN, 1, 0, 2),
        (3, "L1", "R2", FEB, 1, None, 2),
        (4, "L9", "R3", None, 1, 0, 9),
        (5, "L2", "T1", JAN, 1, 95, 1),
        *[(6, "L2", "T1", FEB, 2, 25, 3)] * 2,
        (7, "L3", "T2", FEB, 1, 29, 3),
        (8, "L5", "T3", JAN, 1, None, 3),
        (9, "L2", "H1", JAN, 1, 0, 3),
        (10, "L4", "B1", JAN, 1, 0, None),
        (11, "L1", "W1", JAN, 1, 0, 4),
        (12, "L3", "W2", JAN, 1, 0, 4),
        (13, "L3", "W3", JAN, 1, 0, 4),
        (14, "L4", "W4", JAN, 1, 0, 4),
        (15, None, "N1", JAN, 2, 0, 4),
        (16, "L4", "t1", JAN, None, 0, 4),
    ],
    "water_quality": [
        *[(1, 10, 1)] * 2,
        (2, 4, 1),
        (3, 1, 2),
        (5, None, None),
        (6, 10, 2),
        *[(9, 10, 1)] * 2,
        (10, 10, 1),
        (99, 10, 1),
    ],
    "well_pollution": [
        ("W1", None, 0.5, "Clean"),
        ("W1", None, None, CHEMICAL),
        *[("W2", None, 0.01, "CLEAN")] * 2,
        ("W3", None, 0.0, "Clean"),
        ("W3", None, 0.0, CHEMICAL),
        ("W4", None, None, "Clean "),
        ("R1", None, 3.0, None),
        ("X1", None, 0.0, "Clean"),
    ],
    # Two employees share a name, and employee 5 has no visits.
    "employee": [
        (1, "Ada", " +99 1 ", "old@example.org", None, "Ford"),
        (2, "Ada", None, None, None, "ford"),
        (3, "Bo", "\t+99 3", None, None, "Ford"),
        (4, None),
        (5, "Cy"),
    ],
    # L1 has matching audit scores, L2 has conflicting scores, and L3 has a null score.
    "auditor_report": [
        *[("L1", None, 3)] * 2,
        ("L2", None, 10),
        ("L2", None, 8),
        ("L3", None, None),
        (None, None, 1),
    ],
    "global_water_access": [],
    "follow_up_visits": [
        *[(6, "T1", FEB, 35)] * 2,
        (7, "T1", APR, 0),
        (8, "T2", APR, -1),
        (9, "T3", FEB, 10),
        (10, "T2", None, 99),
        (11, "R1", datetime(2024, 9, 1), 5),
    ],
}


def month(month_number):
    return date(2024, month_number, 1)


def build_rollup_rows(province, town, improvement, *metrics):
    return [
        ("town", province, town, improvement, *metrics),
        ("province", province, None, improvement, *metrics),
        ("country", None, None, improvement, *metrics),
    ]


# Per source type (case-sensitive): source count, total and mean people served, percentage, rank.
SOURCE_TYPE_STATS = [
    ("river", 3, 1100, 1100 / 3, 50, 1),
    ("shared_tap", 2, 300, 300, 14, 2),
    ("Shared_Tap", 1, 300, 300, 14, 2),
    ("tap_in_home", 2, 200, 100, 9, 4),
    ("well", 4, 167, 167 / 3, 8, 5),
    ("RIVER", 1, 100, 100, 5, 6),
    ("Tap_in_home_broken", 1, 40, 40, 2, 7),
    (None, 1, 5, 5, 0, 8),
]
CORRECTED_POLLUTION_ROWS = [
    ("W1", None, 0.5, BIOLOGICAL),
    *INPUT_TABLES["well_pollution"][1:],
]
L1 = ("1 Mill Road", "Ford", "North")
L2 = ("2 Mill Road", "Ford", "North")
L3 = ("3 Mill Road", "Ford", "South")
L4 = ("4 Mill Road", "Bay", "South")

EXPECTED_OUTPUTS = {
    "survey_integrity_check": [
        ("visit_without_location", 2),
        ("visit_without_source", 1),
        ("visit_without_employee", 2),
        ("visit_without_score", 9),
        ("score_without_visit", 1),
        ("audit_without_location", 1),
        ("test_without_well", 2),
        ("revisit_not_shared_tap", 1),
        ("ordinal_disagrees", 1),
        ("no_first_visit", 1),
        ("several_first_visits", 1),
    ],
    "source_dossier": [
        ("R1", "river", 100, "L1", "North", "Ford", 1, JAN, JAN, None, 10, 3.0),
        ("R2", "RIVER", 100, "L3", "South", "Ford", 2, JAN, FEB, None, 2.5, None),
        ("R3", "river", 900, "L9", None, None, 1, None, None, None, None, None),
        ("T1", "shared_tap", 300, "L2", "North", "Ford", 2, JAN, FEB, 60, 10, None),
        ("T2", "Shared_Tap", 300, "L3", "South", "Ford", 1, FEB, FEB, 29, None, None),
        ("T3", "shared_tap", None, "L5", None, None, 1, JAN, JAN, None, None, None),
        ("H1", "tap_in_home", 100, "L2", "North", "Ford", 1, JAN, JAN, None, 10, None),
        (
            "B1",
            "Tap_in_home_broken",
            40,
            "L4",
            "South",
            "Bay",
            1,
            JAN,
            JAN,
            None,
            10,
            None,
        ),
        ("W1", "well", 60, "L1", "North", "Ford", 1, JAN, JAN, None, None, 0.5),
        ("W2", "well", 100, "L3", "South", "Ford", 1, JAN, JAN, None, None, 0.01),
        ("W3", "well", None, "L3", "South", "Ford", 1, JAN, JAN, None, None, 0.0),
        ("W4", "well", 7, "L4", "South", "Bay", 1, JAN, JAN, None, None, None),
        ("N1", None, 5, None, None, None, 1, JAN, JAN, None, None, None),
    ],
    "surveyor_scorecard": [
        (1, "Ada", 2, 1, 1, 1, 1.0, 7.0),
        (2, "Ada", 2, 1, 1, 0, 1.0, -2.0),
        (3, "Bo", 4, 2, 1, 1, 0.5, 1.0),
        (4, None, 6, 0, 0, 0, None, None),
    ],
    "improvement_totals": [
        *build_rollup_rows("North", "Ford", "Drill well", 1, 1, 100)[:2],
        *build_rollup_rows("South", "Ford", "Drill well", 1, 1, 100)[:2],
        ("country", None, None, "Drill well", 2, 2, 200),
        *build_rollup_rows("North", "Ford", "Install taps nearby", 1, 3, 300),
        *build_rollup_rows("South", "Bay", "Diagnose local infrastructure", 1, 1, 40),
        *build_rollup_rows("North", "Ford", "Install UV and RO filter", 1, 1, 60),
        *build_rollup_rows("South", "Ford", "Install RO filter", 1, 1, 0),
    ],
    "urban_rural_access_gap": [
        ("North", 160, 400, 0.0, 25.0),
        ("South", 500, 0, 80.0, None),
        (None, 0, 0, None, None),
    ],
    "well_contamination_by_region": [
        ("North", "Ford", 1, 0, 0, 0, 60, 0.0),
        ("South", "Ford", 0, 1, 1, 0, 0, 50.0),
        ("South", "Bay", 0, 0, 0, 1, 0, None),
    ],
    "river_drilling_priority": [
        ("North", 1, 100, 560, 100 * 100 / 560, 1),
        ("South", 1, 100, 547, 100 * 100 / 547, 1),
        (None, 0, 0, 0, None, 3),
    ],
    "shared_tap_town_priority": [
        ("North", "Ford", 1, 300, 1, 3, 1),
        ("South", "Ford", 1, 300, 0, 0, 1),
        (None, None, 1, 0, 0, 0, 3),
    ],
    "location_report": [
        ("total", None, None, None, 5, 40.0),
        ("province", "North", None, None, 2, 50.0),
        ("province", "South", None, None, 2, 50.0),
        ("province", None, None, None, 1, 0.0),
        ("town", None, "Ford", None, 3, 200 / 3),
        ("town", None, "Bay", None, 1, 0.0),
        ("town", None, None, None, 1, 0.0),
        ("province_town", "North", "Ford", None, 2, 50.0),
        ("province_town", "South", "Ford", None, 1, 100.0),
        ("province_town", "South", "Bay", None, 1, 0.0),
        ("province_town", None, None, None, 1, 0.0),
        ("type", None, None, "Rural", 1, 100.0),
        ("type", None, None, "rural", 1, 100.0),
        ("type", None, None, "Rural ", 1, 0.0),
        ("type", None, None, "URBAN", 1, 0.0),
        ("type", None, None, None, 1, 0.0),
    ],
    "top_quality_taps": [
        *[("H1", "tap_in_home", 100, 10)] * 4,
        ("B1", "Tap_in_home_broken", 40, 10),
    ],
    "audit_score_comparison": [
        *[("L1", 1, "Ada", 3, 10)] * 8,
        *[("L1", 3, "Ada", 3, 1)] * 2,
        ("L3", 2, "Ada", None, 4),
        ("L2", 5, "Ada", 10, None),
        ("L2", 5, "Ada", 8, None),
        *[("L2", 6, "Bo", 10, 10), ("L2", 6, "Bo", 8, 10)] * 2,
        *[("L2", 9, "Bo", 10, 10), ("L2", 9, "Bo", 8, 10)] * 2,
    ],
    "mistakes_per_employee": [("Ada", 10), ("Bo", 2)],
    "water_quality_restatement": [
        (1, 10, 3, "corrected"),
        (2, 4, None, "withheld"),
        (3, 1, 3, "corrected"),
        (5, None, None, "withheld"),
        (6, 10, 10, "kept"),
        (9, 10, 10, "kept"),
        (10, 10, 10, "kept"),
        (99, 10, 10, "kept"),
    ],
    # T1's mean queue time in February is exactly 30, which does not meet the target.
    "queue_standard_progress": [
        ("North", "Ford", month(1), 1, 1, 0, 300, 0),
        ("North", "Ford", month(2), 1, 1, 0, 300, 0),
        ("North", "Ford", month(3), 1, 0, 0, 300, 0),
        ("North", "Ford", month(4), 1, 1, 1, 300, 300),
        ("South", "Ford", month(2), 1, 1, 1, 300, 300),
        ("South", "Ford", month(3), 1, 0, 1, 300, 300),
        ("South", "Ford", month(4), 1, 0, 1, 300, 300),
        (None, None, month(2), 1, 1, 1, 0, 0),
        (None, None, month(3), 1, 0, 1, 0, 0),
        (None, None, month(4), 1, 0, 1, 0, 0),
    ],
    "survey_annex_run": [
        *(
            ("source_priority", source_type, source_id, rank)
            for source_type, ranked_ids in {
                "river": "R3 R1 R1",
                "RIVER": "R2",
                "shared_tap": "T1 T3",
                "Shared_Tap": "T2",
                "tap_in_home": "H1 H1",
                "Tap_in_home_broken": "B1",
                "well": "W2 W1 W4 W3",
                None: "N1",
            }.items()
            for rank, source_id in enumerate(ranked_ids.split(), 1)
        ),
        *(
            ("visits_per_employee", None, employee_id, visit_count)
            for employee_id, visit_count in {
                "1": 3,
                "2": 2,
                "3": 5,
                "4": 6,
                "9": 1,
                None: 1,
            }.items()
        ),
        ("employees_per_town", None, "Ford", 2),
        ("employees_per_town", None, "ford", 1),
        ("employees_per_town", None, None, 2),
        ("survey_duration", None, None, 31),
    ],
    "rural_share": [(40.0,)],
    "total_people_served": [(2212,)],
    "avg_queue_time": [(43.5,)],
    "avg_mistakes": [(6.0,)],
    "locations_per_town": [(3, "Ford"), (1, "Bay"), (1, None)],
    "locations_per_province": [(2, "North"), (2, "South"), (1, None)],
    "locations_per_province_town": [
        ("North", "Ford", 2),
        ("South", "Ford", 1),
        ("South", "Bay", 1),
        (None, None, 1),
    ],
    "locations_per_type": [
        (1, location_type)
        for location_type in ("Rural", "rural", "Rural ", "URBAN", None)
    ],
    "scan_table": [*INPUT_TABLES["locations"][:4], ("L5", None, None, None, None)],
    "table_inventory": [
        ("visits", 18),
        ("water_quality", 10),
        ("water_source", 15),
        ("locations", 5),
        ("well_pollution", 9),
        ("employee", 5),
        ("auditor_report", 6),
        ("global_water_access", 0),
    ],
    "source_type_report": [(*row[:4], 2212, 0, *row[4:]) for row in SOURCE_TYPE_STATS],
    "source_types": [row[:1] for row in SOURCE_TYPE_STATS],
    "sources_per_type": [row[:2] for row in SOURCE_TYPE_STATS],
    "avg_people_per_type": [(row[0], row[3]) for row in SOURCE_TYPE_STATS],
    "source_id_counts": [
        ("R1", 2),
        ("H1", 2),
        *((source_id, 1) for source_id in "R2 R3 T1 T2 T3 B1 W1 W2 W3 W4 N1".split()),
    ],
    "revisited_top_scores": [(6, 10, 2)],
    "province_access_pivot": [
        ("North", 45, 27, 18, 0, 11),
        ("South", 15, 46, 0, 6, 32),
    ],
    "town_access_pivot": [
        ("North", "Ford", 45, 27, 18, 0, 11),
        ("South", "Ford", 17, 50, 0, 0, 33),
        ("South", "Bay", 0, 0, 0, 85, 15),
    ],
    "queue_by_weekday": [("Monday", 26), ("Friday", 95), (None, None)],
    "queue_by_hour": [("08:00", 44), (None, None)],
    "visit_date_labels": [
        *((record_id, "5 January 2024") for record_id in (1, 1, 2, 5, *range(8, 17))),
        *((record_id, "5 February 2024") for record_id in (3, 6, 6, 7)),
        (4, None),
    ],
    "publish_view": CORRECTED_POLLUTION_ROWS,
    "snapshot_table": CORRECTED_POLLUTION_ROWS,
    "untested_wells": [("W4", 7, "no_usable_result")],
    "well_result_share": [
        *((result, 2, 22) for result in ("Clean", "CLEAN", CHEMICAL)),
        *((result, 1, 11) for result in ("Clean ", BIOLOGICAL, None)),
    ],
    "fill_employee_emails": [
        (1, "Ada", " +99 1 ", "ada@example.org", None, "Ford"),
        (2, "Ada", None, "ada@example.org", None, "ford"),
        (3, "Bo", "\t+99 3", "bo@example.org", None, "Ford"),
        (4, None, None, None, None, None),
        (5, "Cy", None, "cy@example.org", None, None),
    ],
    "trim_phone_numbers": [
        (1, "Ada", "+99 1", "old@example.org", None, "Ford"),
        (2, "Ada", None, None, None, "ford"),
        (3, "Bo", "\t+99 3", None, None, "Ford"),
        (4, None, None, None, None, None),
        (5, "Cy", None, None, None, None),
    ],
    "source_site_details": [
        *[(*L1, "R1", "river", None)] * 4,
        *((*site, "R2", "RIVER", None) for site in (L1, L3)),
        *[(*L2, "T1", "shared_tap", None)] * 3,
        (*L3, "T2", "Shared_Tap", None),
        (None, None, None, "T3", "shared_tap", None),
        *[(*L2, "H1", "tap_in_home", None)] * 2,
        (*L4, "B1", "Tap_in_home_broken", None),
        *((*L1, "W1", "well", result) for result in (BIOLOGICAL, CHEMICAL)),
        *[(*L3, "W2", "well", "CLEAN")] * 2,
        *((*L3, "W3", "well", result) for result in ("Clean", CHEMICAL)),
        (*L4, "W4", "well", "Clean "),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), INPUT_TABLES)
    jobs = find_jobs()
    return run_all(
        EXPECTED_OUTPUTS, lambda name: collect_rows(jobs[name](spark, data_dir))
    )


@pytest.mark.parametrize("name", EXPECTED_OUTPUTS)
def test_job_output_matches_expected_rows(results, name):
    assert_rows(results[name].result(), EXPECTED_OUTPUTS[name])
