"""Names are grouped by exact match unless a collation is given. All names are fictional."""

import pytest

from standpipe import cli
from standpipe.operators.spellings import IGNORE_CASE_AND_ACCENTS
from standpipe.plans import audit, places, staff
from tests.support import assert_rows, collect_rows, write_tables

TOWNS = ["Sølé", "Sølé", "SOLE", "Solé", "Sole ", "So-le", "Straße", "STRASSE", None]
NAMES = ["Zoë Obi", "ZOE OBI", "Al Bo", None]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    surveyor_ids = [0, 1, 1, 2, 3]
    tables = {
        "employee": [
            (n, name, None, None, None, TOWNS[n + 1]) for n, name in enumerate(NAMES)
        ],
        "locations": [
            (f"L{n}", None, "nN"[n % 2] + "orth", town) for n, town in enumerate(TOWNS)
        ],
        "auditor_report": [("L0", None, 3)] * 2,
        "visits": [
            (n, "L0", None, None, 1, 0, emp_id) for n, emp_id in enumerate(surveyor_ids)
        ],
        "water_quality": [(n, 10) for n in range(5)],
    }
    return write_tables(tmp_path_factory.mktemp("spellings"), tables)


def test_report_shows_most_frequent_spelling_per_group(spark, data_dir):
    expected = {
        "employees_per_town": [(None, "SOLE", None, 3, 3), (None, "Sole ", None, 1, 1)],
        "locations_per_town": [
            (None, "Sølé", None, 4, 3),
            (None, "STRASSE", None, 2, 2),
            *((None, town, None, 1, 1) for town in ("Sole ", "So-le", None)),
        ],
        "locations_per_province": [("north", None, None, 9, 2)],
        "locations_per_province_town": [
            ("North", "Solé", None, 4, 4),
            ("North", "STRASSE", None, 2, 2),
            ("North", "So-le", None, 1, 1),
            *(("north", town, None, 1, 1) for town in ("Sole ", None)),
        ],
        "mistakes_per_employee": [
            (None, None, "ZOE OBI", 6, 2),
            (None, None, "Al Bo", 2, 1),
            (None, None, None, 0, 1),
        ],
    }
    report_df = audit.merged_spelling_report(spark, data_dir)
    assert_rows(
        report_df, [(name, *row) for name, rows in expected.items() for row in rows]
    )
    assert [dtype for _, dtype in report_df.dtypes] == ["string"] * 4 + ["bigint"] * 2


@pytest.mark.parametrize(
    ("job", "n_exact", "n_merged", "merged_row"),
    [
        (staff.employees_per_town, 4, 2, ("SOLE", 3)),
        (places.locations_per_town, 8, 5, (4, "Sølé")),
        (places.locations_per_province, 2, 1, (9, "north")),
        (places.locations_per_province_town, 9, 5, ("North", "STRASSE", 2)),
        (audit.mistakes_per_employee, 4, 3, ("ZOE OBI", 6)),
        (audit.avg_mistakes, 1, 1, (8 / 3,)),
        (audit.suspect_list, 1, 1, ("ZOE OBI", 6)),
    ],
)
def test_counts_merge_spellings_only_with_collation(
    spark, data_dir, job, n_exact, n_merged, merged_row
):
    exact = job(spark, data_dir)
    merged = job(spark, data_dir, collation=IGNORE_CASE_AND_ACCENTS)
    assert (exact.count(), merged.count(), merged.dtypes) == (
        n_exact,
        n_merged,
        exact.dtypes,
    )
    assert merged_row in collect_rows(merged)


def test_cli_accepts_custom_collation(spark, data_dir, capsys):
    assert (
        cli.main(
            ["locations_per_province", "--input", data_dir, "--collation", "de_CI"]
        )
        == 0
    )
    assert "North" not in capsys.readouterr().out
