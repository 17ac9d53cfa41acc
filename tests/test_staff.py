"""Tests for the staff operators. All names and phone numbers are fictional."""

from datetime import datetime, timedelta

import pytest

from standpipe.operators import staff
from tests.support import assert_rows, make_df, collect_rows, collect_column


def test_emails_replace_every_space_with_dot(spark):
    employees = make_df(
        spark, "employee", (1, "Ana De Silva"), (2, " ZOË  d'Ürn"), (3, None)
    )
    assert collect_column(
        staff.employee_emails(employees, "example.com"), "new_email"
    ) == [
        "ana.de.silva@example.com",
        ".zoë..d'ürn@example.com",
        None,
    ]


def test_phone_lengths_are_in_bytes_and_only_spaces_are_trimmed(spark):
    phones = ["é ", " \t1 2  ", "  ", None]
    employees = make_df(spark, "employee", *((1, "Ana", phone) for phone in phones))
    assert collect_rows(
        staff.phone_number_check(employees), "phone_length", "trimmed"
    ) == [
        (3, "é"),
        (8, "\t1 2 "),
        (2, ""),
        (None, None),
    ]


def test_clean_employees_is_idempotent(spark, odd_tables):
    cleaned = staff.clean_employees(make_df(spark, "employee", *odd_tables["employee"]))
    assert collect_rows(staff.clean_employees(cleaned)) == collect_rows(cleaned)


def test_emails_collide_when_names_differ_only_by_case_or_dots(spark):
    names = ["Obi Moyo", "OBI MOYO", "Obi.Moyo", "Obi  Moyo", None, None]
    collisions = staff.employee_email_collisions(
        make_df(spark, "employee", *enumerate(names))
    )
    assert_rows(
        collisions, [(n, names[n], "obi.moyo@example.org", 3) for n in range(3)]
    )


def test_tip_matches_any_later_letter_unless_surname_only(spark):
    phones = {
        "Obi Moyo": "+9986",
        "Nia Diop": "+9911",
        "Ato Diop": "+9986",
        "Ama Moyo": "+9980",
    }
    surveyors = [
        (1, name, phone, None, "Field Surveyor") for name, phone in phones.items()
    ]
    employees = make_df(spark, "employee", *surveyors)
    default_matches = staff.employees_matching_tip(employees)
    surname_matches = staff.employees_matching_tip(employees, surname_only=True)
    assert collect_column(default_matches, "employee_name") == ["Obi Moyo", "Nia Diop"]
    assert collect_column(surname_matches, "employee_name") == ["Obi Moyo"]


@pytest.fixture
def visits(spark):
    surveyor_ids = [None, 1, 2, 2, 3, 3, 9, 9, 9]
    return make_df(
        spark, "visits", *({"assigned_employee_id": n} for n in surveyor_ids)
    )


def test_visit_counts_order_by_lowest_id_or_most_visits(visits):
    assert collect_rows(staff.first_employee_visit_counts(visits)) == [
        (None, 1),
        (1, 1),
        (2, 2),
    ]
    assert collect_rows(staff.first_employee_visit_counts(visits, 2, "visits")) == [
        (9, 3),
        (2, 2),
    ]
    with pytest.raises(ValueError, match="by must be"):
        staff.first_employee_visit_counts(visits, by="name")


def test_top_surveyors_excludes_unknown_ids_before_ranking(spark, visits):
    employees = make_df(
        spark, "employee", *((n, "Obi Moyo", " 86 ") for n in (1, 2, 3))
    )
    assert collect_rows(staff.top_surveyors(visits, employees, k=2)) == [
        (2, 1, "Obi Moyo", "obi.moyo@example.org", "86", 2),
        (3, 2, "Obi Moyo", "obi.moyo@example.org", "86", 2),
    ]


def test_travel_check_flags_only_implausibly_fast_cross_province_trips(spark):
    start = datetime(2024, 7, 1, 8)
    route = [
        (1, "N", 0),
        (1, "n", 5),
        (1, "?", 6),
        (1, "S", 35),
        (1, "N", 95),
        (2, "S", 96),
    ]
    visits = [
        (n, location, None, start + timedelta(minutes=minute), 1, 0, surveyor)
        for n, (surveyor, location, minute) in enumerate(route)
    ]
    locations = [
        ("N", None, "North"),
        ("n", None, "NORTH "),
        ("S", None, "South"),
        ("?",),
    ]
    flagged = staff.surveyor_travel_check(
        make_df(spark, "visits", *visits * 2), make_df(spark, "locations", *locations)
    )
    assert_rows(flagged.drop("time_of_record"), [(1, 3, "South", 1, "NORTH ", 30)])
