"""Employee queries: contact details, workload, travel checks and matching an anonymous tip."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    concat,
    desc,
    left,
    lit,
    lower,
    octet_length,
    replace,
    row_number,
    struct,
    substr,
    substring_index,
    trim,
)

from standpipe.functions.dates import seconds_between
from standpipe.functions.text import normalize_text, is_one_of, mentions
from standpipe.operators.shaping import count_by
from standpipe.operators.skew import skew_join
from standpipe.operators.spellings import count_by_collated_names
from standpipe.operators.windows import SortedSlices, last_before

EMAIL_DOMAIN = "example.org"

# Search criteria from the anonymous tip: position, phone number digits and initials.
TIP_POSITION = "Field Surveyor"
TIP_DIGITS = ("86", "11")
TIP_INITIALS = ("A", "M")

# Minimum plausible time, in minutes, between consecutive visits in different provinces.
MIN_TRAVEL_MINUTES = 60


def _dotted_name() -> Column:
    return replace("employee_name", lit(" "), lit("."))


def _build_email(domain: str) -> Column:
    return concat(lower(_dotted_name()), lit(f"@{domain}"))


def employee_emails(employees: DataFrame, domain: str = EMAIL_DOMAIN) -> DataFrame:
    """Preview each step of deriving an email address from a name, before overwriting any emails."""
    return employees.select(
        "assigned_employee_id",
        _dotted_name().alias("dotted_name"),
        lower(_dotted_name()).alias("local_part"),
        _build_email(domain).alias("new_email"),
    )


def fill_employee_emails(employees: DataFrame, domain: str = EMAIL_DOMAIN) -> DataFrame:
    """Overwrite every email with the lowercase name, spaces replaced by dots, at `domain`."""
    return employees.withColumn("email", _build_email(domain))


def trim_phone_numbers(employees: DataFrame) -> DataFrame:
    """Trim surrounding spaces from phone numbers. Tabs and non-breaking spaces are preserved."""
    return employees.withColumn("phone_number", trim("phone_number"))


def clean_employees(employees: DataFrame, domain: str = EMAIL_DOMAIN) -> DataFrame:
    """Populate email addresses and trim phone numbers. This operation is idempotent."""
    return trim_phone_numbers(fill_employee_emails(employees, domain))


def phone_number_check(employees: DataFrame) -> DataFrame:
    """Return each phone number with its length in bytes and its trimmed value."""
    return employees.select(
        "assigned_employee_id",
        "phone_number",
        octet_length("phone_number").alias("phone_length"),
        trim("phone_number").alias("trimmed"),
    )


def employee_email_collisions(
    employees: DataFrame, domain: str = EMAIL_DOMAIN
) -> DataFrame:
    """Return employees whose generated email is not unique, with the number who would share it."""
    emails = employees.filter(col("employee_name").isNotNull()).select(
        "assigned_employee_id", "employee_name", _build_email(domain).alias("new_email")
    )
    duplicate_emails = count_by(emails, "n_sharing", "new_email").filter(
        col("n_sharing") > 1
    )
    return skew_join(emails, duplicate_emails, "new_email")


def employees_matching_tip(
    employees: DataFrame,
    position: str = TIP_POSITION,
    digits: Sequence[str] = TIP_DIGITS,
    initials: Sequence[str] = TIP_INITIALS,
    surname_only: bool = False,
) -> DataFrame:
    """Return employees whose position, phone number and name match the tip.

    A name matches if it contains one of the initials anywhere after its first character or, with
    `surname_only`, if its last word starts with one.
    """
    if surname_only:
        surname = substring_index(trim("employee_name"), " ", -1)
        name_matches = is_one_of(left(surname, lit(1)), *initials)
    else:
        name_matches = mentions(substr("employee_name", lit(2)), *initials)
    return employees.filter(
        is_one_of("position", position)
        & mentions("phone_number", *digits)
        & name_matches
    )


def employees_per_town(employees: DataFrame, collation: str | None = None) -> DataFrame:
    """Count the employees who live in each town."""
    return count_by_collated_names(
        employees, "employee_count", "town_name", collation=collation
    )


def _count_visits_per_employee(visits: DataFrame) -> DataFrame:
    return count_by(visits, "number_of_visits", "assigned_employee_id")


def _visit_count_desc_order() -> list[Column]:
    return [desc("number_of_visits"), asc("assigned_employee_id")]


def visits_per_employee(visits: DataFrame) -> DataFrame:
    """Count visits per employee id, sorted by ascending count."""
    return _count_visits_per_employee(visits).orderBy(
        "number_of_visits", "assigned_employee_id"
    )


def first_employee_visit_counts(
    visits: DataFrame, k: int = 3, by: str = "id"
) -> DataFrame:
    """Return visit counts for the `k` lowest employee ids, or the `k` busiest if `by="visits"`."""
    sort_orders = {
        "id": [asc("assigned_employee_id")],
        "visits": _visit_count_desc_order(),
    }
    if by not in sort_orders:
        raise ValueError(f"by must be one of {sorted(sort_orders)}, not {by!r}")
    return _count_visits_per_employee(visits).orderBy(sort_orders[by]).limit(k)


def top_surveyors(
    visits: DataFrame, employees: DataFrame, k: int = 3, domain: str = EMAIL_DOMAIN
) -> DataFrame:
    """Return the top `k` known employees by visit count, with their cleaned contact details."""
    surveyors = clean_employees(employees, domain).join(
        _count_visits_per_employee(visits), "assigned_employee_id"
    )
    return (
        surveyors.orderBy(_visit_count_desc_order())
        .limit(k)
        .select(
            "assigned_employee_id",
            row_number().over(Window.orderBy(_visit_count_desc_order())).alias("place"),
            "employee_name",
            "email",
            "phone_number",
            "number_of_visits",
        )
    )


def surveyor_travel_check(
    visits: DataFrame, locations: DataFrame, min_minutes: int = MIN_TRAVEL_MINUTES
) -> DataFrame:
    """Return visits with an implausibly short travel time from another province.

    A visit is flagged if the same surveyor's previous visit was in a different province less than
    `min_minutes` earlier. Visits without a timestamp or a known province are skipped. A duplicate
    sorts directly after its original and has the same province, so no visit is reported twice.
    """
    surveyor_col = "assigned_employee_id"
    visit_provinces = (
        visits.select(surveyor_col, "record_id", "time_of_record", "location_id")
        .dropna()
        .join(locations.select("location_id", "province_name").dropna(), "location_id")
        .drop("location_id")
    )
    with_previous = SortedSlices(
        visit_provinces, surveyor_col, "time_of_record", "record_id"
    ).window(
        [surveyor_col],
        last=last_before(struct("record_id", "time_of_record", "province_name")),
    )
    elapsed_minutes = seconds_between("last.time_of_record", "time_of_record") / 60
    province_changed = normalize_text("province_name") != normalize_text(
        "last.province_name"
    )
    return with_previous.filter(
        province_changed & (elapsed_minutes < min_minutes)
    ).select(
        *visit_provinces.columns,
        col("last.record_id").alias("previous_record_id"),
        col("last.province_name").alias("previous_province"),
        elapsed_minutes.alias("minutes_apart"),
    )
