"""Jobs that clean employee records and report on workload."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from standpipe.operators import staff
from standpipe.operators.staff import EMAIL_DOMAIN, MIN_TRAVEL_MINUTES
from standpipe.sources.inputs import Inputs
from standpipe.sources.outputs import Outputs

_EMAIL_EXPR = "lower(replace(employee_name, ' ', '.')) || '@example.org'"
_PHONE_EXPR = "trim(phone_number, ' ')"


def employee_cleanup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    domain: str = EMAIL_DOMAIN,
) -> DataFrame:
    """Generate email addresses from names, trim phone numbers and write the `employee` table."""
    inputs = Inputs(spark, data_dir, check_every_file=True)
    cleaned = staff.clean_employees(inputs.employee, domain)
    return Outputs(spark, output_dir).table("employee").replace(cleaned)


EMPLOYEE_CLEANUP_SQL = f"""
SELECT * REPLACE ({_EMAIL_EXPR} AS email, {_PHONE_EXPR} AS phone_number) FROM employee
"""


def employee_emails(
    spark: SparkSession, data_dir: str, domain: str = EMAIL_DOMAIN
) -> DataFrame:
    """Preview the email address generated from each name, with the intermediate values."""
    return staff.employee_emails(Inputs(spark, data_dir).employee, domain)


EMPLOYEE_EMAILS_SQL = f"""
SELECT assigned_employee_id, replace(employee_name, ' ', '.') AS dotted_name,
       lower(dotted_name) AS local_part, {_EMAIL_EXPR} AS new_email
FROM employee
"""


def fill_employee_emails(
    spark: SparkSession, data_dir: str, domain: str = EMAIL_DOMAIN
) -> DataFrame:
    """Return employees with generated email addresses, leaving other columns unchanged."""
    return staff.fill_employee_emails(Inputs(spark, data_dir).employee, domain)


FILL_EMPLOYEE_EMAILS_SQL = f"SELECT * REPLACE ({_EMAIL_EXPR} AS email) FROM employee"


def trim_phone_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with trimmed phone numbers, leaving other columns unchanged."""
    return staff.trim_phone_numbers(Inputs(spark, data_dir).employee)


TRIM_PHONE_NUMBERS_SQL = (
    f"SELECT * REPLACE ({_PHONE_EXPR} AS phone_number) FROM employee"
)


def phone_number_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each phone number's byte length and trimmed value to detect whitespace padding."""
    return staff.phone_number_check(Inputs(spark, data_dir).employee)


PHONE_NUMBER_CHECK_SQL = f"""
SELECT assigned_employee_id, phone_number, strlen(phone_number)::INT AS phone_length,
       {_PHONE_EXPR} AS trimmed
FROM employee
"""


def employee_email_collisions(
    spark: SparkSession, data_dir: str, domain: str = EMAIL_DOMAIN
) -> DataFrame:
    """Find employees whose names generate duplicate email addresses."""
    return staff.employee_email_collisions(Inputs(spark, data_dir).employee, domain)


EMPLOYEE_EMAIL_COLLISIONS_SQL = f"""
SELECT assigned_employee_id, employee_name, {_EMAIL_EXPR} AS new_email,
       count(*) OVER (PARTITION BY new_email) AS n_sharing
FROM employee WHERE employee_name IS NOT NULL QUALIFY n_sharing > 1
"""


def employees_matching_tip(
    spark: SparkSession,
    data_dir: str,
    position: str = staff.TIP_POSITION,
    digits: Sequence[str] = staff.TIP_DIGITS,
    initials: Sequence[str] = staff.TIP_INITIALS,
    surname_only: bool = False,
) -> DataFrame:
    """Find employees whose position, phone number and name match an anonymous tip."""
    employees = Inputs(spark, data_dir).employee
    return staff.employees_matching_tip(
        employees, position, digits, initials, surname_only
    )


EMPLOYEES_MATCHING_TIP_SQL = """
FROM employee
WHERE lower("position") = 'field surveyor'
  AND regexp_matches(phone_number, '86|11')
  AND regexp_matches(employee_name[2:], '[AaMm]')
"""


def employees_per_town(
    spark: SparkSession, data_dir: str, collation: str | None = None
) -> DataFrame:
    """Count employees by town of residence."""
    return staff.employees_per_town(Inputs(spark, data_dir).employee, collation)


EMPLOYEES_PER_TOWN_SQL = (
    "SELECT town_name, count(*) AS employee_count FROM employee GROUP BY ALL"
)


def visits_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per employee, sorted by count ascending."""
    return staff.visits_per_employee(Inputs(spark, data_dir).visits)


_EMPLOYEE_VISIT_COUNTS = (
    "SELECT assigned_employee_id, count(*) AS number_of_visits FROM visits GROUP BY ALL"
)
VISITS_PER_EMPLOYEE_SQL = f"{_EMPLOYEE_VISIT_COUNTS} ORDER BY 2, 1 NULLS FIRST"


def first_employee_visit_counts(
    spark: SparkSession, data_dir: str, k: int = 3, by: str = "id"
) -> DataFrame:
    """Return visit counts for the `k` lowest employee IDs, or the top `k` if `by="visits"`."""
    return staff.first_employee_visit_counts(Inputs(spark, data_dir).visits, k, by)


FIRST_EMPLOYEE_VISIT_COUNTS_SQL = (
    f"{_EMPLOYEE_VISIT_COUNTS} ORDER BY 1 NULLS FIRST LIMIT 3"
)


def top_surveyors(
    spark: SparkSession, data_dir: str, k: int = 3, domain: str = EMAIL_DOMAIN
) -> DataFrame:
    """Return the top `k` employees by visit count, with their contact details."""
    inputs = Inputs(spark, data_dir)
    return staff.top_surveyors(inputs.visits, inputs.employee, k, domain)


TOP_SURVEYORS_SQL = f"""
SELECT assigned_employee_id,
       row_number() OVER (ORDER BY number_of_visits DESC, assigned_employee_id)::INT AS place,
       employee_name, {_EMAIL_EXPR} AS email, {_PHONE_EXPR} AS phone_number, number_of_visits
FROM employee JOIN ({_EMPLOYEE_VISIT_COUNTS}) USING (assigned_employee_id)
ORDER BY place LIMIT 3
"""


def surveyor_travel_check(
    spark: SparkSession, data_dir: str, minutes: int = MIN_TRAVEL_MINUTES
) -> DataFrame:
    """Find possibly fabricated visits whose surveyor changed province in under `minutes`."""
    inputs = Inputs(spark, data_dir)
    return staff.surveyor_travel_check(inputs.visits, inputs.locations, minutes)


SURVEYOR_TRAVEL_CHECK_SQL = """
SELECT assigned_employee_id, record_id, time_of_record, province_name,
       lag(record_id) OVER route AS previous_record_id,
       lag(province_name) OVER route AS previous_province,
       date_sub('second', lag(time_of_record) OVER route, time_of_record) / 60 AS minutes_apart
FROM (SELECT DISTINCT * FROM visits) JOIN locations USING (location_id)
WHERE COLUMNS(['assigned_employee_id', 'time_of_record', 'province_name']) IS NOT NULL
WINDOW route AS (PARTITION BY assigned_employee_id ORDER BY time_of_record, record_id)
QUALIFY minutes_apart < 60
    AND lower(trim(province_name, ' ')) <> lower(trim(previous_province, ' '))
"""
