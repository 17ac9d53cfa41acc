"""End-to-end study pipeline, from raw tables to persisted reports and a repair plan."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from standpipe.operators import (
    access,
    audit,
    places,
    queues,
    register,
    repairs,
    staff,
    summary,
)
from standpipe.operators.profiling import table_inventory
from standpipe.operators.shaping import union_by_name
from standpipe.operators.skew import broadcast_if_small
from standpipe.operators.staff import EMAIL_DOMAIN
from standpipe.parallel import run_in_parallel
from standpipe.plans.access import COMBINED_ANALYSIS_SQL, write_regional_access
from standpipe.plans.audit import INCORRECT_RECORDS_SQL
from standpipe.plans.repairs import IMPROVEMENT_PLAN_SQL
from standpipe.plans.stored_tracker import StoredTracker
from standpipe.plans.tables import AGGREGATE_PUSHDOWN_SETTINGS
from standpipe.plans.wells import store_corrected_tests
from standpipe.session import clone_session
from standpipe.sources.inputs import Inputs
from standpipe.sources.outputs import Outputs
from standpipe.sources.schemas import FIELD_TABLES
from standpipe.sources.scratch import materialize, working_tables

MAIN_OUTPUTS = (
    "well_pollution",
    "well_pollution_copy",
    "employee",
    "incorrect_records",
    "combined_analysis_table",
    "improvement_plan",
)
_ANNEX_INPUTS = ("water_source", "visits", "employee")


@working_tables()
def survey_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    domain: str = EMAIL_DOMAIN,
) -> DataFrame:
    """Run cleaning, reports, audit, regional access, repair plan and annex, and write the results.

    Each table is tagged with a fingerprint of the input files, so a restart skips completed
    tables, or recomputes all of them if the input has changed.
    Returns the row count of each main output table.
    """
    inputs = Inputs(spark, data_dir, check_every_file=True)
    pipeline = _StudyPipeline(inputs, Outputs(spark, output_dir), domain)
    well_tests, employees, hourly_queues = run_in_parallel(
        spark, pipeline.correct_tests, pipeline.clean_employees, pipeline.sum_up_visits
    )
    run_in_parallel(
        spark,
        lambda: pipeline.report(well_tests, hourly_queues),
        lambda: pipeline.investigate(employees),
        lambda: pipeline.compare_regions_and_plan_repairs(well_tests),
        lambda: _write_annex_outputs(pipeline.inputs, pipeline.outputs, hourly_queues),
    )
    pushdown_outputs = Outputs(
        clone_session(spark, AGGREGATE_PUSHDOWN_SETTINGS), pipeline.outputs.folder
    )
    counts = table_inventory(
        {name: pushdown_outputs.table(name).read() for name in MAIN_OUTPUTS}
    )
    # A count pushed down to Parquet footers is null for an empty table. Spark treats the count as
    # non-nullable and would optimize away a coalesce, so use greatest instead.
    n_rows = greatest("n_rows", lit(0))
    return counts.select(col("table_name").alias("output_name"), n_rows.alias("n_rows"))


SURVEY_FULL_RUN_SQL = f"""
SELECT 'well_pollution' AS output_name, count(*) AS n_rows FROM well_pollution
UNION ALL SELECT 'well_pollution_copy', count(*) FROM well_pollution
UNION ALL SELECT 'employee', count(*) FROM employee
UNION ALL SELECT 'incorrect_records', count(*) FROM ({INCORRECT_RECORDS_SQL})
UNION ALL SELECT 'combined_analysis_table', count(*) FROM ({COMBINED_ANALYSIS_SQL})
UNION ALL SELECT 'improvement_plan', count(*) FROM ({IMPROVEMENT_PLAN_SQL})
"""


def survey_annex_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run only the annex stage: source priorities, employee statistics and survey duration.

    `survey_full_run` writes the same four tables, and each job skips those the other has
    completed. Returns the union of the written tables in long format.
    """
    inputs = Inputs(spark, data_dir, check_every_file=True)
    annex_tables = _write_annex_outputs(inputs, Outputs(spark, output_dir))
    null_col = lit(None)

    def to_long_format(
        name: str, group: Column, item: Column, value_col: str
    ) -> DataFrame:
        return annex_tables[name].select(
            lit(name).alias("output_name"),
            group.cast("string").alias("group_name"),
            item.cast("string").alias("item"),
            col(value_col).cast("long").alias("value"),
        )

    source_type = col("type_of_water_source")
    source_id = col("source_id")
    return union_by_name(
        to_long_format("source_priority", source_type, source_id, "priority_rank"),
        to_long_format(
            "visits_per_employee",
            null_col,
            col("assigned_employee_id"),
            "number_of_visits",
        ),
        to_long_format(
            "employees_per_town", null_col, col("town_name"), "employee_count"
        ),
        to_long_format(
            "survey_duration", null_col, null_col, "survey_duration_in_days"
        ),
    )


SURVEY_ANNEX_RUN_SQL = """
SELECT 'source_priority' AS output_name, type_of_water_source AS group_name, source_id AS item,
       row_number() OVER (PARTITION BY type_of_water_source
                          ORDER BY number_of_people_served DESC NULLS LAST, source_id) AS value
FROM water_source
UNION ALL SELECT 'visits_per_employee', NULL, assigned_employee_id::TEXT, count(*)
FROM visits GROUP BY assigned_employee_id
UNION ALL SELECT 'employees_per_town', NULL, town_name, count(*) FROM employee GROUP BY town_name
UNION ALL SELECT 'survey_duration', NULL, NULL,
                 max(time_of_record)::DATE - min(time_of_record)::DATE
FROM visits
"""


@working_tables()
def _write_annex_outputs(
    inputs: Inputs, outputs: Outputs, cells: DataFrame | None = None
) -> dict[str, DataFrame]:
    sources, visits, employees = inputs.tables(*_ANNEX_INPUTS)
    record_times = visits if cells is None else queues.record_times_from_hourly(cells)
    batch_id = inputs.fingerprint(*_ANNEX_INPUTS)
    builders = {
        "source_priority": partial(register.source_priority, sources),
        "visits_per_employee": partial(staff.visits_per_employee, visits),
        "employees_per_town": partial(staff.employees_per_town, employees),
        "survey_duration": partial(queues.survey_duration, record_times),
    }

    def read_or_build(name: str) -> DataFrame:
        table = outputs.table(name)
        return (
            table.read()
            if table.holds(batch_id)
            else table.replace(builders[name](), batch_id)
        )

    annex_tables = run_in_parallel(
        inputs.spark, *(partial(read_or_build, name) for name in builders)
    )
    return dict(zip(builders, annex_tables, strict=True))


class _StudyPipeline:
    """The stages of a pipeline run. The constructor validates all inputs and writes nothing."""

    def __init__(self, inputs: Inputs, outputs: Outputs, domain: str):
        inputs.read_all(*FIELD_TABLES)
        self.inputs = inputs
        self.outputs = outputs
        self.domain = domain
        self.batch = f"{inputs.fingerprint(*FIELD_TABLES)}-{domain}"

    def correct_tests(self) -> DataFrame:
        return store_corrected_tests(
            self.inputs.well_pollution, self.outputs, self.batch
        )

    def clean_employees(self) -> DataFrame:
        return self._store(
            "employee", staff.clean_employees(self.inputs.employee, self.domain)
        )

    def sum_up_visits(self) -> DataFrame | None:
        """Materialize hourly queue aggregates, or return None if their reports are up to date."""
        if self._are_stored("queue_report", "queue_pivot", "survey_summary"):
            return None
        return materialize(queues.aggregate_hourly_queues(self.inputs.visits))

    def report(self, well_tests: DataFrame, cells: DataFrame | None) -> None:
        location_report = self._store(
            "location_report", places.location_report(self.inputs.locations)
        )
        self._store(
            "source_type_report", register.source_type_report(self.inputs.water_source)
        )
        if cells is not None:
            sources = self.inputs.site_tables().sources
            self._store("queue_report", queues.queue_report_from_hourly(cells))
            self._store("queue_pivot", queues.queue_pivot_from_hourly(cells))
            type_counts = location_report.filter(col("level") == "type")
            metrics = summary.survey_summary_from_hourly(
                sources, cells, type_counts, well_tests, "n_locations"
            )
            self._store("survey_summary", metrics)

    def investigate(self, employees: DataFrame) -> None:
        inputs = self.inputs
        needs_refresh = not self._are_stored("incorrect_records")
        mismatches = audit.incorrect_records(
            inputs.auditor_report,
            inputs.visits,
            inputs.water_quality,
            employees,
            eager=needs_refresh,
        )
        incorrect_records = self._store("incorrect_records", mismatches)
        suspects = self._store(
            "suspects",
            audit.build_suspect_report(
                audit.count_mistakes_from_records(incorrect_records)
            ),
        )
        suspect_lookup = broadcast_if_small(suspects)
        self._store(
            "suspect_statements",
            audit.suspect_statements(incorrect_records, suspect_lookup),
        )

    def compare_regions_and_plan_repairs(self, well_tests: DataFrame) -> None:
        if not self._are_stored("combined_analysis_table", "improvement_plan"):
            # Materialize the join once and reuse it for both tables.
            joined = register.join_visit_details(
                *self.inputs.site_tables()._replace(tests=well_tests)
            )
            unused_cols = (
                "record_id",
                "location_id",
                "time_of_record",
                "assigned_employee_id",
            )
            details = materialize(joined.drop(*unused_cols))
            self._store(
                "combined_analysis_table",
                access.combined_analysis_from_details(details),
            )
            self._store(
                "improvement_plan", repairs.improvement_plan_from_details(details)
            )
        combined = self.outputs.table("combined_analysis_table").read()
        write_regional_access(combined, self.outputs, self.batch)
        StoredTracker(self.inputs, self.outputs.folder).declare()

    def _are_stored(self, *table_names: str) -> bool:
        return all(self.outputs.table(name).holds(self.batch) for name in table_names)

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        return self.outputs.table(name).replace(df, self.batch)
