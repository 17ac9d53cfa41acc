"""Required schemas and keys of the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """A table is missing, lacks a column or has a column of the wrong type."""


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS = {
    "visits": _build_schema(
        record_id=LongType(),
        location_id=StringType(),
        source_id=StringType(),
        time_of_record=TimestampNTZType(),
        visit_count=IntegerType(),
        time_in_queue=IntegerType(),
        assigned_employee_id=LongType(),
    ),
    "water_quality": _build_schema(
        record_id=LongType(),
        subjective_quality_score=IntegerType(),
        visit_count=IntegerType(),
    ),
    "water_source": _build_schema(
        source_id=StringType(),
        type_of_water_source=StringType(),
        number_of_people_served=IntegerType(),
    ),
    "locations": _build_schema(
        location_id=StringType(),
        address=StringType(),
        province_name=StringType(),
        town_name=StringType(),
        location_type=StringType(),
    ),
    "well_pollution": _build_schema(
        source_id=StringType(),
        description=StringType(),
        biological=DoubleType(),
        results=StringType(),
    ),
    "employee": _build_schema(
        assigned_employee_id=LongType(),
        employee_name=StringType(),
        phone_number=StringType(),
        email=StringType(),
        position=StringType(),
        town_name=StringType(),
    ),
    "auditor_report": _build_schema(
        location_id=StringType(),
        type_of_water_source=StringType(),
        true_water_source_score=IntegerType(),
        statements=StringType(),
    ),
    "global_water_access": _build_schema(
        name=StringType(),
        year=IntegerType(),
        pop_n=DoubleType(),
        wat_bas_r=DoubleType(),
    ),
    "project_progress": _build_schema(
        project_id=LongType(),
        source_id=StringType(),
        address=StringType(),
        town=StringType(),
        province=StringType(),
        source_type=StringType(),
        improvement=StringType(),
        source_status=StringType(),
        date_of_completion=DateType(),
        comments=StringType(),
    ),
    "project_updates": _build_schema(
        update_id=LongType(),
        project_id=LongType(),
        updated_at=TimestampNTZType(),
        source_status=StringType(),
        date_of_completion=DateType(),
        comments=StringType(),
    ),
    "source_changes": _build_schema(
        change_id=LongType(),
        changed_at=TimestampNTZType(),
        change_type=StringType(),
        source_id=StringType(),
        new_source_id=StringType(),
    ),
    "follow_up_visits": _build_schema(
        follow_up_id=LongType(),
        source_id=StringType(),
        time_of_record=TimestampNTZType(),
        time_in_queue=IntegerType(),
        subjective_quality_score=IntegerType(),
    ),
}

# Key columns of the survey tables (as opposed to the repair tracker's tables).
SURVEY_KEYS = {
    "visits": ("record_id",),
    "water_quality": ("record_id",),
    "water_source": ("source_id",),
    "locations": ("location_id",),
    "well_pollution": ("source_id",),
    "employee": ("assigned_employee_id",),
    "auditor_report": ("location_id",),
    "global_water_access": ("name", "year"),
}

# The survey tables that were collected in the field.
FIELD_TABLES = tuple(name for name in SURVEY_KEYS if name != "global_water_access")


def select_declared_columns(df: DataFrame, table: str) -> DataFrame:
    """Select only the table's declared columns, so that extra columns can't collide in a join."""
    return df.select(SCHEMAS[table].names)


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise a `SchemaError` listing every declared column that is missing or mistyped."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            errors.append(
                f"column {field.name} is {actual_types[field.name].simpleString()}, "
                f"not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
