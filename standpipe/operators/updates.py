"""SQL UPDATE implemented as a projection that sets columns on rows matching a condition."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, when
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DatetimeType,
    DateType,
    DecimalType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
)

from standpipe.operators.observed import ObservedCounts, with_isolated_session
from standpipe.operators.shaping import union_by_name
from standpipe.sources.schemas import SchemaError

_MATCH_COLUMN = "_update_matches"


class Update(NamedTuple):
    """An UPDATE statement: new `values` by column (SET) and an optional `condition` (WHERE).

    Both are SQL expressions evaluated against the original row. A row is unchanged if the
    condition is false or null. Without a condition, all rows are updated.
    """

    values: Mapping[str, str]
    condition: str | None = None

    @classmethod
    def from_text(
        cls, assignments: Iterable[str], condition: str | None = None
    ) -> "Update":
        """Parse an update from assignments of the form `column = expression`."""
        values = {}
        for assignment in assignments:
            column, _, value = map(str.strip, assignment.partition("="))
            if not value or column in values:
                raise SchemaError(
                    f"write each column once as column = value, not {assignment!r}"
                )
            values[column] = value
        return cls(values, condition)

    def __str__(self) -> str:
        set_clause = ", ".join(
            f"{column} = {value}" for column, value in self.values.items()
        )
        return (
            f"SET {set_clause} WHERE {self.condition}"
            if self.condition
            else f"SET {set_clause}"
        )


class UpdatedRows:
    """The result of an update. `rows` has the same columns, types and row count as the input.

    Unknown columns and incompatible types raise immediately. Individual values that fail to cast,
    such as 'abc', 2.5 or 10**12 for an int column, are only detected at execution time, so write
    `rows` and call `counts` before publishing the output.
    """

    def __init__(self, df: DataFrame, update: Update):
        values = _resolve_column_names(df, update.values)
        condition = expr("true" if update.condition is None else update.condition)
        is_match = col(_MATCH_COLUMN)
        temp_columns = {name: f"_update_{n}" for n, name in enumerate(values)}
        # Evaluate each expression once, and only for rows that match the condition.
        staged_df = df.withColumn(
            _MATCH_COLUMN, (condition & True).eqNullSafe(True)
        ).withColumns(
            {
                temp_columns[name]: when(is_match, expr(value))
                for name, value in values.items()
            }
        )
        new_values, cast_failures = {}, {}
        for name, value in temp_columns.items():
            types = staged_df.schema[value].dataType, df.schema[name].dataType
            cast_value, cast_failures[name, types[1].simpleString()] = (
                _cast_with_loss_check(name, col(value), *types)
            )
            new_values[name] = when(is_match, cast_value).otherwise(
                _quoted_column(name)
            )
        change_flags = (
            ~value.eqNullSafe(_quoted_column(name))
            for name, value in new_values.items()
        )
        is_changed = greatest(lit(False), *change_flags)

        self._tally = ObservedCounts(
            staged_df, {"matched": is_match, "changed": is_changed, **cast_failures}
        )
        self.rows = self._tally.rows.select(
            [
                new_values.get(name, _quoted_column(name)).alias(name)
                for name in df.columns
            ]
        )
        self.assigned = new_values
        self._changing = staged_df.filter(is_changed)

    def changes(self, columns: Iterable[str]) -> DataFrame:
        """Return the changed rows with their old values, plus new values as `<column>_becomes`."""
        new_values = (
            self.assigned.get(name, _quoted_column(name)).alias(f"{name}_becomes")
            for name in columns
        )
        return self._changing.select(
            *map(_quoted_column, self.rows.columns), *new_values
        )

    def counts(self) -> tuple[int, int]:
        """Return the matched and changed counts of the written `rows`. Raise if any cast failed."""
        counts = self._tally.counts()
        matched = counts.pop("matched")
        changed = counts.pop("changed")
        for (name, data_type), n_failures in counts.items():
            if n_failures:
                raise SchemaError(
                    f"{n_failures} new values of {name} don't fit its {data_type}"
                )
        return matched, changed


def apply_updates(df: DataFrame, updates: Sequence[Update]) -> list[UpdatedRows]:
    """Chain each update onto the previous result, so that all of them run in a single pass."""
    steps = []
    for update in updates:
        steps.append(
            UpdatedRows(steps[-1].rows if steps else with_isolated_session(df), update)
        )
    return steps


def preview_updates(df: DataFrame, updates: Sequence[Update]) -> DataFrame:
    """Return the input rows each update would change, with `update_no` and `<column>_becomes`.

    The updates are first dry-run on all rows, and raise the same errors as a real run.
    """
    steps = apply_updates(df, updates)
    steps[-1].rows.write.format("noop").mode("append").save()
    for step in steps:
        step.counts()
    updated_columns = [
        name for name in df.columns if any(name in step.assigned for step in steps)
    ]
    numbered_changes = enumerate((step.changes(updated_columns) for step in steps), 1)
    return union_by_name(
        *(
            changes.select(lit(n).alias("update_no"), "*")
            for n, changes in numbered_changes
        )
    )


def _resolve_column_names(df: DataFrame, values: Mapping[str, str]) -> dict[str, str]:
    """Return `values` keyed by the DataFrame's column names, matched case-insensitively."""
    column_lookup = {name.lower(): name for name in df.columns}
    requested = [name.strip("`").lower() for name in values]
    if unknown := [name for name in requested if name not in column_lookup]:
        raise SchemaError(f"no column {unknown[0]} is among {', '.join(df.columns)}")
    if not requested or len(set(requested)) < len(requested):
        raise SchemaError("an update must name one or more columns, each of them once")
    return dict(zip(map(column_lookup.get, requested), values.values(), strict=True))


def _cast_with_loss_check(
    name: str, value: Column, from_type: DataType, to_type: DataType
) -> tuple[Column, Column]:
    """Return the value cast to `to_type` and a flag for whether the cast failed or was lossy."""
    if from_type.simpleString() == to_type.simpleString() or isinstance(
        from_type, NullType
    ):
        return value, lit(False)

    def both_are(type_class: type) -> bool:
        return isinstance(from_type, type_class) and isinstance(to_type, type_class)

    involves_string = any(
        isinstance(data_type, StringType) for data_type in (from_type, to_type)
    )
    if not (
        both_are(NumericType)
        or both_are(DatetimeType)
        or (involves_string and both_are(AtomicType))
    ):
        raise SchemaError(
            f"{name} ({to_type.simpleString()}) can't take {from_type.simpleString()}"
        )
    cast_value = value.try_cast(to_type)
    if not involves_string and isinstance(
        to_type, IntegralType | DecimalType | DateType
    ):
        return cast_value, ~cast_value.eqNullSafe(value)
    return cast_value, value.isNotNull() & cast_value.isNull()


def _quoted_column(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")
