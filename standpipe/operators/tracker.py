"""Repair tracker operators: constraint validation, project creation and status updates.

Parquet does not enforce primary key, foreign key or check constraints, so they are implemented
here as joins and filters.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    size,
    struct,
    to_json,
    when,
)

from standpipe.functions.text import is_one_of, canonicalize_label
from standpipe.operators.observed import ObservedCounts, with_isolated_session
from standpipe.operators.shaping import count_by, union_by_name
from standpipe.operators.skew import add_match_flag, skew_join, skew_anti_join
from standpipe.operators.windows import SortedSlices
from standpipe.sources.schemas import SCHEMAS, SchemaError, select_declared_columns
from standpipe.sources.scratch import materialize

# Allowed project statuses.
BACKLOG = "Backlog"
IN_PROGRESS = "In progress"
COMPLETE = "Complete"
STATUSES = (BACKLOG, IN_PROGRESS, COMPLETE)

# Maximum length, in characters, of each string column in the tracker. Comments have no limit.
MAX_LENGTHS = {
    "source_id": 20,
    "address": 50,
    "town": 30,
    "province": 30,
    "source_type": 50,
    "improvement": 50,
    "source_status": 50,
}

# Columns that engineers' status updates can set.
REPORTED_COLUMNS = ("source_status", "date_of_completion", "comments")

# Maps (column name, rule name) to a predicate that is true when a row violates the constraint.
ConstraintRules = dict[tuple[str, str], Column]


class ConstraintError(SchemaError):
    """Raised when projects being written violate the tracker's constraints."""


def _has_invalid_status() -> Column:
    """Return whether the status is non-null and not one of the allowed values."""
    return is_one_of("source_status", *STATUSES).eqNullSafe(False)


def _row_constraints() -> ConstraintRules:
    """Return the row-level constraints that need neither the project id nor other tables."""
    return {
        ("source_id", "not_null"): isnull("source_id"),
        **{
            (name, "too_long"): length(name) > max_length
            for name, max_length in MAX_LENGTHS.items()
        },
        ("source_status", "bad_status"): _has_invalid_status(),
    }


def _foreign_key_constraint() -> ConstraintRules:
    """Return the foreign key constraint on `source_id`. Requires the `_registered` match flag."""
    return {
        ("source_id", "unknown_source"): isnotnull("source_id") & ~col("_registered")
    }


def _violates_any(rules: ConstraintRules) -> Column:
    return reduce(or_, rules.values()).eqNullSafe(True)


def _explode_violations(
    df: DataFrame, rules: ConstraintRules, *keep_columns: str
) -> DataFrame:
    """Return one row per violation, with `keep_columns`, `column_name` and `rule`."""
    violations = [
        when(
            is_violated,
            struct(lit(column).alias("column_name"), lit(rule).alias("rule")),
        )
        for (column, rule), is_violated in rules.items()
    ]
    invalid_df = df.filter(_violates_any(rules))
    return invalid_df.select(*keep_columns, inline(array(violations))).dropna(
        subset="rule"
    )


def project_violations(projects: DataFrame, sources: DataFrame) -> DataFrame:
    """Return one row per tracker row and violated constraint, with the offending column."""
    duplicate_ids = count_by(projects, "_uses", "project_id").filter(col("_uses") > 1)
    joined_df = skew_join(projects, duplicate_ids, "project_id", "left")
    rules = {
        ("project_id", "not_null"): col("project_id").isNull(),
        ("project_id", "duplicate"): col("_uses").isNotNull(),
        **_foreign_key_constraint(),
        **_row_constraints(),
    }
    flagged_df = add_match_flag(joined_df, sources, "source_id", "_registered")
    return _explode_violations(flagged_df, rules, "project_id")


def observe_constraints(projects: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    """Return the projects to write and a validation callback to call after the write.

    Null ids, over-long values and invalid statuses are counted during the write, so the callback
    needs no extra scan. It raises a `ConstraintError` if any were found.
    """
    rules = {("project_id", "not_null"): isnull("project_id"), **_row_constraints()}
    observed = ObservedCounts(with_isolated_session(projects), rules)
    return observed.rows, lambda: _raise_on_violations(observed.counts())


def validate_keys(
    new_projects: DataFrame, projects: DataFrame, sources: DataFrame
) -> None:
    """Raise a `ConstraintError` if new projects have a duplicate id or an unregistered source."""
    unmatched_df = skew_anti_join(
        new_projects.select("source_id"), sources, "source_id"
    )
    counts = (
        df.agg(count("*")).scalar()
        for df in (_find_duplicate_ids(new_projects, projects), unmatched_df)
    )
    rules = ("project_id", "duplicate"), ("source_id", "unknown_source")
    _raise_on_violations(
        dict(zip(rules, new_projects.sparkSession.range(1).select(*counts).first()))
    )


def _raise_on_violations(counts: dict[tuple[str, str], int]) -> None:
    if violations := [
        f"{column} {rule} ({n} times)" for (column, rule), n in counts.items() if n
    ]:
        raise ConstraintError(
            f"the tracker is unchanged, because of {', '.join(violations)}"
        )


def _find_duplicate_ids(new_projects: DataFrame, projects: DataFrame) -> DataFrame:
    """Return the ids that a new project shares with another new or existing project."""
    ids = union_by_name(
        new_projects.select("project_id", lit(1).alias("new")),
        projects.select("project_id"),
    )
    is_duplicate = (count("project_id") > 1) & (count("new") > 0)
    flagged_ids = ids.groupBy("project_id").agg(is_duplicate.alias("is_reused"))
    return flagged_ids.filter("is_reused").select("project_id")


def project_intake(
    entries: DataFrame, sources: DataFrame, projects: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Convert manual entries into new projects, rejecting those that violate a constraint.

    Entries are deduplicated, and those already in `projects` are skipped. That comparison includes
    the id only if the entry has one. Otherwise valid entries that share an id are all rejected.
    A null status defaults to Backlog, and null ids are assigned sequentially after the highest id
    in either input. Returns the new projects and the rejected entries with their `reasons`.
    """
    rules = _foreign_key_constraint() | _row_constraints()
    reasons = array_compact(
        array(*(when(rules[rule], " ".join(rule)) for rule in rules))
    )
    entries = select_declared_columns(entries, "project_progress")
    checked_df = materialize(
        add_match_flag(entries.distinct(), sources, "source_id", "_registered")
        .withColumn("reasons", reasons)
        .drop("_registered")
    )
    is_valid = size("reasons") == 0
    status = coalesce("source_status", lit(BACKLOG))
    existing_digests = array(_digest(), _digest(project_id=lit(None).cast("long")))
    new_entries = skew_anti_join(
        checked_df.filter(is_valid).withColumn(
            "_digest", _digest(source_status=status)
        ),
        projects.select(explode(existing_digests).alias("_digest")),
        "_digest",
    )
    flagged_df = add_match_flag(
        new_entries,
        _find_duplicate_ids(new_entries, projects),
        "project_id",
        "_is_reused",
    )
    duplicate_id_df = flagged_df.filter("_is_reused").withColumn(
        "reasons", lit(["project_id duplicate"])
    )

    all_ids = union_by_name(
        checked_df.select("project_id"), projects.select("project_id")
    )
    max_id = all_ids.agg(greatest(F.max("project_id"), lit(0))).scalar()
    has_id = isnotnull("project_id")
    missing_id_df = new_entries.filter(~has_id).withColumn("source_status", status)
    numbered_df = SortedSlices(missing_id_df, *entries.columns).numbered([], "_number")
    accepted_df = union_by_name(
        flagged_df.filter(has_id & ~col("_is_reused")).withColumn(
            "source_status", status
        ),
        numbered_df.withColumn("project_id", col("_number") + max_id),
    )
    rejected_df = union_by_name(checked_df.filter(~is_valid), duplicate_id_df)
    return accepted_df.select(entries.columns), rejected_df.select(checked_df.columns)


def carry_over_rejects(previous_rejects: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the previous rejects not in `entries`, since resubmitted entries are revalidated."""
    resubmitted_digests = entries.select(_digest().alias("_digest"))
    remaining_df = skew_anti_join(
        previous_rejects.withColumn("_digest", _digest()),
        resubmitted_digests,
        "_digest",
    )
    return remaining_df.select(previous_rejects.columns)


def _digest(**overrides: Column) -> Column:
    """Return a SHA-256 hash of a project's schema columns, with optional column overrides."""
    column_names = SCHEMAS["project_progress"].names
    values = (overrides.get(name, col(name)).alias(name) for name in column_names)
    return sha2(to_json(struct(*values)), 256)


def project_backlog(
    repairs: DataFrame, projects: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Create Backlog projects for repairs of registered sources that are not yet tracked.

    Returns the new projects, with sequential ids after the highest existing id, and the rejected
    repairs, with one row per violated constraint.
    """
    candidates = skew_anti_join(
        repairs, projects, "source_id", "improvement"
    ).withColumns(
        {
            "source_status": lit(BACKLOG),
            "date_of_completion": lit(None).cast("date"),
            "comments": lit(None).cast("string"),
        }
    )
    rules = _row_constraints()
    checked_df = candidates.withColumn("valid", ~_violates_any(rules))
    sorted_slices = SortedSlices(checked_df, "valid", *repairs.columns)
    max_id = projects.agg(greatest(F.max("project_id"), lit(0))).scalar()
    accepted_df = (
        sorted_slices.numbered(["valid"], "number")
        .filter("valid")
        .withColumn("project_id", col("number") + max_id)
    )
    rejected_df = _explode_violations(
        sorted_slices.rows.filter(~col("valid")), rules, *repairs.columns
    )
    return select_declared_columns(accepted_df, "project_progress"), rejected_df


def update_sort_key() -> Column:
    """Return the sort key for updates: `updated_at`, with `update_id` as the tiebreaker."""
    return struct("updated_at", "update_id")


def normalised_status() -> Column:
    """Return the status in its canonical spelling, or null if it is missing or invalid."""
    return canonicalize_label("source_status", STATUSES)


def rejected_updates(updates: DataFrame, projects: DataFrame) -> DataFrame:
    """Return the invalid updates, each with the first rejection `reason` that applies."""
    reason = (
        when(col("project_id").isNull(), "missing_project_id")
        .when(~col("_tracked"), "unknown_project")
        .when(_has_invalid_status(), "bad_status")
    )
    return (
        add_match_flag(updates, projects, "project_id", "_tracked")
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .drop("_tracked")
    )


def latest_reports(updates: DataFrame, *previous_reports: DataFrame) -> DataFrame:
    """Return the latest non-null value of each reported column per project, from valid updates.

    Each column is a struct of the sort key (`order`) and the `value`. Earlier results passed as
    `previous_reports` are merged in, so updates can be processed in any number of batches.
    """

    def with_sort_key(name: str) -> Column:
        report = struct(update_sort_key().alias("order"), col(name).alias("value"))
        return when(isnotnull(name), report).alias(name)

    valid_df = updates.filter(~_has_invalid_status()).select(
        "project_id", *map(with_sort_key, REPORTED_COLUMNS)
    )
    latest_exprs = (F.max(name).alias(name) for name in REPORTED_COLUMNS)
    return (
        union_by_name(valid_df, *previous_reports)
        .groupBy("project_id")
        .agg(*latest_exprs)
    )


def apply_latest_reports(projects: DataFrame, reports: DataFrame) -> DataFrame:
    """Update projects from `latest_reports`, keeping existing values where none was reported."""
    new_values = (col(name)["value"].alias(f"_new_{name}") for name in REPORTED_COLUMNS)
    return (
        skew_join(
            projects, reports.select("project_id", *new_values), "project_id", "left"
        )
        .withColumns(
            {name: coalesce(f"_new_{name}", name) for name in REPORTED_COLUMNS}
        )
        .select(projects.columns)
    )


def project_status_merge(projects: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge valid updates into projects, taking each reported column's latest non-null value."""
    return apply_latest_reports(projects, latest_reports(updates))
