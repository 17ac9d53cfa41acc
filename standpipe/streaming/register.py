"""Incremental sync of the source register and the repair tracker, one batch at a time."""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from standpipe.operators.shaping import union_by_name
from standpipe.operators.skew import (
    add_match_flag,
    deduplicate_by_key,
    skew_join,
    skew_left_join,
    skew_anti_join,
)
from standpipe.operators.tracker import (
    ConstraintError,
    update_sort_key,
    normalised_status,
)
from standpipe.parallel import run_in_parallel
from standpipe.plans.common_sql import RESOLVED_IDS_CTE, NORMALISED_STATUS_EXPR
from standpipe.sources.inputs import Inputs
from standpipe.sources.outputs import TableLayout, Outputs, get_latest_versions
from standpipe.sources.scratch import materialize, release, working_tables
from standpipe.streaming.batches import BatchKeys
from standpipe.streaming.chains import ChainIndex
from standpipe.streaming.sinks import MAX_PIECES

_DELIVERED = ("source_changes", "project_updates")
_SOURCE = "original_source_id"
_KEY = (_SOURCE, "row_no")
# Sentinel `row_no` for a source's register row. Project rows are numbered from 0.
_REGISTER_ROW = -1
_REPORT = "struct<updated_at: timestamp_ntz, update_id: bigint>"


class Delivery(NamedTuple):
    """Rows of `source_changes` and `project_updates` that are applied atomically."""

    changes: DataFrame
    updates: DataFrame


class _ResolvedBatch(NamedTuple):
    """A batch's resolved source ID changes, latest status reports and affected sources."""

    name: str
    moves: DataFrame
    reports: DataFrame
    sources: DataFrame
    keys: BatchKeys


class SyncedTables:
    """The register and the tracker, stored as a single table sorted by source.

    Both are updated in one atomic commit, so readers always see a consistent snapshot. A batch
    reads the affected sources and appends new versions of the changed rows. Deletes are soft, and
    each project stores the timestamp of its status, so late-arriving changes and reports are
    applied in event-time order.
    """

    def __init__(self, outputs: Outputs):
        self._outputs = outputs
        self._present = outputs.table("register_and_tracker")
        self._project_sources = outputs.table("project_sources")
        self._orphans = outputs.table("orphan_projects")
        self._chains = ChainIndex(outputs.table("register_id_chains"))

    def have_started(self) -> bool:
        """Return whether the initial load has written all of its tables."""
        return (
            self._present.exists()
            and self._project_sources.exists()
            and self._orphans.exists()
        )

    @working_tables()
    def start(self, sources: DataFrame, projects: DataFrame) -> None:
        """Run the initial load. Projects with no matching source go to `orphan_projects`."""
        register = _pack_struct(deduplicate_by_key(sources, "source_id"), "register")
        # Materialize first: rows read from files get the same row numbers on every task retry.
        numbered_projects = materialize(
            add_match_flag(
                _pack_struct(projects, "tracker"), register, _SOURCE, "has_source"
            )
        ).withColumn("row_no", monotonically_increasing_id())
        tracker = numbered_projects.filter("has_source")
        orphans = numbered_projects.filter("NOT has_source")
        project_sources = tracker.select("tracker.project_id", _SOURCE).distinct()
        project_sources_layout = TableLayout(
            project_sources.schema, sort_by=project_sources.columns
        )
        combined = union_by_name(
            register.withColumn("row_no", lit(_REGISTER_ROW)), tracker
        ).select(
            *_KEY,
            col(_SOURCE).alias("source_id"),
            lit(False).alias("is_deleted"),
            "register",
            "tracker",
            lit(None).cast(_REPORT).alias("reported"),
        )
        is_project = f"row_no != {_REGISTER_ROW}"
        combined_layout = TableLayout(
            combined.schema, (), _KEY, _KEY, "is_deleted", apart_if=is_project
        )
        run_in_parallel(
            self._outputs.spark,
            lambda: self._orphans.replace(orphans.select("tracker.*")),
            lambda: self._project_sources.replace(
                project_sources, layout=project_sources_layout
            ),
            lambda: self._present.replace(combined, layout=combined_layout),
        )

    def merge(self, changes: DataFrame, updates: DataFrame, batch: str) -> None:
        """Apply a batch to both tables, skipping it if already committed."""
        self.catch_up({batch: Delivery(changes, updates)})

    @working_tables()
    def catch_up(
        self, batches: Mapping[str, Delivery], inputs: Inputs | None = None
    ) -> None:
        """Apply batches in order, as in `merge`, running the initial load from `inputs` if needed.

        The renames of all batches are resolved first, then each batch is validated and committed
        separately. After an interrupted run, those renames are applied to both tables by the first
        commit.
        """
        init_tasks = []
        if inputs and not self.have_started():
            init_tasks = [
                partial(self.start, inputs.water_source, inputs.project_progress)
            ]
        pending = {
            name: batch
            for name, batch in batches.items()
            if not self._present.has_batch(name)
        }
        with ExitStack() as stack:
            outcomes, reports, *_ = run_in_parallel(
                self._outputs.spark,
                lambda: self._follow(
                    [batch.changes for batch in pending.values()], stack
                ),
                lambda: [
                    _get_latest_statuses(batch.updates) for batch in pending.values()
                ],
                *init_tasks,
            )
            self._apply_in_turn([*map(self._prepare, pending, outcomes, reports)])

    def register(self) -> DataFrame:
        """Return non-deleted sources with their current ID and `original_source_id`."""
        return _unpack_struct(self._present.read(), "register")

    def tracker(self) -> DataFrame:
        """Return non-deleted projects with their current source, status and `original_source_id`."""
        return _unpack_struct(self._present.read(), "tracker")

    def overview(self) -> DataFrame:
        """Return the sources left-joined to their projects."""
        combined, join_key = self._present.read(), _SOURCE
        source_columns = (join_key, "source_id", "number_of_people_served")
        # With null IDs filtered out, both sides of the left join need the same rows and share a scan.
        sources = (
            _unpack_struct(combined, "register")
            .select(*source_columns)
            .filter(isnotnull(join_key))
        )
        projects = _unpack_struct(combined, "tracker").select(
            join_key, "project_id", "improvement", "source_status"
        )
        # A source with a null ID can't be referenced, so it has no projects and only one version.
        null_id_sources = _unpack_struct(self._present.versions(), "register").filter(
            isnull(join_key)
        )
        return union_by_name(
            skew_left_join(sources, projects, join_key),
            null_id_sources.select(*source_columns),
        )

    def _follow(
        self, change_batches: Sequence[DataFrame], stack: ExitStack
    ) -> list[DataFrame]:
        """Index each batch and return its new ID outcomes, checkpointed when `stack` exits cleanly."""
        outcomes, last_version = [], 0
        for changes in change_batches:
            self._chains.add(changes)
            outcomes.append(stack.enter_context(self._chains.news(after=last_version)))
            last_version = self._chains.version()
        return outcomes

    def _prepare(
        self, name: str, outcomes: DataFrame, reports: DataFrame
    ) -> _ResolvedBatch:
        id_changes = outcomes.select(
            col("source_id").alias(_SOURCE), "current_id", lit(True).alias("is_named")
        )
        sources = materialize(union_by_name(id_changes, self._sources_of(reports)))
        keys = BatchKeys(sources, [_SOURCE])
        return _ResolvedBatch(name, sources.filter("is_named"), reports, sources, keys)

    def _apply_in_turn(self, batches: Sequence[_ResolvedBatch]) -> None:
        """Commit batches in order. Those too large for key lookups share a single table scan."""
        table, shared_scan = self._present, None
        large_batches = {
            b.name: b.sources
            for b in batches
            if not b.keys.are_listed(table.versions())
        }
        if len(large_batches) > 1:
            affected_keys = BatchKeys(union_by_name(*large_batches.values()), [_SOURCE])
            shared_scan = materialize(affected_keys.rows_in(table.versions()))
            last_piece = table.last_piece()
        for batch in batches:
            if shared_scan is not None and batch.name in large_batches:
                self._apply(
                    batch, union_by_name(shared_scan, table.versions_after(last_piece))
                )
            else:
                self._apply(batch, table.versions())

    @working_tables()
    def _apply(self, batch: _ResolvedBatch, versions: DataFrame) -> None:
        """Commit the rows changed by a batch. `versions` must cover all of its affected sources."""
        before = materialize(get_latest_versions(batch.keys.rows_in(versions), _KEY))
        changed_rows = _build_changed_rows(before, batch.moves, batch.reports)
        self._present.append(
            changed_rows, batch.name, partial(_check_references, before)
        )
        release(batch.reports)
        release(batch.sources)
        self._present.tidy(MAX_PIECES)

    def _sources_of(self, projects: DataFrame) -> DataFrame:
        project_sources = self._project_sources.read()
        return (
            BatchKeys(projects, ["project_id"]).rows_in(project_sources).select(_SOURCE)
        )


def _get_latest_statuses(updates: DataFrame) -> DataFrame:
    """Return each project's latest valid status as a `report` struct, in a materialized DataFrame."""
    latest_report = F.max(
        struct(update_sort_key().alias("order"), "source_status")
    ).alias("report")
    valid_updates = updates.filter(
        normalised_status().isNotNull() & isnotnull("project_id")
    )
    return materialize(valid_updates.groupBy("project_id").agg(latest_report))


def _pack_struct(df: DataFrame, part: str) -> DataFrame:
    return df.select(col("source_id").alias(_SOURCE), struct("*").alias(part))


def _is_register_row() -> Column:
    return col("row_no") == _REGISTER_ROW


def _unpack_struct(combined: DataFrame, part: str) -> DataFrame:
    record = col(part).withField("source_id", col("source_id")).dropFields(_SOURCE)
    rows = combined.filter(
        _is_register_row() if part == "register" else ~_is_register_row()
    )
    return rows.select(_SOURCE, record.alias(part)).select(_SOURCE, f"{part}.*")


def _build_changed_rows(
    before: DataFrame, id_changes: DataFrame, reports: DataFrame
) -> DataFrame:
    """Build new versions of rows with a renamed or deleted source, or a newer status report."""
    rows = before.withColumn("project_id", col("tracker.project_id"))
    rows = skew_join(rows, id_changes, _SOURCE, "left")
    rows = skew_join(rows, reports, "project_id", "left")
    has_id_changed = col("is_named") & ~col("current_id").eqNullSafe(col("source_id"))
    latest_reported = greatest("reported", "report.order")
    has_newer_report = ~latest_reported.eqNullSafe(col("reported"))
    source_id = when(has_id_changed, col("current_id")).otherwise(col("source_id"))
    updated_tracker = col("tracker").withField(
        "source_status", col("report.source_status")
    )
    updated_columns = {
        "source_id": source_id,
        "is_deleted": source_id.isNull(),
        "tracker": when(has_newer_report, updated_tracker).otherwise(col("tracker")),
        "reported": latest_reported,
    }
    return (
        rows.filter(has_id_changed | has_newer_report)
        .withColumns(updated_columns)
        .select(before.columns)
    )


def _check_references(before: DataFrame, written: DataFrame) -> None:
    """Check referential integrity for a batch's sources. Others are unchanged since their last check."""
    after = union_by_name(skew_anti_join(before, written, *_KEY), written).filter(
        "NOT is_deleted"
    )
    source_ids = after.groupBy(_SOURCE, "source_id").agg(
        bool_or(_is_register_row()).alias("is_registered")
    )
    if n_unregistered := source_ids.filter("NOT is_registered").count():
        raise ConstraintError(
            f"projects would refer to {n_unregistered} sources that aren't registered"
        )


def tracker_register_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Atomically apply a batch of renames, deletions and reports to the register and the tracker.

    The first run initialises the tables from `water_source` and `project_progress`. The batch is
    read from `source_changes` and `project_updates`. Its ID is `batch`, or a fingerprint of the
    input files by default, so resubmitting a batch is idempotent.
    """
    inputs = Inputs(spark, data_dir, check_every_file=True)
    change_batch = Delivery(*inputs.tables(*_DELIVERED))
    tables = SyncedTables(Outputs(spark, output_dir))
    tables.catch_up({batch or inputs.fingerprint(*_DELIVERED): change_batch}, inputs)
    return tables.overview()


TRACKER_REGISTER_SYNC_SQL = f"""
WITH RECURSIVE {RESOLVED_IDS_CTE},
reported AS (
    SELECT project_id, first(source_status ORDER BY updated_at DESC, update_id DESC) AS status
    FROM project_updates WHERE {NORMALISED_STATUS_EXPR} IS NOT NULL GROUP BY project_id
)
SELECT source_id AS original_source_id, coalesce(current_id, source_id) AS source_id,
       number_of_people_served, project_id, improvement,
       coalesce(status, source_status) AS source_status
FROM (SELECT DISTINCT * FROM water_source)
LEFT JOIN outcomes USING (source_id)
LEFT JOIN project_progress USING (source_id)
LEFT JOIN reported USING (project_id)
WHERE step IS NULL OR current_id IS NOT NULL
"""
