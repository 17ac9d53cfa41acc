"""The repair tracker persisted in an output folder, and the state tables it is derived from.

Progress reports and source ID changes can arrive late, so they aren't applied to the tracker in
place. They are merged idempotently into the state tables below, and `project_progress` is then
recomputed. The result is therefore independent of run order and arrival order.

    ordered_projects     every project as originally entered, with its original survey source ID
    latest_reports       the latest reported value and its timestamp, per project and column
    source_id_chains     every source ID rename and deletion so far, with its resolved outcome
"""

from pyspark.sql import DataFrame

from standpipe.operators import lineage, tracker
from standpipe.operators.shaping import union_by_name
from standpipe.operators.skew import skew_semi_join, skew_anti_join
from standpipe.parallel import run_in_parallel
from standpipe.sources.inputs import Inputs
from standpipe.sources.outputs import FolderInUseError, TableLayout, Outputs
from standpipe.sources.schemas import SCHEMAS
from standpipe.sources.scratch import working_tables
from standpipe.streaming.chains import ChainIndex

_INPUT_TRACKER_BATCH = "input tracker"


class StoredTracker:
    """The tracker stored in `folder`. Falls back to the input's `project_progress` if absent."""

    def __init__(self, inputs: Inputs, folder: str | None):
        self._inputs = inputs
        self.outputs = Outputs(inputs.spark, folder)
        self._present = self.outputs.table("project_progress")
        self._ordered = self.outputs.table("ordered_projects")
        self._reports = self.outputs.table("latest_reports")
        self._chains = _chains(self.outputs)

    def declare(self) -> None:
        """Create `project_progress` with its declared ten-column schema if it doesn't exist."""
        self._present.create(TableLayout(SCHEMAS["project_progress"]))

    def start_empty(self) -> None:
        """Initialize an empty tracker, unless the folder already has one."""
        self.declare()
        if self._present.data_folders() and not self._ordered.exists():
            self._ordered.replace(self._present.read(), _INPUT_TRACKER_BATCH)
        self._ordered.create(TableLayout(SCHEMAS["project_progress"]))

    def start_from_input(self, insist: bool = False) -> None:
        """Initialize the tracker from the input's projects, unless the folder already has one.

        With `insist`, raise `FolderInUseError` if the tracker was initialized empty and the input
        has projects: the tracker lacks them and has assigned their IDs to other projects.
        """
        inputs = self._inputs
        if not self._ordered.exists():
            self._ordered.replace(self._projects(), _INPUT_TRACKER_BATCH)
        elif insist and not self._ordered.has_batch(_INPUT_TRACKER_BATCH):
            has_separate_tracker = inputs.folder != self.outputs.folder and inputs.has(
                "project_progress"
            )
            if has_separate_tracker and not inputs.project_progress.isEmpty():
                raise FolderInUseError(
                    f"the tracker in {self.outputs.folder} was started empty, and can't take in"
                    f" the projects of {inputs.folder}; choose another output folder"
                )

    def known_work(self) -> DataFrame:
        """Return each project's ID and improvement under its original and current source IDs."""
        projects = self._ordered.read().select("project_id", "source_id", "improvement")
        return (
            union_by_name(projects, self._under_present_ids(projects))
            if self._chains.exists()
            else projects
        )

    def add_projects(
        self, projects: DataFrame, sources: DataFrame | None = None
    ) -> None:
        """Append new projects, aborting if any written row violates a row-level constraint.

        If `sources` is given, also validate the projects' primary and foreign keys.
        """
        existing, (observed, check_constraints) = (
            self._ordered.read(),
            tracker.observe_constraints(projects),
        )

        def validate(written: DataFrame) -> None:
            check_constraints()
            if sources is not None:
                tracker.validate_keys(written, existing, sources)

        self._ordered.append(observed, check=validate)

    @working_tables()
    def take_in(self, entries: DataFrame, sources: DataFrame) -> None:
        """Ingest manually entered projects and quarantine rejected ones in `refused_projects`."""
        accepted, rejected = tracker.project_intake(
            entries, sources, self._ordered.read()
        )
        quarantine = self.outputs.table("refused_projects")
        if quarantine.exists():
            rejected = union_by_name(
                rejected, tracker.carry_over_rejects(quarantine.read(), entries)
            )
        run_in_parallel(
            self.outputs.spark,
            lambda: quarantine.replace(rejected),
            lambda: self.add_projects(accepted, sources),
        )

    def add_reports(self, updates: DataFrame) -> None:
        """Merge engineers' progress reports and quarantine invalid ones in `rejected_updates`.

        If the folder has no tracker, one is initialized from the input's projects in parallel.
        """
        projects = self._projects()
        quarantine = self.outputs.table("rejected_updates")
        rejected = tracker.rejected_updates(updates, projects)
        if quarantine.exists():
            rejected = union_by_name(
                rejected, skew_anti_join(quarantine.read(), updates, "update_id")
            )
        existing_reports = [self._reports.read()] if self._reports.exists() else []
        latest = skew_semi_join(
            tracker.latest_reports(updates, *existing_reports), projects, "project_id"
        )
        run_in_parallel(
            self.outputs.spark,
            self.start_from_input,
            lambda: quarantine.replace(rejected),
            lambda: self._reports.replace(latest),
        )

    def add_changes(self, changes: DataFrame) -> None:
        """Record source ID renames and deletions, re-resolving only the affected chains."""
        self._chains.add(changes)

    def publish(self) -> DataFrame:
        """Recompute `project_progress` from the state tables, write it and read it back."""
        projects = self._ordered.read()
        if self._reports.exists():
            projects = tracker.apply_latest_reports(projects, self._reports.read())
        return self._present.replace(self._under_present_ids(projects))

    def _projects(self) -> DataFrame:
        """Return the projects as originally entered, or the initial projects for a new tracker."""
        if self._ordered.exists():
            return self._ordered.read()
        return load_current_projects(self._inputs, self.outputs.folder)

    def _under_present_ids(self, df: DataFrame) -> DataFrame:
        return remap_source_ids(df, self.outputs.folder)


def load_current_projects(inputs: Inputs, tracker_dir: str | None) -> DataFrame:
    """Load the tracker stored in `tracker_dir`, falling back to the input folder's."""
    return _read_first_available(inputs, tracker_dir, "project_progress")


def ordered_projects(inputs: Inputs, tracker_dir: str | None) -> DataFrame:
    """Return the projects from `load_current_projects` without progress reports applied."""
    projects = _read_first_available(
        inputs, tracker_dir, "ordered_projects", "project_progress"
    )
    return remap_source_ids(projects, tracker_dir)


def remap_source_ids(df: DataFrame, tracker_dir: str | None) -> DataFrame:
    """Apply the source ID renames and deletions recorded in `tracker_dir` to survey rows."""
    if tracker_dir is not None:
        chains = _chains(Outputs(df.sparkSession, tracker_dir))
        if chains.exists():
            return lineage.cascade_source_changes(df, chains.outcomes())
    return df


def is_derived(outputs: Outputs, table: str) -> bool:
    """Return whether the next tracker job on this folder would recompute the table."""
    return table == "project_progress" and outputs.table("ordered_projects").exists()


def _chains(outputs: Outputs) -> ChainIndex:
    return ChainIndex(outputs.table("source_id_chains"))


def _read_first_available(
    inputs: Inputs, tracker_dir: str | None, *table_names: str
) -> DataFrame:
    for name in table_names if tracker_dir is not None else ():
        table = Outputs(inputs.spark, tracker_dir).table(name)
        if table.data_folders():
            return table.read()
    return inputs.project_progress
