"""SQL access to the survey data for analysts, through named tables and persistent views.

A query can reference the input tables, stored tables and saved views in a list of folders. Names in
later folders shadow earlier ones, so a cleaned table can override the raw one. Saved views are not
materialised: only the query and folders are stored, and each read uses the current tables.
"""

import logging
import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from standpipe.operators import access, audit
from standpipe.session import clone_session
from standpipe.sources.catalog import publish_view
from standpipe.sources.files import SharedPath
from standpipe.sources.inputs import AUDIT_TABLES, SITE_TABLES, Inputs
from standpipe.sources.outputs import FolderInUseError, Outputs
from standpipe.sources.saved_views import SavedViews, View
from standpipe.sources.schemas import SCHEMAS, SchemaError

# Maps each standard view to the operator that builds it and that operator's input tables.
_STANDARD_VIEWS = {
    "incorrect_records": (audit.incorrect_records, AUDIT_TABLES),
    "combined_analysis_table": (access.combined_analysis, SITE_TABLES),
}

# First visits joined to their locations, and per-town progress and queue times derived from them.
FIRST_VISIT_VIEWS = {
    "placed_first_visits": """
        SELECT visit.record_id, location_id, visit.source_id, visit.time_of_record,
               visit.visit_count, visit.time_in_queue, visit.assigned_employee_id,
               place.address, place.province_name, place.town_name, place.location_type
        FROM visits AS visit JOIN locations AS place USING (location_id)
        WHERE visit.visit_count = 1""",
    "town_first_visits": """
        SELECT province_name, town_name, count(*) AS n_first_visits,
               avg(nullif(time_in_queue, 0)) AS avg_queue_time, max(time_of_record) AS last_visit
        FROM placed_first_visits
        GROUP BY province_name, town_name""",
}

_log = logging.getLogger(__name__)


class NameResolver:
    """Resolves lower-case names to the lazily loaded `tables` and `views` in a list of folders.

    `opening` holds the (folder, name) of each saved view being resolved, for cycle detection.
    """

    def __init__(
        self,
        spark: SparkSession,
        folders: Sequence[str],
        opening: Sequence[tuple[str, str]] = (),
    ):
        self._spark, self._opening = spark, opening
        self.tables: dict[str, Callable[[], DataFrame]] = {}
        self.views: dict[str, Callable[[], DataFrame]] = {}
        for folder in (SharedPath(spark, str(folder)).uri() for folder in folders):
            for name in SavedViews(spark, folder).names():
                self.tables.pop(name, None)
                self.views[name] = partial(self._saved_view, folder, name)
            inputs, outputs = Inputs(spark, folder, check_every_file=True), Outputs(
                spark, folder
            )
            self.tables |= {
                name.lower(): outputs.table(name).read for name in outputs.names()
            }
            input_tables = filter(inputs.has_files, SCHEMAS)
            self.tables |= {
                name: partial(getattr, inputs, name) for name in input_tables
            }
        for name, (_, required_tables) in _STANDARD_VIEWS.items():
            if self.tables.keys() >= set(required_tables):
                self.views.setdefault(name, partial(self._standard_view, name))

    def query(self, query: str) -> DataFrame:
        """Run a query and return its result. Other statement types are rejected.

        Every table or view whose name appears as a word in the query is registered, and Spark
        resolves the actual references. A load failure is only raised if the query reads that name.
        """
        registered, errors = self.publish(set(re.findall(r"\w+", query.lower())))
        try:
            return self._spark.sql(f"SELECT * FROM (\n{query.strip().rstrip(';')}\n)")
        except AnalysisException as error:
            missing_relation = (error.getMessageParameters() or {}).get(
                "relationName", ""
            )
            raise errors.get(missing_relation.strip("`").lower(), error) from None
        finally:
            for name in registered:
                self._spark.catalog.dropTempView(name)

    def publish(
        self, only: set[str] | None = None
    ) -> tuple[list[str], dict[str, Exception]]:
        """Register tables and views as temp views. Return the registered names and load errors."""
        loaded, errors = {}, {}
        for name, loader in (self.views | self.tables).items():
            if only is None or name in only:
                try:
                    loaded[name] = loader()
                except (SchemaError, AnalysisException) as error:
                    errors[name] = error
        for name, df in loaded.items():
            publish_view(df, name)
        return sorted(loaded), errors

    def _saved_view(self, folder: str, name: str) -> DataFrame:
        view = SavedViews(self._spark, folder).get(name)
        return _evaluate_view(self._spark, folder, name, view, self._opening)

    def _standard_view(self, name: str) -> DataFrame:
        build_view, required_tables = _STANDARD_VIEWS[name]
        return build_view(*(self.tables[table]() for table in required_tables))


def _evaluate_view(
    spark: SparkSession,
    folder: str,
    name: str,
    view: View,
    opening: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    stack = [*opening, (folder, name)]
    if (folder, name) in opening:
        raise SchemaError(
            f"a view depends on itself: {' -> '.join(view_name for _, view_name in stack)}"
        )
    return NameResolver(spark, [*view.input_folders, folder], stack).query(view.query)


def register_folder_views(spark: SparkSession, *folders: str) -> list[str]:
    """Register all tables and views in the folders as temp views, and return their names.

    Any that fail to load, such as a view on a dropped column, are skipped with a warning.
    """
    names, errors = NameResolver(spark, folders).publish()
    for name, error in errors.items():
        _log.warning("left out %s: %s", name, error)
    return names


def run_query(spark: SparkSession, query: str, *folders: str) -> DataFrame:
    """Run a query over the folders without affecting the caller's temp views."""
    return NameResolver(clone_session(spark), folders).query(query)


def read_view(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Evaluate a view saved in the folder against the current data."""
    return run_query(spark, f"SELECT * FROM `{validate_name(name)}`", folder)


def save_view(
    spark: SparkSession,
    folder: str,
    name: str,
    query: str,
    *input_dirs: str,
    replace: bool = False,
) -> DataFrame:
    """Save a query over `folder` and any `input_dirs` as a view, and return its result.

    Nothing is saved if the name belongs to a table, or to a view when `replace` is false, or if the
    query has an unknown table or column, duplicate column names or a circular dependency.
    """
    session = clone_session(spark)
    name = validate_name(name).lower()
    folder, *input_dirs = (
        SharedPath(spark, str(path)).uri() for path in (folder, *input_dirs)
    )
    resolver = NameResolver(session, [*input_dirs, folder])
    if name in resolver.tables or (name in resolver.views and not replace):
        kind = "table" if name in resolver.tables else "view"
        raise FolderInUseError(f"there is a {kind} named {name} already")
    view = View(query, [path for path in input_dirs if path != folder])
    df = _evaluate_view(session, folder, name, view)
    if len({column.lower() for column in df.columns}) < len(df.columns):
        raise SchemaError(f"a view's columns need different names, unlike {df.columns}")
    SavedViews(spark, folder).put(name, view)
    return df


def drop_view(spark: SparkSession, folder: str, name: str) -> None:
    """Drop a saved view. Dependent views fail until the name is defined again."""
    view_store = SavedViews(spark, folder)
    if not view_store.get(validate_name(name)):
        raise SchemaError(f"no view named {name} is saved in {folder}")
    view_store.put(name, None)


def validate_name(name: str) -> str:
    """Return `name` if it is a valid table or view name, otherwise raise `SchemaError`."""
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise SchemaError(
            f"{name!r} can't be a name: use letters, digits and inner underscores"
        )
    return name


def saved_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str | None = None,
    query: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Save a query as a persistent view called `name`, which is re-evaluated on every read.

    The query can reference the input tables and the output folder's tables and views. An existing
    view name is rejected unless `replace` is set. If `name` and `query` are omitted, create
    `placed_first_visits` and `town_first_visits` if they are missing, and return the latter.
    """
    folder = Outputs(spark, output_dir).folder
    if (name is None) != (query is None):
        raise SchemaError("a view needs both a name and a query")
    if name is not None:
        return save_view(spark, folder, name, query, data_dir, replace=replace)
    for name, query in FIRST_VISIT_VIEWS.items():
        if replace or not SavedViews(spark, folder).get(name):
            save_view(spark, folder, name, query, data_dir, replace=replace)
    return read_view(spark, folder, "town_first_visits")


SAVED_VIEWS_SQL = """
SELECT province_name, town_name, count(*) AS n_first_visits,
       avg(time_in_queue) FILTER (time_in_queue <> 0) AS avg_queue_time,
       max(time_of_record) AS last_visit
FROM visits JOIN locations USING (location_id) WHERE visit_count = 1 GROUP BY ALL
"""
