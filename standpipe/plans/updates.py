"""User-defined updates to stored tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, now, struct

from standpipe.operators.updates import Update, apply_updates, preview_updates
from standpipe.plans.stored_tracker import is_derived
from standpipe.sources.inputs import Inputs
from standpipe.sources.outputs import FolderInUseError, TableLayout, Outputs
from standpipe.sources.schemas import SchemaError
from standpipe.streaming.sinks import append_batch

# Upper-case source ids, and null out queue times that are negative or longer than a day.
VISIT_CORRECTIONS = (
    Update({"source_id": "upper(source_id)"}),
    Update({"time_in_queue": "NULL"}, "time_in_queue < 0 OR time_in_queue > 1440"),
)

_log = logging.getLogger(__name__)


def update_stored_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "visits",
    values: Sequence[str] = (),
    condition: str | None = None,
    preview: bool = False,
) -> DataFrame:
    """Update the rows of a stored table that match a condition, and write the result.

    Each item in `values` has the form "column = expression". The expressions and `condition` are
    row-level Spark SQL. If both are omitted, visits get upper-case source ids and their invalid
    queue times are set to null. A table missing from the output folder is read from the input.
    With `preview`, return the rows that would change with their new values, and write nothing.
    """
    if not values and (table != "visits" or condition is not None):
        raise SchemaError(
            'an update needs values, each written as "column = expression"'
        )
    updates = [Update.from_text(values, condition)] if values else VISIT_CORRECTIONS
    outputs = Outputs(spark, output_dir)
    name, df = _resolve_table(
        Inputs(spark, data_dir, check_every_file=True), outputs, table
    )
    if preview:
        return preview_updates(df, updates)
    return apply_and_store_updates(outputs, name, df, updates)


UPDATE_STORED_TABLE_SQL = """
SELECT * REPLACE (
    upper(source_id) AS source_id,
    if(time_in_queue BETWEEN 0 AND 1440, time_in_queue, NULL) AS time_in_queue
)
FROM visits
"""


def apply_and_store_updates(
    outputs: Outputs, name: str, df: DataFrame, updates: Sequence[Update]
) -> DataFrame:
    """Apply the updates in order and write the result to table `name`, in one pass and one commit.

    Each update's matched and changed row counts are logged and appended to the `update_log` table.
    """
    layout = _layout(outputs, name, df, updates)
    steps = apply_updates(df, updates)
    updated_df = outputs.table(name).replace(
        steps[-1].rows, check=lambda _: [step.counts() for step in steps], layout=layout
    )
    log_entries = []
    for update_no, (update, step) in enumerate(zip(updates, steps, strict=True), 1):
        counts = step.counts()
        _log.info("UPDATE %s %s: %d rows matched, %d changed", name, update, *counts)
        log_entries.append(struct(*map(lit, (name, update_no, str(update), *counts))))
    fields = "table_name string, update_no int, statement string, n_matched long, n_changed long"
    log_cols = inline(array(*log_entries).cast(f"array<struct<{fields}>>"))
    log_df = outputs.spark.range(1, numPartitions=1).select(
        now().alias("updated_at"), log_cols
    )
    append_batch(outputs.table("update_log"), log_df, "")
    return updated_df


def _resolve_table(
    inputs: Inputs, outputs: Outputs, table: str
) -> tuple[str, DataFrame]:
    """Return the table's canonical name and its DataFrame."""
    if name := outputs.namesake(table):
        return name, outputs.table(name).read()
    upstream_outputs = Outputs(inputs.spark, inputs.folder)
    if (name := upstream_outputs.namesake(table)) and not inputs.has_files(name):
        return name, upstream_outputs.table(name).read()
    return table.lower(), inputs.read(table.lower())


def _layout(
    outputs: Outputs, name: str, df: DataFrame, updates: Sequence[Update]
) -> TableLayout:
    """Return the updated table's layout. Raise if the update would be shadowed or overwritten."""
    layout = outputs.table(name).layout() or TableLayout(df.schema)
    if Inputs(outputs.spark, outputs.folder).has_files(name):
        raise FolderInUseError(
            f"the files of {name} in {outputs.folder} would hide the update"
        )
    if layout.upsert_key or is_derived(outputs, name):
        raise FolderInUseError(
            f"another job keeps {name} up to date; update a copy of it"
        )
    # Drop bucketing if the bucket key is updated, since the new values could be skewed.
    updated_columns = {
        column.strip("`").lower() for update in updates for column in update.values
    }
    updates_bucket_key = layout.buckets and layout.buckets.key in updated_columns
    return layout._replace(buckets=None) if updates_bucket_key else layout
