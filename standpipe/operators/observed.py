"""Collect row counts during a write, so that validation does not need a second scan."""

from collections.abc import Hashable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, count_if

from standpipe.session import bind_to_session, clone_session


class ObservedCounts:
    """Counts the rows matching each condition during the first action on `self.rows`."""

    def __init__(self, df: DataFrame, conditions: Mapping[Hashable, Column]):
        self._names = list(conditions)
        self._observation = Observation()
        counts = array(*map(count_if, conditions.values()))
        self.rows = df.observe(self._observation, counts.alias("counts"))

    def counts(self) -> dict[Hashable, int]:
        """Return the count per condition. Blocks until the action finishes, so start it first."""
        return dict(zip(self._names, self._observation.get["counts"], strict=True))


def with_isolated_session(df: DataFrame) -> DataFrame:
    """Bind `df` to a cloned session, for use with one or more `ObservedCounts`.

    In Spark 4.1, a session that has run an observation can no longer apply a newly fitted MLlib
    model. Cloning keeps the caller's session unaffected.
    """
    return bind_to_session(df, clone_session(df.sparkSession))
