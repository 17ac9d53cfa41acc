"""View definitions saved in an output folder.

Each definition is stored as a commit marker, like a table's (see `commits`), so it is written
atomically and earlier definitions remain as the view's history:

    _views/<name>/_commits/00000002.save..json
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from standpipe.sources.commits import Commit, CommitLog
from standpipe.sources.files import SharedPath

_SAVE, _DROP = "save", "drop"


class View(NamedTuple):
    """A query over the tables in the folder where it is saved, falling back to `input_folders`."""

    query: str
    input_folders: Sequence[str] = ()


class SavedViews:
    """The saved views of a folder. Names are case-insensitive, as in SQL."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = f"{str(folder).rstrip('/')}/_views"

    def names(self) -> list[str]:
        """Return the lowercase names of the saved views."""
        return [
            name
            for name in SharedPath(self._spark, self._folder).names()
            if self.get(name)
        ]

    def get(self, name: str) -> View | None:
        """Return the view's current definition, or None if it has none."""
        commit_log = self._commits(name)
        latest = commit_log.last()
        return (
            View(**commit_log.read(latest))
            if latest and latest.action == _SAVE
            else None
        )

    def put(self, name: str, view: View | None) -> None:
        """Save the view's definition without validating it. Pass None to drop the view."""
        commit_log = self._commits(name)
        latest = commit_log.last()
        commit = Commit(
            latest.number + 1 if latest else 1, _SAVE if view else _DROP, ""
        )
        commit_log.add(commit, view._asdict() if view else {})

    def _commits(self, name: str) -> CommitLog:
        return CommitLog(self._spark, f"{self._folder}/{name.lower()}")
