"""Commit log for stored tables. A write becomes visible once its marker file exists.

Commits are numbered consecutively from 1. Each marker holds the full table state as of its commit,
so readers only need the latest one. Markers are grouped into folders (pages) of 100, and the last
page is found by binary search, so opening a table costs about the same at any history length.

    <table>/_commits/00000007.append.<batch>.json
    <table>/_commits-12/00001234.replace.<batch>.json
    <table>/_batches/of-<batch>/<marker name of an attempt to commit the batch>
"""

import json
from bisect import bisect_left
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from standpipe.sources.files import SharedPath

MARKERS_PER_FOLDER = 100


class Commit(NamedTuple):
    """Commit metadata encoded in a marker's file name."""

    number: int
    action: str
    batch: str

    @classmethod
    def from_marker(cls, name: str) -> "Commit":
        number, action, batch_id = name.removesuffix(".json").split(".", 2)
        return cls(int(number), action, unquote(batch_id))

    def marker(self) -> str:
        return f"{self.number:08d}.{self.action}.{quote(self.batch, safe='')}.json"


class CommitLog:
    """The commit log of a single table."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def last(self) -> Commit | None:
        """Return the latest commit, or None if the log is empty."""
        page = self._last_page()
        # An interrupted write may have left the last page without a marker.
        commits = self._listed(page) or (self._listed(page - 1) if page else [])
        return commits[-1] if commits else None

    def history(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [
            commit
            for page in range(self._last_page() + 1)
            for commit in self._listed(page)
        ]

    def has(self, batch_id: str) -> bool:
        """Return whether the batch has been committed."""
        attempts = _list_commits(SharedPath(self._spark, self._attempts(batch_id)))
        return any(self._marker(commit).exists() for commit in attempts)

    def read(self, commit: Commit) -> dict:
        """Return the parsed contents of the commit's marker file."""
        return json.loads(self._marker(commit).read_text())

    def add(self, commit: Commit, metadata: dict) -> None:
        """Write the marker file, which makes the commit visible."""
        if commit.batch:
            attempt = SharedPath(
                self._spark, f"{self._attempts(commit.batch)}/{commit.marker()}"
            )
            if not attempt.exists():
                attempt.write_text("")
        self._marker(commit).write_text(json.dumps(metadata))

    def _last_page(self) -> int:
        def is_missing(page: int) -> bool:
            return not SharedPath(self._spark, self._page(page)).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _listed(self, page: int) -> list[Commit]:
        return _list_commits(SharedPath(self._spark, self._page(page)))

    def _page(self, page: int) -> str:
        return f"{self._folder}/_commits-{page}" if page else f"{self._folder}/_commits"

    def _attempts(self, batch_id: str) -> str:
        return f"{self._folder}/_batches/of-{quote(batch_id, safe='')}"

    def _marker(self, commit: Commit) -> SharedPath:
        page_dir = self._page(commit.number // MARKERS_PER_FOLDER)
        return SharedPath(self._spark, f"{page_dir}/{commit.marker()}")


def _list_commits(folder: SharedPath) -> list[Commit]:
    return [
        Commit.from_marker(name) for name in folder.names() if name.endswith(".json")
    ]
