"""Atomic commits for stored tables.

Data is always written to new folders and then committed by a small versioned JSON manifest that lists
the table's folders. Partial writes from a failed run are never visible to readers, and a retry cannot
duplicate rows.
"""

import json
from typing import Any

from pyspark.sql import SparkSession

from termweave.errors import ConcurrentWriteError
from termweave.sources.files import FileSystemClient

# Retain recent manifests for concurrent readers that have listed them but not yet read them.
_RETAINED_VERSIONS = 20


class Manifest:
    """The committed state of the table at ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.files = FileSystemClient(spark, root)
        self._folder = f"{root}/_manifest"

    def read(self) -> dict[str, Any]:
        """Return the latest committed state. Its ``version`` is 0 before the first commit."""
        filenames = [
            name for name in self.files.names(self._folder) if name.endswith(".json")
        ]
        return (
            json.loads(self.files.read_text(f"{self._folder}/{filenames[-1]}"))
            if filenames
            else {"version": 0}
        )

    def commit(self, state: dict[str, Any], **changes: Any) -> dict[str, Any]:
        """Commit ``state`` with ``changes`` as the next version. Raise ``ConcurrentWriteError`` on a conflict."""
        version = state["version"] + 1
        new_state = {**state, **changes, "version": version}
        is_latest = self.read()["version"] == state["version"]
        if not (
            is_latest
            and self.files.publish_text(
                self._path(version), json.dumps(new_state, indent=1)
            )
        ):
            raise ConcurrentWriteError(f"{self._folder} was changed by another writer")
        self.files.discard(self._path(version - _RETAINED_VERSIONS))
        return new_state

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"
