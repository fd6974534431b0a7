"""A versioned commit log that tracks the active data folders under a path.

Data is always written to a new folder and becomes visible only when a commit lists it as ``live``,
so readers never see partial writes from a failed job. Each path supports one writer at a time.
"""

import json
import re
import uuid

from pyspark.sql import SparkSession

from tallyhouse.sources.files import Folder

_DATA_FOLDER_PATTERN = re.compile(r"v([0-9]{6,})-[0-9a-f]{8}")


def generate_folder_name(version: int) -> str:
    """Generate a unique data folder name for ``version`` to avoid collisions with failed writes."""
    return f"v{version:06d}-{uuid.uuid4().hex[:8]}"


class CommitLog:
    """The commit log for a single path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.folder = Folder(spark, path)

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and its commit record, or ``(0, {})`` if the log is empty."""
        filename = self.folder.last_match("_commits/*.json")
        if filename is None:
            return 0, {}
        record = json.loads(self.folder.read_text(f"_commits/{filename}"))
        return int(filename.removesuffix(".json")), record

    def commit(self, version: int, record: dict) -> None:
        """Write a commit record, or raise if another writer already committed ``version``."""
        if not self.folder.create_text(
            f"_commits/{version:012d}.json", json.dumps(record)
        ):
            raise RuntimeError(f"Another writer made commit {version} in {self.path}")

    def obsolete(self) -> list[str]:
        """List the superseded and abandoned data folders that are safe to delete.

        In-progress writes have a higher version than the latest commit and are excluded.
        """
        version, record = self.latest()
        matches = [
            _DATA_FOLDER_PATTERN.fullmatch(name) for name in self.folder.subfolders()
        ]
        candidates = {
            match[0] for match in matches if match and int(match[1]) <= version
        }
        return [
            f"{self.path}/{name}"
            for name in sorted(candidates - set(record.get("live", [])))
        ]
