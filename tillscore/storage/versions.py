"""Atomically replace a directory's contents by versioning them, without deleting anything."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from tillscore.storage import files

_VERSION_PREFIX = "version="
_COMMIT_FILE = "_commit.json"


class VersionedFolder:
    """A directory in which every write goes to a new `version=N` subdirectory.

    A version is committed once its commit file exists, and the highest committed version is
    current. If a job fails mid-write, readers therefore still see the previous version. Concurrent
    writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path

    def versions(self) -> list[str]:
        """List all version names, newest first, including uncommitted ones."""
        return sorted(
            files.list_names(self._spark, self.path, _VERSION_PREFIX),
            key=_parse_version_number,
            reverse=True,
        )

    def next_version(self) -> str:
        """Return the next version name, skipping any used by failed attempts."""
        return f"{_VERSION_PREFIX}{max(map(_parse_version_number, self.versions()), default=0) + 1}"

    def commit(self, version: str, **metadata) -> None:
        """Commit a written version as current, storing `metadata` for readers."""
        payload = json.dumps({"version": version, **metadata})
        files.create_text_atomically(
            self._spark, f"{self.path}/{version}/{_COMMIT_FILE}", payload
        )

    def current(self) -> dict:
        """Return the current version's name and metadata, or `{}` if nothing is committed."""
        for version in self.versions():
            commit_file = f"{self.path}/{version}/{_COMMIT_FILE}"
            if files.exists(self._spark, commit_file):
                return json.loads(files.read_text(self._spark, commit_file))
        return {}

    def superseded(self) -> list[str]:
        """Return the paths of older versions not referenced by the current commit's `folders`.

        They can be expired once all readers that started before the last commit have finished.
        """
        commit = self.current()
        referenced = {folder.partition("/")[0] for folder in commit.get("folders", [])}
        return [
            f"{self.path}/{version}"
            for version in self.versions()
            if commit
            and _parse_version_number(version)
            < _parse_version_number(commit["version"])
            and version not in referenced
        ]


def _parse_version_number(version: str) -> int:
    return int(version.removeprefix(_VERSION_PREFIX))
