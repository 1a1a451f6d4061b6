"""A commit log of numbered version directories, each created atomically."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import SparkSession

from railgauge.sources.files import FileSystemClient


class VersionLog:
    """Immutable versions numbered consecutively from 1, each with metadata and optional extra files.

    A version is staged in a hidden directory and then renamed, which only one writer can do for a
    given number. That makes ``append`` a compare-and-swap wherever directory renames are atomic, as
    on HDFS and POSIX file systems. On object stores without atomic rename, run one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._files = FileSystemClient(spark)
        self._path = path

    def folder(self, version: int) -> str:
        return f"{self._path}/{version:08}"

    def latest(self) -> int:
        """Return the latest version, or 0 if none. Uses binary search to avoid listing the log."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self.folder(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def note(self, version: int) -> dict[str, Any]:
        """Return a version's metadata, or an empty dict for version 0."""
        if not version:
            return {}
        return json.loads(self._files.read_text(f"{self.folder(version)}/note.json"))

    def append(
        self,
        parent_version: int,
        metadata: Mapping[str, Any],
        write_files: Callable[[str], object] | None = None,
    ) -> bool:
        """Try to commit version ``parent_version + 1``; return False if another writer did first.

        ``write_files`` is called with the staging directory to write the version's extra files.
        """
        with self._files.staging_folder(self._path) as staging_dir:
            if write_files:
                write_files(staging_dir)
            writer_id = staging_dir.rpartition("-")[2]
            self._files.create(
                f"{staging_dir}/note.json",
                json.dumps({**metadata, "writer": writer_id}),
            )
            self._files.claim(staging_dir, self.folder(parent_version + 1))
        return self.note(parent_version + 1)["writer"] == writer_id
