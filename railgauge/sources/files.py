"""Hadoop FileSystem operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from typing import Any

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from railgauge.errors import UnreadableFileError
from railgauge.sources.footers import DataFile, inspect_footer


@contextmanager
def _wrap_open_errors(path: str) -> Iterator[None]:
    try:
        yield
    except (Py4JJavaError, PySparkException) as exc:
        raise UnreadableFileError(f"Cannot open {path}.") from exc


def _is_hidden(name: str) -> bool:
    return name.startswith((".", "_")) and "=" not in name


def _has_colon(path: str) -> bool:
    return ":" in path.rpartition("/")[2]


class FileSystemClient:
    """Lists and moves files, resolving the file system from each path."""

    def __init__(self, spark: SparkSession) -> None:
        sc = spark.sparkContext
        self._gateway = sc._gateway
        self._api = getattr(sc._jvm, "org.apache.hadoop.fs")
        self._path = self._api.Path
        self._conf = sc._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isDirectory(hadoop_path)

    def total_bytes(self, path: str) -> int:
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def in_full(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._locate(path)[1].toString()

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to ``folder``."""
        fs, glob = self._locate(f"{folder}/{pattern}")
        paths = self._paths_of(fs.globStatus(glob))
        depth = pattern.count("/") + 1
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries."""
        fs, hadoop_path = self._locate(folder)
        paths = self._paths_of(fs.listStatus(hadoop_path))
        return sorted(path.rpartition("/")[2] for path in paths)

    def data_files(self, path: str) -> Iterator[DataFile]:
        """Recursively yield the non-hidden files at or under ``path``, if it exists."""
        with _wrap_open_errors(path):
            fs, hadoop_path = self._locate(path)
            pending = [hadoop_path] if fs.exists(hadoop_path) else []
            while pending:
                entries = fs.listStatusIterator(pending.pop())
                while entries.hasNext():
                    status = entries.next()
                    entry_path = status.getPath().toString()
                    if _is_hidden(entry_path.rpartition("/")[2]):
                        continue
                    if status.isDirectory():
                        pending.append(status.getPath())
                    else:
                        uri = self._path(entry_path).toUri().toString()
                        yield DataFile(
                            entry_path,
                            uri,
                            status.getLen(),
                            status.getModificationTime(),
                        )

    def inspect(self, file: DataFile) -> DataFile:
        """Return the file with its footer metadata, or with ``fault`` set if it is unreadable."""
        try:
            return inspect_footer(file, self._tail)
        except UnreadableFileError as exc:
            return file._replace(fault=str(exc))

    def whole_files(self, path: str) -> list[DataFile]:
        """Return the inspected ``data_files``, raising if there are none or any is unreadable."""
        files = [self.inspect(file) for file in self.data_files(path)]
        faults = (
            [file.fault for file in files]
            if files
            else [f"There is no file at {path}."]
        )
        if any(faults):
            raise UnreadableFileError(" ".join(filter(None, faults)))
        return files

    def read_text(self, path: str) -> str:
        """Read a small file as text."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode(errors="replace")

    def create(self, path: str, text: str) -> None:
        """Write a small file non-atomically. Only use for paths that have no readers yet."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(text.encode())

    def write_text(self, path: str, text: str) -> None:
        """Write a small file, replacing any existing one with a single rename."""
        with self.staging_folder(path.rpartition("/")[0]) as staging_path:
            self.create(f"{staging_path}/text", text)
            self.move(f"{staging_path}/text", path)

    def read_note(self, path: str) -> dict[str, Any]:
        """Read JSON metadata written by ``write_note``, or return an empty dict if missing."""
        return json.loads(self.read_text(path)) if self.exists(path) else {}

    def write_note(self, path: str, metadata: Mapping[str, Any]) -> None:
        """Write a small JSON metadata file."""
        self.write_text(path, json.dumps(metadata))

    def move(self, source: str, target: str) -> None:
        """Move a file, overwriting any existing target. Atomic if the file system supports it."""
        (fs, source_path), (_, target_path) = self._locate(source), self._locate(target)
        fs.mkdirs(target_path.getParent())
        rename_overwrites = _has_colon(target) and fs.getUri().getScheme() == "file"
        if fs.exists(target_path) and not rename_overwrites:
            options = self._gateway.new_array(self._api.Options.Rename, 1)
            options[0] = self._api.Options.Rename.OVERWRITE
            file_context = self._api.FileContext.getFileContext(fs.getUri(), self._conf)
            file_context.rename(source_path, target_path, options)
        elif not fs.rename(source_path, target_path):
            raise OSError(f"Cannot move {source} to {target}.")

    def claim(self, staging: str, target: str) -> None:
        """Rename a ``staging_folder`` to ``target``, unless the target already exists.

        A concurrently created target is preserved, but the staging folder may end up inside it as
        a hidden subfolder.
        """
        (fs, source_path), (_, target_path) = self._locate(staging), self._locate(
            target
        )
        if not fs.exists(target_path):
            fs.rename(source_path, target_path)
        if not fs.exists(target_path):
            raise OSError(f"Cannot move {staging} to {target}.")

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique hidden folder to stage files for ``move``, and delete it afterwards."""
        folder = f"{parent}/_staging-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(folder)
        try:
            yield folder
        finally:
            fs.delete(hadoop_path, True)

    @contextmanager
    def session_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a unique folder to write in the ``with`` block; delete it on application exit."""
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(folder)
        try:
            yield folder
        finally:
            fs.deleteOnExit(hadoop_path)

    def _tail(self, file: DataFile, length: int) -> bytes:
        with _wrap_open_errors(file.path):
            fs, hadoop_path = self._locate(file.path)
            with closing(fs.open(hadoop_path)) as stream:
                if file.size > length:
                    stream.seek(file.size - length)
                return bytes(stream.readAllBytes())

    def _paths_of(self, statuses: JavaObject | None) -> list[str]:
        """Fetch the paths from the JVM as one string to avoid several Py4J calls per path."""
        if not statuses:
            return []
        paths = self._api.FileUtil.stat2Paths(statuses)
        return (
            self._gateway.jvm.scala.Predef.genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a path."""
        hadoop_path = self._path(path)
        fs = hadoop_path.getFileSystem(self._conf)
        # Hadoop cannot build a checksum file path for a file name that contains a colon.
        if _has_colon(path) and is_instance_of(
            self._gateway, fs, self._api.ChecksumFileSystem
        ):
            fs = fs.getRawFileSystem()
        return fs, fs.makeQualified(hadoop_path)
