"""Read Parquet files into a declared schema, regardless of their physical types.

Writers may store nullable integers as doubles with NaN, encode IDs and dates as numbers, leave
all-null columns untyped, use nanosecond timestamps, and flatten nested names with dots. Files are
grouped by how they store the declared columns and by partition directory structure. Each group is
one scan, so no file is read with an incompatible physical schema (``layout``).
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from functools import cache, reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from railgauge.errors import UnreadableFileError
from railgauge.sources.footers import ALL_NULL, NANOSECONDS, DataFile

FILE_URI_COLUMN = "_file_uri"
READ_FAILURES = (UnreadableFileError, PySparkException, Py4JJavaError)

_FLOAT_TYPES = ("float", "double")
_NUMERIC_TYPES = ("int", "bigint", *_FLOAT_TYPES)
# Markers in Spark error messages for a corrupt file, an unsupported cast and an invalid value.
_DATA_ERRORS = ("[FAILED_READ_FILE", "[DATATYPE_MISMATCH.CAST", "SQLSTATE: 22")


class Fault(NamedTuple):
    """An input error, with a machine-readable reason code and a human-readable message."""

    reason: str
    message: str


class _ColumnMapping(NamedTuple):
    """A mapping from a declared column to its physical name and type in a group of files."""

    name: str
    kind: str
    stored_name: str
    stored_kind: str

    @property
    def is_as_declared(self) -> bool:
        may_contain_nan = self.kind in _FLOAT_TYPES
        return (self.name, self.kind) == (
            self.stored_name,
            self.stored_kind,
        ) and not may_contain_nan

    @property
    def field(self) -> str:
        read_type = {NANOSECONDS: "bigint", ALL_NULL: "int"}.get(
            self.stored_kind, self.stored_kind
        )
        if read_type.startswith("timestamp"):
            read_type = "timestamp" if self.kind == "timestamp" else "timestamp_ntz"
        return f"`{self.stored_name}` {read_type}"

    @property
    def expression(self) -> str:
        expr = f"`{self.stored_name}`"
        if self.stored_kind == ALL_NULL:
            expr = "NULL"
        elif self.stored_kind in _FLOAT_TYPES:
            expr = f"nanvl({expr}, NULL)"
        elif self.stored_kind == NANOSECONDS:
            is_tz_aware = self.kind == "timestamp"
            epoch = (
                "timestamp_micros(0)"
                if is_tz_aware
                else "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
            )
            expr = f"timestampadd(MICROSECOND, ({expr} - pmod({expr}, 1000)) DIV 1000, {epoch})"
        return f"CAST({self._as_meant(expr)} AS {self.kind}) AS `{self.name}`"

    def _as_meant(self, expr: str) -> str:
        """Convert where a plain cast is not enough: dates to or from yyyyMMdd, and ID 7.0 to "7"."""
        if self.kind == "date" and self.stored_kind in _NUMERIC_TYPES:
            return f"to_date(string(bigint({expr})), 'yyyyMMdd')"
        if self.kind in _NUMERIC_TYPES and self.stored_kind == "date":
            return f"year({expr}) * 10000 + month({expr}) * 100 + day({expr})"
        if self.kind == "string" and self.stored_kind in _FLOAT_TYPES:
            bigint_expr = f"try_cast({expr} AS bigint)"
            return f"if({bigint_expr} = {expr}, string({bigint_expr}), string({expr}))"
        return expr


@cache
def declared_types(schema: str) -> dict[str, str]:
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }


def _parse_stored_columns(layout: str) -> dict[str, tuple[str, str]]:
    """Return a layout's (name, type) pairs, keyed by lowercase name with ``.`` replaced by ``_``."""
    return {
        column[0].replace(".", "_").lower(): column
        for column in json.loads(layout).items()
    }


@cache
def _build_column_mappings(layout: str, schema: str) -> tuple[_ColumnMapping, ...]:
    stored_columns = _parse_stored_columns(layout)
    return tuple(
        _ColumnMapping(*column, *stored_columns.get(column[0], column))
        for column in declared_types(schema).items()
    )


def find_drifted_columns(layout: str, schema: str) -> list[str]:
    """Return the columns whose physical type differs from the declared type."""
    return [
        mapping.name
        for mapping in _build_column_mappings(layout, schema)
        if mapping.stored_kind != mapping.kind
    ]


def find_file_fault(file: DataFile, required_columns: Collection[str]) -> Fault | None:
    """Return an inspected file's fault, if any. A ``NAME=VALUE`` directory counts as a column."""
    if file.fault:
        return Fault("unreadable", file.fault)
    absent_from_file = (
        set(required_columns).difference(_parse_stored_columns(file.layout))
        if file.rows
        else ()
    )
    if missing_columns := sorted(
        name for name in absent_from_file if f"/{name}=" not in file.path
    ):
        return Fault(
            "missing_column", f"{file.path} lacks {', '.join(missing_columns)}."
        )
    return None


def fault_from_exception(exc: Exception) -> Fault | None:
    """Return a fault if a bad file or value caused ``exc``, or None for e.g. a cluster failure."""
    if isinstance(exc, UnreadableFileError):
        return Fault("unreadable", str(exc))
    for line in str(exc).splitlines():
        if any(marker in line for marker in _DATA_ERRORS):
            return Fault("unreadable", line)
    return None


def matches_file_uri(uri_column: str) -> Column:
    """Build an equality join condition between ``FILE_URI_COLUMN`` and ``uri_column``.

    Looking up a full URI for every row is slow, so the join key is its hash. The strings are
    compared with ``between``, which Spark does not add to the join key.
    """
    left = col(FILE_URI_COLUMN)
    right = col(uri_column)
    return (xxhash64(left) == xxhash64(right)) & left.between(right, right)


def without_globbing(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _get_partition_structure(path: str) -> str:
    """Return the path through its last ``NAME=VALUE`` directory, with partition values removed.

    Spark infers one set of partition columns per scan, so each structure needs its own scan.
    """
    prefix_match = re.match(r".*=[^/]*/", path)
    return re.sub("=[^/]*", "=", prefix_match[0]) if prefix_match else ""


def _scan(
    spark: SparkSession,
    mappings: Sequence[_ColumnMapping],
    paths: Iterable[str],
    base_path: str | None,
    with_uri: bool,
) -> DataFrame:
    reader = spark.read.schema(", ".join(mapping.field for mapping in mappings))
    if base_path:
        reader = reader.option("basePath", base_path)
    raw_df = reader.parquet(*map(without_globbing, sorted(paths)))
    if (
        not base_path
        and not with_uri
        and all(mapping.is_as_declared for mapping in mappings)
    ):
        return raw_df
    uri_exprs = [f"_metadata.file_path AS {FILE_URI_COLUMN}"] if with_uri else []
    return raw_df.selectExpr(*[mapping.expression for mapping in mappings], *uri_exprs)


def read_paths(
    spark: SparkSession,
    path_layouts: Iterable[tuple[str, str]],
    schema: str,
    base_path: str | None = None,
    with_uri: bool = False,
) -> DataFrame:
    """Read deduplicated (path, layout) pairs into ``schema``. Directory paths must end in ``/``.

    NaN values and missing columns become null, and undeclared columns are ignored.
    ``NAME=VALUE`` directories under ``base_path`` become partition columns.
    ``with_uri`` adds ``FILE_URI_COLUMN``.
    """
    scan_groups: dict[tuple[tuple[_ColumnMapping, ...], str], set[str]] = defaultdict(
        set
    )
    for path, layout in path_layouts:
        scan_groups[
            _build_column_mappings(layout, schema),
            _get_partition_structure(path) if base_path else "",
        ].add(path)
    if not scan_groups:
        return spark.createDataFrame(
            [], schema + f", {FILE_URI_COLUMN} string" * with_uri
        ).limit(0)
    scans = [
        _scan(spark, mappings, paths, base_path, with_uri)
        for (mappings, _), paths in scan_groups.items()
    ]
    return reduce(DataFrame.union, scans)


def read_inspected_files(
    spark: SparkSession,
    files: Iterable[DataFile],
    schema: str,
    base_path: str | None = None,
    with_uri: bool = False,
) -> DataFrame:
    """Read inspected files with ``read_paths``, skipping those with no rows or no columns."""
    path_layouts = ((file.path, file.layout) for file in files if file.rows)
    return read_paths(spark, path_layouts, schema, base_path, with_uri)
