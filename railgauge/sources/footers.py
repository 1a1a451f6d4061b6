"""Read row counts and column types from Parquet footers."""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NANOSECONDS, ALL_NULL = "nanoseconds", "void"

_FOOTER_GUESS_BYTES = 8192
# Default Spark type for each Parquet physical type, unless a logical type overrides it.
_PLAIN_TYPES = {
    "BOOLEAN": "boolean",
    "INT32": "int",
    "INT64": "bigint",
    "INT96": "timestamp",
    "FLOAT": "float",
    "DOUBLE": "double",
    "BYTE_ARRAY": "string",
    "FIXED_LEN_BYTE_ARRAY": "binary",
}
# Wider Spark types, keyed by bit width, for unsigned integers that would overflow the signed type.
_UNSIGNED_TYPES = {32: "bigint", 64: "decimal(20, 0)"}


class DataFile(NamedTuple):
    """A file listing entry. Inspection sets either ``rows`` and ``layout``, or ``fault``.

    ``uri`` uses the format Spark's readers report, and ``stamp`` is the modification time in epoch
    milliseconds. ``layout`` is a JSON object mapping each column to its stored type, in file order.
    """

    path: str
    uri: str
    size: int
    stamp: int
    rows: int | None = None
    layout: str | None = None
    fault: str | None = None


DATA_FILE_SCHEMA = pa.schema(
    (name, pa.int64() if name in ("size", "stamp", "rows") else pa.string())
    for name in DataFile._fields
)


def to_arrow_table(files: list[DataFile]) -> pa.Table:
    return pa.Table.from_pylist([file._asdict() for file in files], DATA_FILE_SCHEMA)


def _infer_spark_type(column: pq.ColumnSchema) -> str:
    logical_type = json.loads(column.logical_type.to_json())
    match logical_type["Type"]:
        case "Timestamp" if logical_type["timeUnit"] == NANOSECONDS:
            return NANOSECONDS
        case "Timestamp":
            return "timestamp" if logical_type["isAdjustedToUTC"] else "timestamp_ntz"
        case "Date":
            return "date"
        case "Decimal":
            return f"decimal({column.precision}, {column.scale})"
        case "Int" if not logical_type["isSigned"]:
            return _UNSIGNED_TYPES.get(logical_type["bitWidth"], "int")
        case "Null":
            return ALL_NULL
    return _PLAIN_TYPES[column.physical_type]


def inspect_footer(
    file: DataFile, read_tail: Callable[[DataFile, int], bytes]
) -> DataFile:
    """Parse a file's footer, using ``read_tail(file, n)`` to fetch its last ``n`` bytes."""
    tail_bytes = read_tail(file, _FOOTER_GUESS_BYTES)
    footer_length = int.from_bytes(tail_bytes[-8:-4], "little") + 8
    if tail_bytes.endswith(b"PAR1") and len(tail_bytes) < footer_length <= file.size:
        tail_bytes = read_tail(file, footer_length)
    try:
        metadata = pq.read_metadata(pa.BufferReader(tail_bytes))
    except (pa.ArrowInvalid, OSError):
        return file._replace(fault=f"{file.path} is not a whole Parquet file.")
    columns = map(metadata.schema.column, range(metadata.num_columns))
    layout = {
        column.name: _infer_spark_type(column)
        for column in columns
        if column.name == column.path
    }
    return file._replace(
        rows=metadata.num_rows if layout else 0, layout=json.dumps(layout)
    )


def inspect_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read footers via Arrow file systems. Files that cannot be opened pass through unchanged."""
    resolve_uri = cache(FileSystem.from_uri)

    def read_tail(file: DataFile, length: int) -> bytes:
        parent, _, name = file.uri.rpartition("/")
        fs, folder = resolve_uri(parent)
        with fs.open_input_file(f"{folder}/{unquote(name)}") as stream:
            return stream.read_at(length, max(file.size - length, 0))

    def try_inspect(file: DataFile) -> DataFile:
        try:
            return inspect_footer(file, read_tail)
        except (pa.ArrowException, OSError):
            return file

    for batch in batches:
        yield from to_arrow_table(
            [try_inspect(DataFile(**row)) for row in batch.to_pylist()]
        ).to_batches()
