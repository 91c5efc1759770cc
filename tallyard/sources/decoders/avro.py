"""Validate Avro container structure and decode flat records in memory.

Avro's Java library only reads from files and silently skips a truncated block.
"""

import io
import json
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import Any, BinaryIO, NamedTuple

# The Spark type of each primitive Avro type.
SPARK_TYPES = {
    "boolean": "boolean",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "string": "string",
}
_TYPE_PROMOTIONS = {"int": ("bigint", "double"), "float": ("double",)}


class _Container(NamedTuple):
    fields: list[dict]
    codec: str
    # (record count, byte offset, byte size) for each data block.
    blocks: list[tuple[int, int, int]]


def layout_of(file: BinaryIO) -> str:
    """Validate the container structure and return its field names and Avro types as JSON."""
    return json.dumps(
        [{"name": f["name"], "type": f["type"]} for f in _open(file).fields]
    )


def layout_of_body(body: bytes) -> list[tuple[str]]:
    return [(layout_of(io.BytesIO(body)),)]


def find_schema_mismatch(
    declared_types: Mapping[str, str], wanted: Mapping[str, str]
) -> str | None:
    """Return why ``declared_types`` cannot be losslessly cast to ``wanted``, or None if they can."""
    for name, target_type in wanted.items():
        if name not in declared_types:
            return f"the records lack {name}"
        if target_type not in (
            "string",
            declared_types[name],
            *_TYPE_PROMOTIONS.get(declared_types[name], ()),
        ):
            return f"{name} is {declared_types[name]}, not {target_type}"
    return None


def flat_records(
    body: bytes, wanted: Mapping[str, str], required: bool
) -> Iterator[tuple]:
    """Yield each record's number and its ``wanted`` fields.

    A missing field raises ``ValueError`` if ``required`` is set and is null otherwise.
    """
    container = _open(io.BytesIO(body))
    avro_types = {field["name"]: field["type"] for field in container.fields}
    is_flat = all(
        str(branch) in _READERS
        for avro_type in avro_types.values()
        for branch in _union_branches(avro_type)
    )
    if not is_flat or container.codec not in ("null", "deflate"):
        raise ValueError(
            "nested or logical types, and codecs but deflate, are read from folders"
        )
    declared_types = {
        name: _to_spark_type(avro_type) for name, avro_type in avro_types.items()
    }
    if mismatch := find_schema_mismatch(
        declared_types if required else {**wanted, **declared_types}, wanted
    ):
        raise ValueError(mismatch)
    readers = [
        (name, _build_reader(avro_type, wanted.get(name)))
        for name, avro_type in avro_types.items()
    ]
    record_no = 0
    for count, offset, size in container.blocks:
        content = body[offset : offset + size]
        if container.codec == "deflate":
            content = zlib.decompress(content, -zlib.MAX_WBITS)
        block = io.BytesIO(content)
        for record_no in range(record_no + 1, record_no + 1 + count):
            record = {name: read(block) for name, read in readers}
            yield record_no, *map(record.get, wanted)
        if block.read(1):
            raise ValueError("a block is damaged")


def _open(file: BinaryIO) -> _Container:
    """Parse the header and index the data blocks, which must end exactly at EOF."""
    file_size = file.seek(0, io.SEEK_END)
    file.seek(0)

    def read_length() -> int:
        if not 0 <= (length := _read_long(file)) <= file_size - file.tell():
            raise EOFError("the file is cut off")
        return length

    if _read_exact(file, 4) != b"Obj\1":
        raise ValueError("not an Avro container")
    header = {}
    while entry_count := _read_long(file):
        if entry_count < 0:
            read_length()
        header |= {
            file.read(read_length()): file.read(read_length())
            for _ in range(abs(entry_count))
        }
    schema = json.loads(header.get(b"avro.schema", "{}"))
    sync_marker, blocks = _read_exact(file, 16), []
    while file.tell() < file_size:
        count, length = _read_long(file), read_length()
        blocks.append((count, file.tell(), length))
        file.seek(length, io.SEEK_CUR)
        if _read_exact(file, 16) != sync_marker:
            raise ValueError("a block is damaged")
    if not isinstance(schema, dict) or "fields" not in schema:
        raise ValueError("the file holds no records")
    return _Container(
        schema["fields"], header.get(b"avro.codec", b"null").decode(), blocks
    )


def _read_exact(stream: BinaryIO, size: int) -> bytes:
    if len(content := stream.read(size)) != size:
        raise EOFError("the file is cut off")
    return content


def _read_long(stream: BinaryIO) -> int:
    zigzag = shift = 0
    while (byte := _read_exact(stream, 1)[0]) >= 0x80:
        zigzag |= (byte & 0x7F) << shift
        shift += 7
    zigzag |= byte << shift
    return (zigzag >> 1) ^ -(zigzag & 1)


_READERS = {
    "null": lambda stream: None,
    "boolean": lambda stream: _read_exact(stream, 1) == b"\1",
    "int": _read_long,
    "long": _read_long,
    "float": lambda stream: struct.unpack("<f", _read_exact(stream, 4))[0],
    "double": lambda stream: struct.unpack("<d", _read_exact(stream, 8))[0],
    "string": lambda stream: _read_exact(stream, _read_long(stream)).decode(),
}


def _union_branches(avro_type: Any) -> list:
    return avro_type if isinstance(avro_type, list) else [avro_type]


def _to_spark_type(avro_type: str | list[str]) -> str:
    spark_types = {
        SPARK_TYPES[branch] for branch in _union_branches(avro_type) if branch != "null"
    }
    return spark_types.pop() if len(spark_types) == 1 else "string"


def _build_reader(
    avro_type: str | list[str], wanted: str | None
) -> Callable[[BinaryIO], Any]:
    if isinstance(avro_type, list):
        readers = [_build_reader(branch, wanted) for branch in avro_type]
        return lambda stream: readers[_read_long(stream)](stream)
    if wanted == "string" and avro_type not in ("null", "string"):
        return lambda stream: json.dumps(_READERS[avro_type](stream))
    return _READERS[avro_type]
