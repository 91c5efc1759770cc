"""Map Avro types to Spark types and convert values from Avro's JSON output."""

from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.sources.decoders.avro import SPARK_TYPES

_MICROSECONDS_PER_UNIT = {"timestamp-millis": 1000, "timestamp-micros": 1}


class TypeMapping(NamedTuple):
    """A target Spark type, the type used to parse its JSON, and a converter for parsed values."""

    ddl: str
    printed_ddl: str
    convert: Callable[[Column], Column] = lambda value: value


_STRING_MAPPING = TypeMapping("string", "string")
_PRIMITIVES = {name: TypeMapping(ddl, ddl) for name, ddl in SPARK_TYPES.items()} | {
    "bytes": TypeMapping(
        "binary", "string", lambda value: F.encode(value, "ISO-8859-1")
    )
}


def map_field_types(
    fields: list[dict], named_types: dict | None = None
) -> dict[str, TypeMapping]:
    """Return type mappings by field name. Mixed unions and recursive types remain JSON strings."""
    named_types = dict(_PRIMITIVES) if named_types is None else named_types
    return {field["name"]: _map_type(field["type"], named_types) for field in fields}


def _map_type(schema: Any, named_types: dict[str, TypeMapping]) -> TypeMapping:
    if isinstance(schema, str):
        return named_types.get(schema.rpartition(".")[2], _STRING_MAPPING)
    if isinstance(schema, list):
        branches = [
            _map_type(branch, named_types) for branch in schema if branch != "null"
        ]
        return branches[0] if len(branches) == 1 else _STRING_MAPPING
    mapping = _with_logical_type(schema, _map_physical_type(schema, named_types))
    if "name" in schema:
        named_types[schema["name"].rpartition(".")[2]] = mapping
    return mapping


def _map_physical_type(
    schema: dict, named_types: dict[str, TypeMapping]
) -> TypeMapping:
    match schema["type"]:
        case "record":
            return _map_struct(map_field_types(schema["fields"], named_types))
        case "array":
            ddl, json_ddl, convert = _map_type(schema["items"], named_types)
            return TypeMapping(
                f"array<{ddl}>", f"array<{json_ddl}>", lambda x: F.transform(x, convert)
            )
        case "map":
            ddl, json_ddl, convert = _map_type(schema["values"], named_types)
            return TypeMapping(
                f"map<string,{ddl}>",
                f"map<string,{json_ddl}>",
                lambda entries: F.transform_values(
                    entries, lambda _, value: convert(value)
                ),
            )
        case "fixed":
            return TypeMapping("binary", "array<int>", _from_signed_bytes)
        case other:
            return _map_type(other, named_types)


def _map_struct(fields: dict[str, TypeMapping]) -> TypeMapping:
    def convert(value: Column) -> Column:
        columns = (
            field.convert(value[name]).alias(name) for name, field in fields.items()
        )
        return F.when(value.isNotNull(), F.struct(*columns))

    ddl = ",".join(f"{name}:{field.ddl}" for name, field in fields.items())
    json_ddl = ",".join(
        f"`{name}`:{field.printed_ddl}" for name, field in fields.items()
    )
    return TypeMapping(f"struct<{ddl}>", f"struct<{json_ddl}>", convert)


def _from_signed_bytes(signed_bytes: Column) -> Column:
    hex_pairs = F.transform(
        signed_bytes, lambda byte: F.lpad(F.hex(byte.bitwiseAND(255)), 2, "0")
    )
    return F.unhex(F.array_join(hex_pairs, ""))


def _with_logical_type(schema: dict, physical_type: TypeMapping) -> TypeMapping:
    logical_type = schema.get("logicalType", "")
    if logical_type == "date":
        return TypeMapping("date", "int", lambda days: F.date_from_unix_date(days))
    if micros_per_unit := _MICROSECONDS_PER_UNIT.get(logical_type):
        return TypeMapping(
            "timestamp", "bigint", lambda n: F.timestamp_micros(n * micros_per_unit)
        )
    if micros_per_unit := _MICROSECONDS_PER_UNIT.get(
        logical_type.removeprefix("local-")
    ):
        epoch = F.expr("TIMESTAMP_NTZ '1970-01-01'")
        return TypeMapping(
            "timestamp_ntz",
            "bigint",
            lambda n: F.timestamp_add("MICROSECOND", n * micros_per_unit, epoch),
        )
    if logical_type == "decimal" and schema["precision"] <= 38:
        scale = schema.get("scale", 0)
        ddl = f"decimal({schema['precision']},{scale})"

        def convert(value: Column) -> Column:
            return F.concat(
                _decode_twos_complement(physical_type.convert(value)),
                F.lit(f"E-{scale}"),
            ).cast(ddl)

        return TypeMapping(ddl, physical_type.printed_ddl, convert)
    return physical_type


def _decode_twos_complement(content: Column) -> Column:
    """Decode big-endian two's complement bytes to an integer string."""
    hex_digits = F.hex(content)
    integer_type = "decimal(38,0)"
    sign = F.when(hex_digits >= "8", -1).otherwise(0).cast(integer_type)

    def append_digit(acc: Column, digit: Column) -> Column:
        return (acc * 16 + F.conv(digit, 16, 10).cast("int")).cast(integer_type)

    return F.aggregate(F.split(hex_digits, ""), sign, append_digit).cast("string")
