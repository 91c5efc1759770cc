"""Read JSON arrays of objects and JSON Lines files with strict parsing in the JVM."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.joins import join_on
from tallyard.operators.pivots import collect_headings
from tallyard.sources.files import Intake, Source, read_files
from tallyard.workspace import materialize

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Maps the JSON types observed for a key to a Spark type; other combinations fall back to STRING.
_SPARK_TYPES = {
    frozenset({"boolean"}): "BOOLEAN",
    frozenset({"integer"}): "BIGINT",
    frozenset({"float"}): "DOUBLE",
    frozenset({"integer", "float"}): "DOUBLE",
}
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+)"'


def read_json_arrays(
    spark: SparkSession, source: Source, schema: str | None = None
) -> Intake:
    """Read each array element as ``file_no``, ``element_no`` (1-based) and the ``schema`` fields.

    Missing keys become null. A STRING field accepts any value as text; for other types, a type
    mismatch rejects the file. If no schema is given, it is inferred in an extra pass.
    """
    files = read_files(spark, source)
    schema = schema or _infer_schema_ddl(spark, files)
    parsed_df = _parse(files.bodies, F.col("body").cast("string"), f"struct<{schema}>")
    # Null out the body of valid files before exploding to avoid copying it for every element.
    checked_df = parsed_df.withColumns(
        {
            "reason": F.expr(
                "nvl2(elements, NULL, 'Not a well-formed JSON array of objects')"
            ),
            "body": F.expr("nvl2(elements, NULL, binary(body))"),
            "digest": F.lit(None).cast("string"),
        }
    )
    exploded_df = checked_df.selectExpr(
        "*", "posexplode_outer(elements) AS (index, element)"
    )
    decoded_df = exploded_df.drop("elements").filter(
        "index IS NOT NULL OR reason IS NOT NULL"
    )
    return Intake.split(decoded_df, files).then(
        lambda records: records.selectExpr(
            "file_no", "index + 1 AS element_no", "element.*"
        )
    )


def read_json_lines(spark: SparkSession, path: str, schema: str) -> Intake:
    """Read JSON Lines. A file with corrupt lines is rejected, with one such line as its ``body``."""
    lines = materialize(
        spark.read.options(**_STRICT_OPTIONS)
        .json(path, f"{schema}, corrupt STRING")
        .selectExpr("*", "_metadata.file_path AS file_name")
    )
    corrupt_files = (
        lines.filter("corrupt IS NOT NULL").groupBy("file_name").agg(F.min("corrupt"))
    )
    rejected_files = corrupt_files.toDF("file_name", "line").selectExpr(
        "bigint(NULL) AS file_no",
        "file_name",
        "'A line is not a JSON object of the declared schema' AS reason",
        "binary(line) AS body",
    )
    records = join_on(
        lines, rejected_files.select("file_name"), ["file_name"], "left_anti"
    )
    return Intake(records.drop("corrupt", "file_name"), rejected_files)


def describe_json_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Count the occurrences of each JSON type per top-level key across all readable files.

    Spark's schema inference widens types and hides nulls, so all values are read as text instead.
    Every JSON string is first prefixed with 's' to distinguish the string "7" from the number 7.
    """
    prefixed_json = F.regexp_replace(
        F.col("body").cast("string"), _JSON_STRING, '"s$1"'
    )
    files = read_files(spark, source)
    entries = (
        _parse(files.bodies, prefixed_json, "map<string,string>")
        .selectExpr("file_no", "explode(elements) AS element")
        .selectExpr("file_no", "map_keys(element) AS keys", "posexplode(element)")
        .filter("NOT array_contains(slice(keys, pos + 2, size(keys)), key)")
    )
    json_type_expr = """
        CASE WHEN value IS NULL THEN 'null'
             WHEN value LIKE 's%' THEN 'string'
             WHEN value LIKE '{%' THEN 'object'
             WHEN value LIKE '[%' THEN 'array'
             WHEN value IN ('true', 'false') THEN 'boolean'
             WHEN value RLIKE '^-?[0-9]+$' THEN 'integer'
             ELSE 'float' END AS json_type"""
    field_types = entries.selectExpr(
        "substring(key, 2) AS field", json_type_expr, "file_no"
    )
    return (
        files.numbered(field_types.groupBy(*field_types.columns).count())
        .groupBy("field", "json_type")
        .agg(
            F.sum("count").alias("record_count"),
            F.count("*").alias("file_count"),
            F.min("file_no").alias("first_file_no"),
        )
    )


def _infer_schema_ddl(spark: SparkSession, source: Source) -> str:
    field_types = (
        describe_json_fields(spark, source)
        .groupBy("field")
        .agg(F.collect_set("json_type"))
    )
    return ", ".join(
        f"`{field.replace('`', '``')}` {_SPARK_TYPES.get(frozenset(json_types) - {'null'}, 'STRING')}"
        for field, json_types in sorted(collect_headings(field_types))
    )


def _parse(files: DataFrame, text: Column, element_type: str) -> DataFrame:
    """Add ``elements``, which is null unless ``text`` is exactly one array of objects.

    ``from_json`` accepts a single object in place of an array and ignores trailing content.
    To detect both cases, the text is wrapped in an envelope that ends with the body's checksum.
    The parser only reaches that checksum if it has consumed the entire text.
    """
    checksum = F.md5("body")
    envelope = F.concat(
        F.lit('{"values":['), text, F.lit('],"seal":"'), checksum, F.lit('"}')
    )
    schema = f"values ARRAY<ARRAY<{element_type}>>, seal STRING, corrupt STRING"
    is_valid = (
        "corrupt IS NULL AND seal = md5(body) AND size(values) = 1 "
        "AND NOT exists(get(values, 0), element -> element IS NULL)"
    )
    # Unpack with a generator so the optimizer does not repeat the parse for each field reference.
    return files.select(
        "*", F.inline(F.array(F.from_json(envelope, schema, _STRICT_OPTIONS)))
    ).selectExpr(*files.columns, f"if({is_valid}, get(values, 0), NULL) AS elements")
