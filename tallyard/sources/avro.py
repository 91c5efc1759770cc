"""Read Avro container files using their embedded writer schemas.

Files in a directory are read in the JVM, in parallel splits, by the Avro library bundled with
Spark. That library cannot read file contents stored in a table, so file tables use a small Python
decoder that supports flat records, either uncompressed or deflate-compressed.
"""

import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard.operators.salting import join_lookup
from tallyard.sources import listing
from tallyard.sources.avro_types import TypeMapping, map_field_types
from tallyard.sources.decoders import avro
from tallyard.sources.files import Intake, Source, decode_files, read_files
from tallyard.sources.layouts import get_distinct_layouts, inspect_file_layouts


def read_avro(spark: SparkSession, source: Source, schema: str | None = None) -> Intake:
    """Read Avro records as ``file_no``, ``record_no`` (1-based per file) and the record fields.

    With a ``schema``, a file is rejected if it lacks a field or declares a type that cannot be
    widened to the target type; every type widens to string. Without a schema, the fields of all
    files are merged by name, and a field whose type differs between files becomes a string.
    """
    target_types = schema and {
        f.name: f.dataType.simpleString() for f in StructType.fromDDL(schema)
    }
    if isinstance(source, str):
        return _read_folder(spark, source, target_types)
    files = read_files(spark, source)
    fields = target_types or _merge_schemas(
        _parse_writer_schemas(decode_files(files, avro.layout_of_body, "layout STRING"))
    )
    # Use positional names while decoding to avoid collisions with the file metadata columns.
    columns = [
        "record_no INT",
        *(f"_{i} {data_type}" for i, data_type in enumerate(fields.values())),
    ]
    decoder = partial(avro.flat_records, wanted=fields, required=bool(target_types))
    return decode_files(files, decoder, ", ".join(columns)).then(
        lambda records: records.drop("file_name").toDF("file_no", "record_no", *fields)
    )


def _read_folder(
    spark: SparkSession, path: str, wanted: Mapping[str, str] | None
) -> Intake:
    inspected = inspect_file_layouts(spark, path, avro.layout_of)
    writer_schemas = _parse_writer_schemas(inspected)
    fields = wanted or _merge_schemas(writer_schemas)
    mismatches = [
        avro.find_schema_mismatch(
            {name: field.ddl for name, field in schema.items()}, wanted or {}
        )
        for schema in writer_schemas.values()
    ]
    schema_index = (
        F.array_position(
            F.lit(list(writer_schemas)).cast("array<string>"), F.col("layout")
        )
        - 1
    )
    checked_files = inspected.records.withColumn(
        "edition", schema_index.cast("int")
    ).withColumn("reason", F.get(F.lit(mismatches).cast("array<string>"), "edition"))
    valid_files = checked_files.filter("reason IS NULL")
    invalid_files = checked_files.filter("reason IS NOT NULL").select(
        "file_no", "file_name", "reason"
    )

    schema_lookup = valid_files.select("file_no", "edition")
    json_df = join_lookup(
        _read_records_as_json(valid_files),
        schema_lookup,
        "file_no",
        deal_by=["record_no"],
    )
    compatible_schemas = {
        i: schema
        for i, schema in enumerate(writer_schemas.values())
        if not mismatches[i]
    }
    parsed_df = json_df.withColumns(
        {
            f"_{i}": _parse_record_json(i, schema)
            for i, schema in compatible_schemas.items()
        }
    )

    def coalesce_field(name: str, data_type: str) -> Column:
        mappings = {
            i: schema[name]
            for i, schema in compatible_schemas.items()
            if name in schema
        }
        candidates = (
            field.convert(F.col(f"_{i}")[name]).cast(data_type)
            for i, field in mappings.items()
        )
        return F.coalesce(*candidates, F.lit(None).cast(data_type)).alias(name)

    columns = map(coalesce_field, fields, fields.values())
    rejected_files = inspected.rejected.unionByName(
        invalid_files, allowMissingColumns=True
    )
    return Intake(parsed_df.select("file_no", "record_no", *columns), rejected_files)


def _parse_writer_schemas(inspected: Intake) -> dict[str, dict[str, TypeMapping]]:
    layouts = get_distinct_layouts(inspected.records)
    return {layout: map_field_types(json.loads(layout)) for layout in layouts}


def _merge_schemas(
    writer_schemas: Mapping[str, Mapping[str, TypeMapping]],
) -> dict[str, str]:
    merged = {}
    for fields in writer_schemas.values():
        for name, field in fields.items():
            if merged.setdefault(name, field.ddl) != field.ddl:
                merged[name] = "string"
    return merged


def _parse_record_json(schema_index: int, fields: Mapping[str, TypeMapping]) -> Column:
    schema = ", ".join(
        f"`{name}` {field.printed_ddl}" for name, field in fields.items()
    )
    return F.when(
        F.col("edition") == schema_index,
        F.from_json("text", schema, {"mode": "FAILFAST"}),
    )


def _read_records_as_json(files: DataFrame) -> DataFrame:
    """Read each record's ``file_no``, ``record_no`` and JSON ``text`` via AvroAsTextInputFormat."""
    spark = files.sparkSession
    jvm = files.sparkSession._jvm
    if files.isEmpty():
        return files.selectExpr("file_no", "0 AS record_no", "'' AS text")
    job_conf = jvm.org.apache.hadoop.mapred.JobConf(spark._jsc.hadoopConfiguration())
    job_conf.setBoolean("avro.mapred.ignore.inputs.without.extension", False)
    escaped_path = F.regexp_replace(listing.escape_glob_path(), r"[\\,]", r"\\$0")
    paths = listing.to_java_string_array(files, escaped_path)
    job_conf.setStrings("mapreduce.input.fileinputformat.inputdir", paths)
    input_format = jvm.org.apache.avro.mapred.AvroAsTextInputFormat().getClass()
    text_class = jvm.org.apache.hadoop.io.Text().getClass()
    min_partitions = spark.sparkContext.defaultParallelism
    pair_rdd = spark._jsc.hadoopRDD(
        job_conf, input_format, text_class, text_class, min_partitions
    )
    records = DataFrame(
        spark._jsparkSession.createDataFrame(pair_rdd.keys(), text_class), spark
    ).select(
        F.xxhash64(F.input_file_name()).alias("path_key"),
        F.input_file_block_start().alias("split"),
        F.expr("string(substring(bytes, 1, length)) AS text"),
    )
    file_lookup = files.select(
        F.xxhash64(listing.decode_path()).alias("path_key"), "file_no"
    )
    numbered_df = listing.number_scanned_rows(
        records, file_lookup, "record_no", per_file=True
    )
    return numbered_df.withColumn("record_no", F.col("record_no").cast("int"))
