"""Road, indicator and period dictionaries, deduplicated to the last record per code."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tallyard.functions.text import strip, zero_pad
from tallyard.operators.joins import build_lookup, build_record_lookup, join_on
from tallyard.sinks.store import TableStore, publish_tables
from tallyard.sources.avro import read_avro
from tallyard.sources.csv import read_keyed_csv
from tallyard.sources.files import Intake, Source
from tallyard.sources.json import read_json_arrays, read_json_lines
from tallyard.sources.xml import read_xml
from tallyard.workspace import run_concurrently

# Source fields of the dictionary files: Avro for roads, XML for indicators, CSV for periods.
ROAD_SCHEMA = "DOR_ID STRING, NAME STRING"
ROAD_CODE_WIDTH = 3
INDICATOR_ELEMENTS = {"VAR_ID": "var_id", "NAME": "var_name"}
PERIOD_KEY = "NAME"

BASE_TABLE_ORDER = ("record_no",)
FILE_RECORD_ORDER = ("file_no", "record_no")


def road_code(dor_id: Column | str = "dor_id") -> Column:
    """Zero-pad a numeric or string road ID to its canonical code: '008', '1204', '-01', '08K'."""
    return zero_pad(dor_id, ROAD_CODE_WIDTH)


def build_road_lookup(
    records: DataFrame, order_by: Sequence[str] = BASE_TABLE_ORDER
) -> DataFrame:
    """Build the lookup from ``road_code`` to ``dor_name``, leaving names unmodified."""
    keyed_records = records.filter("string(dor_id) != ''").withColumn(
        "road_code", road_code()
    )
    return build_lookup(keyed_records, "road_code", ["dor_name"], order_by)


def with_road_name(df: DataFrame, roads: DataFrame) -> DataFrame:
    """Derive ``road_code`` from a numeric or string ``dor_id`` and join on it to add ``dor_name``."""
    return join_on(df.withColumn("road_code", road_code()), roads, ["road_code"])


def build_indicator_lookup(
    records: DataFrame, order_by: Sequence[str] = BASE_TABLE_ORDER
) -> DataFrame:
    """Build the lookup from ``var_id`` to ``var_name``, stripping whitespace from both."""
    stripped = records.withColumns(
        {"var_id": strip("var_id"), "var_name": strip("var_name")}
    )
    return build_lookup(stripped, "var_id", ["var_name"], order_by)


def read_road_names(
    spark: SparkSession, source: Source, file_format: str = "avro"
) -> Intake:
    """Read road dictionary files and apply ``build_road_lookup``.

    Supported formats are 'avro', 'json-lines' (as written by ``conversions.avro_to_json``) and
    'json' (one array of the same records per file).
    """
    if file_format == "avro":
        intake = read_avro(spark, source, ROAD_SCHEMA)
    elif file_format == "json-lines":
        intake = read_json_lines(
            spark, source, f"file_no BIGINT, record_no INT, {ROAD_SCHEMA}"
        )
    elif file_format == "json":
        intake = read_json_arrays(spark, source, ROAD_SCHEMA)
    else:
        raise ValueError(f"Unknown format of the road dictionary: {file_format}")
    return intake.then(
        lambda records: build_road_lookup(
            records.toDF(*FILE_RECORD_ORDER, "dor_id", "dor_name"), FILE_RECORD_ORDER
        )
    )


def read_indicator_names(spark: SparkSession, source: Source) -> Intake:
    """Read indicator dictionary XML files and apply ``build_indicator_lookup``."""
    intake = read_xml(spark, source, INDICATOR_ELEMENTS)
    return intake.then(
        lambda records: build_indicator_lookup(records, FILE_RECORD_ORDER)
    )


def read_periods(spark: SparkSession, source: Source) -> Intake:
    """Read each period type's ``code`` and other ``cells``. Duplicate codes in a file are an error."""

    def build_period_lookup(records: DataFrame) -> DataFrame:
        validated = build_record_lookup(
            records.dropna(subset=["code"]), ["file_no", "code"]
        )
        return build_lookup(validated, "code", ["cells"], ["file_no"])

    return read_keyed_csv(spark, source, PERIOD_KEY).then(build_period_lookup)


def load_dictionaries(
    spark: SparkSession,
    road_files: Source,
    indicator_files: Source,
    period_files: Source,
    root: str,
    road_format: str = "avro",
) -> TableStore:
    """Publish the ``road``, ``indicator`` and ``period`` tables, each with a unique ``code``."""
    roads, indicators, periods = run_concurrently(
        spark,
        lambda: read_road_names(spark, road_files, road_format),
        lambda: read_indicator_names(spark, indicator_files),
        lambda: read_periods(spark, period_files),
    )
    tables = {
        "road": roads.records.toDF("code", "name"),
        "indicator": indicators.records.toDF("code", "name"),
        "period": periods.records,
        "quarantine_roads": roads.rejected,
        "quarantine_indicators": indicators.rejected,
        "quarantine_periods": periods.rejected,
    }
    return publish_tables(spark, root, tables)
