"""Reader for XML documents whose root element has one child per record."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import SparkSession

from tallyard.functions.text import null_if_empty, strip
from tallyard.operators.columns import map_columns
from tallyard.sources.decoders.documents import xml_records
from tallyard.sources.files import Intake, Source, decode_files, read_files


def read_xml(
    spark: SparkSession, source: Source, fields: Mapping[str, str], row_tag: str = "row"
) -> Intake:
    """Read XML files into one row per ``row_tag`` child of the root element.

    Each row has ``file_no``, ``record_no`` and one column per entry in ``fields``, which maps
    element names to column names. Values are read as strings, so '007' keeps its leading zeros.
    They are trimmed, and null if the element is missing or blank.
    """
    schema = ", ".join(
        ["record_no INT", *(f"`{name}` STRING" for name in fields.values())]
    )
    decoder = partial(xml_records, row_tag=row_tag, tags=list(fields))
    return decode_files(read_files(spark, source), decoder, schema).then(
        lambda records: map_columns(
            records.drop("file_name"),
            fields.values(),
            lambda text: null_if_empty(strip(text)),
        )
    )
