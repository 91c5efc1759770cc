"""Readers for staff files: JSON arrays of mechanics, whose names often include initials."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.functions.numbers import parse_integer
from tallyard.functions.text import drop_abbreviations
from tallyard.operators.columns import map_columns
from tallyard.sources.files import Intake, Source
from tallyard.sources.json import read_json_arrays

# Staff record fields; second_name is the patronymic and coeff is the grade.
NAME_FIELDS = ("last_name", "first_name", "second_name")
STAFF_FIELDS = ("emp_num", *NAME_FIELDS, "coeff")


def read_staff_text(spark: SparkSession, source: Source) -> Intake:
    """Read raw staff records with all fields as strings, plus file_no and element_no."""
    return read_json_arrays(
        spark, source, ", ".join(f"{name} STRING" for name in STAFF_FIELDS)
    )


def read_staff(spark: SparkSession, source: Source) -> Intake:
    """Read staff records, parsing emp_num and coeff as integers (null if invalid)."""
    return read_staff_text(spark, source).then(
        lambda records: map_columns(records, ["emp_num", "coeff"], parse_integer)
    )


def clean_names(employees: DataFrame) -> DataFrame:
    """Remove initials and other dotted abbreviations from the three name columns."""
    return map_columns(employees, NAME_FIELDS, drop_abbreviations)
