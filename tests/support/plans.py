"""Helpers for capturing and inspecting the query plans that a job executes."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame


def explain_plan(df: DataFrame) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
        "formatted"
    )
    return df._jdf.queryExecution().explainString(mode)


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the plan of every Parquet write in the block, including intermediate tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(explain_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_and_write)
        yield plans


@contextmanager
def executed_plans() -> Iterator[list[str]]:
    """Like ``written_plans``, but also capture the plan of every ``collect()`` call."""
    original_collect = ClassicDataFrame.collect

    def capture_and_collect(df: DataFrame) -> list:
        plans.append(explain_plan(df))
        return original_collect(df)

    with written_plans() as plans, pytest.MonkeyPatch.context() as patch:
        patch.setattr(ClassicDataFrame, "collect", capture_and_collect)
        yield plans


def count_scratch_scans(plans: list[str]) -> int:
    """Count the scans of materialized tables in the plans."""
    return sum("/scratch-" in scan for scan in operators(plans, "Scan"))


def operators(plans: list[str], *names: str) -> list[str]:
    """Return the plan sections that describe the operators with the given names."""
    sections = (section.strip() for plan in plans for section in plan.split("\n\n"))
    return [
        section
        for section in sections
        if section.startswith("(") and section.split()[1] in names
    ]
