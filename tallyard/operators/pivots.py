"""Pivot and unpivot operators for tables with data-dependent columns.

Each pivoted column is described by its *heading*, a column metadata entry that is preserved in
Parquet. This lets a persisted wide table be unpivoted without parsing column names.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyard.operators.aggregates import group_sum
from tallyard.operators.columns import unique_names
from tallyard.operators.joins import join_on
from tallyard.workspace import materialize

_HEADING_METADATA_KEY = "heading"


def collect_headings(candidates: DataFrame) -> list[Row]:
    """Fetch one row per future column, refusing more than ``spark.sql.pivotMaxValues``."""
    limit = int(candidates.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    headings = candidates.limit(limit + 1).collect()
    if len(headings) > limit:
        raise ValueError(
            f"The table would have over {limit} columns (spark.sql.pivotMaxValues)"
        )
    return headings


def alias_with_heading(value: Column, name: str, **heading: Any) -> Column:
    """Alias a pivoted column and attach its heading as column metadata."""
    return value.alias(name, metadata={_HEADING_METADATA_KEY: heading})


def pivot_sum(
    df: DataFrame,
    index: Sequence[str],
    pivot_col: str,
    value_col: str,
    *,
    codes: Sequence[Any] | None = None,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Group by ``index``, pivot on ``pivot_col`` and sum ``value_col``; empty cells are 0.

    If ``codes`` is given, each code gets a column. Otherwise the distinct values of ``pivot_col``
    are used, in ascending order. ``labels`` maps ``pivot_col`` to a single label column used for
    naming: a missing label falls back to the code, and colliding labels get their code appended.
    """
    if codes is not None:
        df = df.filter(F.col(pivot_col).isin(*codes))
    cells = group_sum(df, [*index, pivot_col], value_col)
    if codes is None:
        cells = materialize(cells)
        code_labels = _discover_codes(cells, pivot_col, labels)
    else:
        code_labels = _label_codes(codes, pivot_col, labels)
    columns = [
        alias_with_heading(
            F.expr(f"coalesce(_{n}, 0)"),
            name,
            **{pivot_col: code},
            column_no=n,
            label=code_labels[code],
        )
        for n, (code, name) in enumerate(
            zip(code_labels, _column_names(code_labels, index)), start=1
        )
    ]
    # Use positional column names until the final select, since codes can contain arbitrary text.
    positional_names = (f"_{n}" for n in range(1, len(code_labels) + 1))
    wide_df = cells.groupBy(*index).pivot(pivot_col, list(code_labels)).sum(value_col)
    return wide_df.toDF(*index, *positional_names).select(*index, *columns)


def unpivot(
    wide_df: DataFrame, heading_schema: str, value_col: str, value_type: str
) -> DataFrame:
    """Unpivot columns with heading metadata to one row per cell, with ``heading_schema`` fields."""
    # Use positional aliases to keep data-derived column names out of SQL expressions.
    fields = {f"_{i}": field for i, field in enumerate(wide_df.schema)}
    headings = {
        alias: f.metadata[_HEADING_METADATA_KEY]
        for alias, f in fields.items()
        if _HEADING_METADATA_KEY in f.metadata
    }
    index = [alias for alias in fields if alias not in headings]
    values = ", ".join(f"cast({alias} AS {value_type})" for alias in headings)
    cells = f"cast(array({values}) AS array<{value_type}>)"
    headings_json = F.lit(json.dumps(list(headings.values())))
    heading = F.from_json(headings_json, f"array<struct<{heading_schema}>>")[
        F.col("pos")
    ]
    return (
        wide_df.toDF(*fields)
        .selectExpr(*index, f"posexplode({cells}) AS (pos, {value_col})")
        .withColumn(_HEADING_METADATA_KEY, heading)
        .select(
            *(F.col(alias).alias(fields[alias].name) for alias in index),
            f"{_HEADING_METADATA_KEY}.*",
            value_col,
        )
    )


def _discover_codes(
    cells: DataFrame, pivot_col: str, labels: DataFrame | None
) -> dict[Any, str]:
    distinct_codes = cells.select(pivot_col).distinct()
    if labels is None:
        return {code: str(code) for (code,) in sorted(collect_headings(distinct_codes))}
    pairs = sorted(collect_headings(join_on(distinct_codes, labels, [pivot_col])))
    return {code: str(code) if label is None else label for code, label in pairs}


def _label_codes(
    codes: Sequence[Any], pivot_col: str, labels: DataFrame | None
) -> dict[Any, str]:
    code_labels = {}
    if labels is not None:
        code_labels = dict(
            collect_headings(labels.filter(F.col(pivot_col).isin(*codes)).dropna())
        )
    return {code: code_labels.get(code, str(code)) for code in codes}


def _column_names(labels: Mapping[Any, str], index: Sequence[str]) -> list[str]:
    name_counts = Counter(name.casefold() for name in ["", *index, *labels.values()])
    candidate_names = (
        label if name_counts[label.casefold()] == 1 else f"{label} ({code})"
        for code, label in labels.items()
    )
    return unique_names(candidate_names, reserved=index)
