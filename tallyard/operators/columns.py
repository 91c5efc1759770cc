"""Helpers for column names that come from data, where dots, spaces and case all matter."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.numbers import plain_number
from tallyard.functions.text import WHITESPACE


def named(name: str) -> Column:
    """Reference a column by its literal name; ``col`` would parse a dot as field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def project(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by their literal names, in the given order."""
    return df.select(*map(named, names))


def unique_names(wanted: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Resolve name collisions by appending '~2', '~3', etc., ignoring case as Spark does."""
    used_names = {name.casefold() for name in reserved} | {""}
    names = []
    for base in wanted:
        name, suffix = base, 1
        while name.casefold() in used_names:
            suffix += 1
            name = f"{base}~{suffix}"
        used_names.add(name.casefold())
        names.append(name)
    return names


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip whitespace from column names, adding a suffix to any resulting duplicates."""
    return df.toDF(*unique_names(name.strip(WHITESPACE) for name in df.columns))


def map_columns(
    df: DataFrame, names: Iterable[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``func``, a column function or pandas UDF, to each of the named columns."""
    return df.withColumns({name: func(named(name)) for name in names})


def transform_if_present(
    df: DataFrame, name: str, func: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``func`` to an optional column, returning ``df`` unchanged if it is missing."""
    return map_columns(df, [name], func) if name in df.columns else df


def cast_to_string(
    df: DataFrame, names: Iterable[str] | None = None, null_as: str | None = None
) -> DataFrame:
    """Cast the named columns (all by default) to string. Nulls become ``null_as``."""
    names = list(df.columns if names is None else names)
    dtypes = {name: dtype for name, dtype in df.dtypes if name in names}
    string_df = map_columns(
        df, (n for n, dtype in dtypes.items() if dtype == "double"), plain_number
    )
    cols_to_cast = (
        name for name, dtype in dtypes.items() if dtype not in ("string", "double")
    )
    string_df = map_columns(string_df, cols_to_cast, lambda value: value.cast("string"))
    if null_as is None:
        return string_df
    return map_columns(
        string_df, names, lambda value: F.coalesce(value, F.lit(null_as))
    )


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def stack_tables(
    tables: Mapping[str, DataFrame],
    source_col: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Union the tables, adding a leading ``source_col`` with each row's source table name."""
    combined_df = union_by_name(
        df.select(F.lit(name).alias(source_col), "*") for name, df in tables.items()
    )
    return (
        combined_df if columns is None else project(combined_df, [source_col, *columns])
    )
