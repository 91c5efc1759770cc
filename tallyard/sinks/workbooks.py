"""Export tables to XLSX, writing one multi-sheet workbook per key on the executors."""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from tallyard.operators.columns import named, union_by_name
from tallyard.sinks.xlsx import ROW_NUMBER_PLACEHOLDER, save_workbooks
from tallyard.sources.listing import decode_path, scan_files
from tallyard.storage import Folder
from tallyard.workspace import materialize, register_pickle_by_value

log = logging.getLogger(__name__)

# XLSX format limits; the header counts as a row.
MAX_SHEET_ROWS = 1_048_576
MAX_SHEET_COLUMNS = 16_384
_VALID_SHEET_NAME = re.compile(r"(?!')[^\\/?*\[\]:]{1,31}(?<!')")

# Characters that need escaping in XML, and text that would be misread as an XLSX _xHHHH_ escape.
_XML_SPECIAL_CHARS = r"[&<>\x00-\x08\x0B-\x1F\x{FFFE}\x{FFFF}]"
_ESCAPE_PREFIX_PATTERN = "_(?=x[0-9A-Fa-f]{4})"

_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Sheet:
    """A sheet included in every workbook. ``rows`` is partitioned by its ``workbook`` column.

    The other columns are exported, with their names as headers unless overridden in ``headings``.
    """

    name: str
    rows: DataFrame
    order_by: Sequence[str]
    headings: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if not _VALID_SHEET_NAME.fullmatch(self.name):
            raise ValueError(f"{self.name!r} cannot be the name of a sheet")
        if len(self.columns) > MAX_SHEET_COLUMNS:
            raise ValueError(f"Sheet {self.name} has over {MAX_SHEET_COLUMNS} columns")

    @property
    def columns(self) -> list[StructField]:
        return [column for column in self.rows.schema if column.name != "workbook"]


def export_workbooks(
    sheets: Sequence[Sheet], output_dir: str, max_rows: int = MAX_SHEET_ROWS
) -> DataFrame:
    """Write one workbook per non-null key to a directory shared by the executors.

    A sheet exceeding ``max_rows`` fails the job before any file is written, which also bounds the
    work per task. Returns a manifest with one row per workbook and sheet: ``workbook``,
    ``sheet_no``, ``sheet_name``, ``row_count``, ``column_count`` and ``path``.

    A rerun overwrites the same files. The caller owns the directory, so workbooks that are not
    part of this export trigger a warning but are not deleted; ``find_stale_workbooks`` lists them.
    """
    spark = sheets[0].rows.sparkSession
    if len({sheet.name.casefold() for sheet in sheets}) < len(sheets):
        raise ValueError("Sheet names must differ")
    sheets_by_number = dict(enumerate(sheets, start=1))
    union_df = materialize(
        union_by_name(map(_to_union_schema, sheets_by_number, sheets))
    )
    total_rows = union_df.count()
    if total_rows >= max_rows:
        _validate_sheet_sizes(union_df, sheets_by_number, max_rows)
    when_clauses = " ".join(
        f"WHEN {n} THEN {_data_row_sql(n, sheet)}"
        for n, sheet in sheets_by_number.items()
    )
    target = Folder(spark, output_dir)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_rows // _ROWS_PER_TASK
    )
    register_pickle_by_value(save_workbooks)
    workbooks_df = materialize(
        union_df.repartition(num_partitions, "workbook")
        .sortWithinPartitions(*union_df.columns)
        .selectExpr(
            "workbook", "sheet_no", f"binary(CASE sheet_no {when_clauses} END) AS row"
        )
        .mapInArrow(
            partial(
                save_workbooks,
                headers=_render_header_rows(sheets),
                folder_uri=target.uri(),
            ),
            "workbook STRING, file STRING, row_counts ARRAY<BIGINT>",
        )
    )
    if (num_written := workbooks_df.count()) and (
        num_stale := _list_workbooks(spark, output_dir).count() - num_written
    ):
        log.warning(
            "%s also holds %d workbooks that are not part of this export",
            output_dir,
            num_stale,
        )
    index = F.col("index")
    return workbooks_df.selectExpr(
        "*", "posexplode(row_counts) AS (index, row_count)"
    ).select(
        "workbook",
        (index + 1).alias("sheet_no"),
        F.lit([sheet.name for sheet in sheets])[index].alias("sheet_name"),
        "row_count",
        F.lit([len(sheet.columns) for sheet in sheets])[index].alias("column_count"),
        F.concat(
            F.lit(target.absolute_path().removeprefix("file:") + "/"), "file"
        ).alias("path"),
    )


def find_stale_workbooks(manifest: DataFrame, output_dir: str) -> DataFrame:
    """Return the ``path`` of each workbook in ``output_dir`` that is not in ``manifest``."""
    return _list_workbooks(manifest.sparkSession, output_dir).join(
        manifest, "path", "left_anti"
    )


def _list_workbooks(spark: SparkSession, output_dir: str) -> DataFrame:
    files_df = scan_files(spark, output_dir, recursive=False).filter(
        "file_name LIKE '%.xlsx'"
    )
    return files_df.select(F.regexp_replace(decode_path(), "^file:", "").alias("path"))


def _to_union_schema(number: int, sheet: Sheet) -> DataFrame:
    """Nest a sheet's columns in its own struct, sort keys first, so sheets can be unioned."""
    aliases = {
        column.name: f"cell_{index}" for index, column in enumerate(sheet.columns)
    }
    fields = (
        named(name).alias(aliases[name])
        for name in dict.fromkeys([*sheet.order_by, *aliases])
    )
    key = F.expr(
        "coalesce(string(workbook), raise_error('A row belongs to no workbook'))"
    )
    return sheet.rows.select(
        key.alias("workbook"),
        F.lit(number).alias("sheet_no"),
        F.struct(*fields).alias(f"sheet_{number}"),
    )


def _validate_sheet_sizes(
    df: DataFrame, sheets: Mapping[int, Sheet], max_rows: int
) -> None:
    counts_df = df.groupBy("workbook", "sheet_no").count()
    if oversized := counts_df.filter(f"count >= {max_rows}").first():
        key, number, row_count = oversized
        raise ValueError(
            f"Sheet {sheets[number].name} of workbook {key!r} would have {row_count + 1} rows; "
            f"the limit is {max_rows}"
        )


def _render_header_rows(sheets: Sequence[Sheet]) -> dict[str, str]:
    """Render each sheet's header row as XML, using the same SQL expressions as the data rows."""
    params, row_exprs = {}, []
    for number, sheet in enumerate(sheets):
        headings = (
            sheet.headings.get(column.name, column.name) for column in sheet.columns
        )
        sheet_params = {
            f"heading_{number}_{index}": text for index, text in enumerate(headings)
        }
        row_exprs.append(
            _row_sql([_text_cell_sql(f":{name}") for name in sheet_params])
            + f" AS sheet_{number}"
        )
        params |= sheet_params
    header_rows = (
        sheets[0]
        .rows.sparkSession.sql(f"SELECT {', '.join(row_exprs)}", params)
        .first()
    )
    return {sheet.name: row for sheet, row in zip(sheets, header_rows)}


def _data_row_sql(number: int, sheet: Sheet) -> str:
    cell_exprs = []
    for index, column in enumerate(sheet.columns):
        expr = f"string(sheet_{number}.cell_{index})"
        is_numeric = isinstance(column.dataType, NumericType)
        cell_exprs.append(
            _number_cell_sql(expr) if is_numeric else _text_cell_sql(expr)
        )
    return _row_sql(cell_exprs)


def _row_sql(cell_exprs: Sequence[str]) -> str:
    """Build SQL for a row's XML from each cell's type and content SQL, omitting null cells."""
    cell_elements = (
        f"""concat('<c r="{_column_letters(index)}{ROW_NUMBER_PLACEHOLDER}"', {expr}, '</c>')"""
        for index, expr in enumerate(cell_exprs)
    )
    return f"""concat_ws('', '<row r="{ROW_NUMBER_PLACEHOLDER}">', {", ".join(cell_elements)}, '</row>')"""


def _number_cell_sql(expr: str) -> str:
    return f"""
        if({expr} IN ('NaN', 'Infinity', '-Infinity'), ' t="e"><v>#NUM!</v>',
           concat('><v>', {expr}, '</v>'))"""


def _text_cell_sql(expr: str) -> str:
    escaped = f"""
        array_join(transform(split(regexp_replace({expr}, '{_ESCAPE_PREFIX_PATTERN}', '_x005F_'), ''), c ->
            CASE WHEN c NOT RLIKE r'{_XML_SPECIAL_CHARS}' THEN c
                 WHEN c IN ('&', '<', '>', '\\r') THEN format_string('&#%d;', ascii(c))
                 ELSE format_string('_x%04X_', ascii(c)) END), '')"""
    content = f"if({expr} RLIKE r'{_XML_SPECIAL_CHARS}|{_ESCAPE_PREFIX_PATTERN}', {escaped}, {expr})"
    return f"""concat(' t="inlineStr"><is><t xml:space="preserve">', {content}, '</t></is>')"""


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )
