"""Stream rendered sheet rows into XLSX files (ECMA-376) using constant memory.

This module is pickled by value and shipped to the executors, so it must not import from tallyard.
"""

import hashlib
import io
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from uuid import uuid4
from xml.sax.saxutils import quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType

# Replaced with the row number on write. It is illegal in XML, so it cannot collide with content.
ROW_NUMBER_PLACEHOLDER = "\x01"

# XML namespaces and content types required by the XLSX format.
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_SPREADSHEET_CONTENT_TYPE = (
    "application/vnd.openxmlformats-officedocument.spreadsheetml"
)
_RELATIONSHIPS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"

_PROLOG = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'


def save_workbooks(
    batches: Iterator[pa.RecordBatch], headers: dict[str, str], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    """Write one file per key from sorted (key, sheet_no, row) batches and yield its metadata.

    ``headers`` maps each sheet name to its rendered header row, in tab order.
    Each file is written to a temporary path and then moved into place, so a failed or retried
    task never leaves a partial workbook.
    """
    # Arrow uses s3 in place of Hadoop's s3a scheme.
    fs, output_dir = FileSystem.from_uri(re.sub("^s3a:", "s3:", folder_uri))
    fs.create_dir(output_dir)
    rows = chain.from_iterable(
        zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
        )
        for batch in batches
    )
    for key, workbook_rows in groupby(rows, itemgetter(0)):
        name = file_name(key)
        temp_path = f"{output_dir}/.{uuid4().hex}.draft"
        try:
            with fs.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
                row_counts = _write_workbook(stream, headers, workbook_rows)
            fs.move(temp_path, f"{output_dir}/{name}")
        finally:
            if fs.get_file_info(temp_path).type == FileType.File:
                fs.delete_file(temp_path)
        yield pa.RecordBatch.from_pydict(
            {"key": [key], "file": [name], "row_counts": [row_counts]}
        )


def file_name(key: str) -> str:
    """Return a sanitized, readable file name that is deterministic and unique per key."""
    slug = re.sub(r"[^\w.-]+", "_", key).strip("._")[:48] or "workbook"
    return f"{slug}-{hashlib.sha256(key.encode()).hexdigest()[:16]}.xlsx"


def _write_workbook(
    stream: BinaryIO, headers: dict[str, str], rows: Iterable[tuple]
) -> list[int]:
    header_rows = {
        sheet_no: row.encode() for sheet_no, row in enumerate(headers.values(), start=1)
    }
    with ZipFile(stream, "w", ZIP_DEFLATED, compresslevel=1) as archive:
        for part, content in _package_parts(list(headers)).items():
            archive.writestr(part, _PROLOG + content)
        row_counts = {
            sheet_no: _write_sheet(
                archive, sheet_no, header_rows[sheet_no], map(itemgetter(2), sheet_rows)
            )
            for sheet_no, sheet_rows in groupby(rows, itemgetter(1))
        }
        return [
            row_counts.get(sheet_no) or _write_sheet(archive, sheet_no, header, [])
            for sheet_no, header in header_rows.items()
        ]


def _write_sheet(
    archive: ZipFile, sheet_no: int, header: bytes, rows: Iterable[bytes]
) -> int:
    placeholder = ROW_NUMBER_PLACEHOLDER.encode()
    member = archive.open(f"xl/worksheets/sheet{sheet_no}.xml", "w")
    with io.BufferedWriter(member, 1 << 16) as writer:
        writer.write(f'{_PROLOG}<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode())
        for row_no, row in enumerate(chain([header], rows), start=1):
            writer.write(row.replace(placeholder, b"%d" % row_no))
        writer.write(b"</sheetData></worksheet>")
    return row_no - 1


def _package_parts(sheet_names: Sequence[str]) -> dict[str, str]:
    type_overrides = sheet_elements = sheet_rels = ""
    for sheet_no, name in enumerate(sheet_names, start=1):
        part = f"worksheets/sheet{sheet_no}.xml"
        content_type = f"{_SPREADSHEET_CONTENT_TYPE}.worksheet+xml"
        type_overrides += (
            f'<Override PartName="/xl/{part}" ContentType="{content_type}"/>'
        )
        sheet_elements += (
            f'<sheet name={quoteattr(name)} sheetId="{sheet_no}" r:id="rId{sheet_no}"/>'
        )
        sheet_rels += f'<Relationship Id="rId{sheet_no}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{part}"/>'
    workbook_rel = f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>'
    rels_template = (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{{}}</Relationships>'
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types">'
            f'<Default Extension="rels" ContentType="{_RELATIONSHIPS_CONTENT_TYPE}"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" '
            f'ContentType="{_SPREADSHEET_CONTENT_TYPE}.sheet.main+xml"/>{type_overrides}</Types>'
        ),
        "_rels/.rels": rels_template.format(workbook_rel),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheet_elements}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": rels_template.format(sheet_rels),
    }
