"""Builders for test input files, and naive reference readers for verifying results."""

import io
import json
import re
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import escape

import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tests.support.tables import collect_tuples

HEADERS = [
    "Мастер",
    "ВИН",
    "Операция",
    "кол-часов",
    "Цена ремонта",
    "Год",
    "Производитель",
    "Модель",
]

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_DOCUMENT_RELS_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_XMLNS = (
    'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
)


def write_files(folder: Path, contents: Mapping[str, str | bytes]) -> str:
    for name, body in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(body.encode() if isinstance(body, str) else body)
    return str(folder)


def format_client_line(name: str, passport: str, license: str, vin: str) -> str:
    return f"{name:34}{passport:10}{license:6}  {vin:17}"


def workbook(
    sheets: Mapping[str, Sequence[Sequence] | str],
    strings: Sequence[str] = (),
    styles: str = "",
) -> bytes:
    """Build an XLSX file from sheets given as rows of values or as raw XML.

    Raw XML sheets can reference the shared ``strings`` and ``styles``, which are also raw XML.
    Sheets are stored in reverse, so that tab order differs from ZIP member order.
    """
    strings = list(strings)

    def build_cell(address: str, value) -> str:
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        escaped = escape(value, {"_x": "_x005F_x", "\r": "_x000D_"})
        strings.append(f'<t xml:space="preserve">{escaped}</t>')
        return f'<c r="{address}" t="s"><v>{len(strings) - 1}</v></c>'

    def build_row(row_no: int, values: Sequence) -> str:
        cells = (
            build_cell(f"{chr(65 + i)}{row_no}", v)
            for i, v in enumerate(values)
            if v is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    def build_rel(rel_id: str, kind: str, target: str) -> str:
        return f'<Relationship Id="{rel_id}" Type="{_DOCUMENT_RELS_URI}/{kind}" Target="{target}"/>'

    parts = {"xl/styles.xml": f"<styleSheet {_SPREADSHEET_XMLNS}>{styles}</styleSheet>"}
    sheets_xml = ""
    rels_xml = "".join(
        build_rel(kind, kind, f"{kind}.xml") for kind in ("sharedStrings", "styles")
    )
    for index, (name, rows) in enumerate(sheets.items()):
        member = f"worksheets/sheet{len(sheets) - index}.xml"
        data = (
            rows
            if isinstance(rows, str)
            else "".join(build_row(n, r) for n, r in enumerate(rows, 1))
        )
        parts[f"xl/{member}"] = (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{data}</sheetData></worksheet>"
        )
        sheets_xml += (
            f'<sheet name="{escape(name)}" sheetId="{9 - index}" r:id="tab{index}"/>'
        )
        rels_xml += build_rel(f"tab{index}", "worksheet", member)
    root_rel = build_rel("book", "officeDocument", "/xl/workbook.xml")
    parts |= {
        "_rels/.rels": f"<Relationships {_PACKAGE_RELS_XMLNS}>{root_rel}</Relationships>",
        "xl/_rels/workbook.xml.rels": f"<Relationships {_PACKAGE_RELS_XMLNS}>{rels_xml}</Relationships>",
        "xl/workbook.xml": (
            f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_DOCUMENT_RELS_URI}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{''.join(f'<si>{s}</si>' for s in strings)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for member, content in sorted(parts.items()):
            archive.writestr(zipfile.ZipInfo(member), content)
    return buffer.getvalue()


def read_workbook(body: bytes) -> dict[str, dict[int, dict[str, str | float]]] | None:
    """Return non-empty cells by sheet name, row number and column, or None if unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(body))
        parts = {
            name: minidom.parseString(archive.read(name)) for name in archive.namelist()
        }
    except (zipfile.BadZipFile, ExpatError):
        return None

    def find_elements(member: str, tag: str) -> list:
        return parts[member].getElementsByTagName(tag) if member in parts else []

    def extract_text(node, tag: str) -> str:
        escaped = "".join(map(_get_node_text, node.getElementsByTagName(tag)))
        return re.sub("_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), escaped)

    strings = [
        extract_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    members_by_id = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target")
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    sheets = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        rows = sheets[sheet.getAttribute("name")] = {}
        for cell in find_elements(members_by_id[sheet.getAttribute("r:id")], "c"):
            column, row_no = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            value = extract_text(cell, "v") or extract_text(cell, "t")
            if value and cell.getAttribute("t") in ("s", ""):
                value = strings[int(value)] if cell.getAttribute("t") else float(value)
            if value != "":
                rows.setdefault(int(row_no), {})[column] = value
    return sheets


def delivered(data_dir: str, table: str) -> list[tuple]:
    """Return (file_no, file_name, body) for each file stored in the table, in source order."""
    return sorted(collect_tuples(pq.read_table(f"{data_dir}/{table}.parquet")))


def read_task_sheets(data_dir: str) -> Iterator[tuple]:
    """Yield (file_no, sheet_no, name, headers, rows), with cells as strings keyed by column."""
    for file_no, _, body in delivered(data_dir, "task_workbooks"):
        for sheet_no, (name, cells) in enumerate(
            (read_workbook(body) or {}).items(), start=1
        ):
            text_rows = [
                {
                    column: (
                        value
                        if isinstance(value, str)
                        else str(value).removesuffix(".0")
                    )
                    for column, value in cells.get(row_no, {}).items()
                }
                for row_no in range(1, max(cells, default=1) + 1)
            ]
            yield file_no, sheet_no, name, text_rows[0], text_rows[1:]


def read_raw_tasks(data_dir: str) -> list[tuple]:
    """Return (file_no, sheet_no, sheet_row, the eight cells, sheet name) for each task row."""
    tasks = []
    for file_no, sheet_no, name, headers, rows in read_task_sheets(data_dir):
        column_by_header = {
            text.strip(): column for column, text in reversed(headers.items())
        }
        for row_no, row in enumerate(rows, start=2):
            tasks.append(
                (
                    file_no,
                    sheet_no,
                    row_no,
                    *(row.get(column_by_header.get(h)) for h in HEADERS),
                    name,
                )
            )
    return tasks


def as_task_rows(tasks: Sequence[tuple], first_row_no: int = 1) -> list[tuple]:
    """Convert ``read_raw_tasks`` output to the schema of the source task table."""
    return [
        (n, "delivered", task[11], *task[3:11])
        for n, task in enumerate(tasks, first_row_no)
    ]


def bigint(digits: str) -> int | None:
    return int(digits) if digits and int(digits) < 2**63 else None


def price(text: str | None) -> int | None:
    return bigint(re.sub("[^0-9]", "", text or ""))


def build_avro_file(
    spark: SparkSession, schema: dict, records: Sequence[dict], codec="null"
) -> bytes:
    """Build an Avro container file with the Java library, writing two records per block.

    ``records`` must follow Avro's JSON encoding.
    """
    jvm = spark._jvm
    avro = jvm.org.apache.avro
    avro_schema = avro.Schema.Parser().parse(json.dumps(schema))
    buffer = jvm.java.io.ByteArrayOutputStream()
    writer = avro.file.DataFileWriter(avro.generic.GenericDatumWriter(avro_schema))
    writer.setCodec(avro.file.CodecFactory.fromString(codec)).create(
        avro_schema, buffer
    )
    reader = avro.generic.GenericDatumReader(avro_schema)
    for index, record in enumerate(records):
        decoder = avro.io.DecoderFactory.get().jsonDecoder(
            avro_schema, json.dumps(record)
        )
        writer.append(reader.read(None, decoder))
        if index % 2:
            writer.sync()
    writer.close()
    return bytes(buffer.toByteArray())


def build_road_file(
    spark: SparkSession, roads: Sequence[tuple], codec: str = "null"
) -> bytes:
    fields = [
        {"name": "DOR_ID", "type": "int"},
        {"name": "NAME", "type": ["null", "string"]},
    ]
    records = [
        {"DOR_ID": code, "NAME": name if name is None else {"string": name}}
        for code, name in roads
    ]
    return build_avro_file(
        spark, {"type": "record", "name": "road", "fields": fields}, records, codec
    )


def read_road_records(spark: SparkSession, data_dir: str) -> list[tuple]:
    """Read (file_no, record_no, dor_id, dor_name) from complete files with Avro's Java library."""
    jvm = spark._jvm
    records = []
    for file_no, _, body in delivered(data_dir, "road_files"):
        # A complete container ends with the same sync marker that ends its header.
        if body.count(body[-16:]) < 2:
            continue
        try:
            stream = jvm.org.apache.avro.file.DataFileStream(
                jvm.java.io.ByteArrayInputStream(body),
                jvm.org.apache.avro.generic.GenericDatumReader(),
            )
            decoded = [json.loads(record.toString()) for record in stream]
        except Py4JJavaError:
            continue
        records += [
            (file_no, n, r["DOR_ID"], r["NAME"]) for n, r in enumerate(decoded, start=1)
        ]
    return records


def build_indicator_file(entries: Sequence[tuple]) -> str:
    rows = (
        f"<row><VAR_ID>{code}</VAR_ID><NAME>{escape(name or '')}</NAME></row>"
        for code, name in entries
    )
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<data>{"".join(rows)}</data>'


def read_indicator_records(data_dir: str) -> list[tuple]:
    """Read (file_no, record_no, var_id, var_name) from XML files, skipping malformed files."""

    def find_children(node, tag: str) -> list:
        return [child for child in node.childNodes if child.nodeName == tag]

    records = []
    for file_no, _, body in delivered(data_dir, "indicator_files"):
        try:
            root = minidom.parseString(body).documentElement
        except ExpatError:
            continue
        for record_no, row in enumerate(find_children(root, "row"), start=1):
            texts = (
                "".join(map(_get_node_text, find_children(row, tag)[:1]))
                for tag in ("VAR_ID", "NAME")
            )
            records.append(
                (file_no, record_no, *(text.strip() or None for text in texts))
            )
    return records


def _get_node_text(node) -> str:
    text_types = (node.TEXT_NODE, node.CDATA_SECTION_NODE)
    return "".join(
        child.data for child in node.childNodes if child.nodeType in text_types
    )
