"""Decode the records of a single XML or CSV document.

Spark's readers parse these formats record by record, so they cannot detect a truncated file or
report a record's position within its file.
"""

import csv
import io
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree


def xml_records(
    body: str | bytes, row_tag: str, tags: Sequence[str]
) -> Iterator[tuple]:
    """Yield the record number and field values for each ``row_tag`` child of the root.

    The value for each of ``tags`` is the text of the first matching child, or None if absent.
    """
    rows = (child for child in ElementTree.fromstring(body) if child.tag == row_tag)
    for record_no, row in enumerate(rows, start=1):
        children = (row.find(tag) for tag in tags)
        yield record_no, *(
            None if child is None else "".join(child.itertext()) for child in children
        )


def csv_records(body: str | bytes, key: str) -> Iterator[tuple]:
    """Yield each record's number, ``key`` value and remaining (column name, value) pairs."""
    text = body if isinstance(body, str) else body.decode()
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    stream = io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    rows = filter(None, csv.reader(stream, strict=True))
    header = next(rows, [])
    if key not in header:
        raise ValueError(f"the header has no column {key}")
    for record_no, cells in enumerate(rows, start=1):
        if len(cells) != len(header):
            raise ValueError(
                f"record {record_no} has {len(cells)} cells, not {len(header)}"
            )
        record = {}
        for name, cell in zip(header, cells):
            record.setdefault(name, cell or None)
        yield record_no, record.pop(key), list(record.items())
