"""Harmonic bin packing of documents into training sequences.

A piece with length in ``(capacity / (k + 1), capacity / k]`` belongs to size class ``k``, and a
sequence of that class is closed once it holds ``k`` pieces. The last class packs all shorter
pieces using next-fit. Each task keeps one open sequence per class and runs independently, so no
global sort or shuffle is needed.

An unsplit piece could fill as little as half of its slot. A piece that would need too much padding
is therefore split into one that exactly fills the next smaller slot size, plus a remainder.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.llm.batches import map_slices, texts_of, select_text_input
from tallyard.llm.byte_bpe import ByteBpeEncoder, read_tokenizer_json

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class HarmonicSizeClasses:
    """Defines ``count`` size classes for sequences of ``capacity`` tokens.

    A document is split if its padding would otherwise exceed ``max_padding`` times its length.
    With ``max_padding=1``, only documents longer than a sequence are split.
    """

    capacity: int = 2048
    count: int = 32
    max_padding: float = 0.02

    def of(self, length: int) -> int:
        return min(self.capacity // length, self.count)

    def cut(self, num_tokens: int) -> Iterator[tuple[int, int]]:
        """Yield the start offset and length of each piece of a document."""
        start = 0
        while start < num_tokens:
            length = min(num_tokens - start, self.capacity)
            size_class = self.of(length)
            if (
                size_class < self.count
                and self.capacity // size_class - length > self.max_padding * num_tokens
            ):
                length = self.capacity // (size_class + 1)
            yield start, length
            start += length


class _Piece(NamedTuple):
    doc_id: Any
    start: int
    doc_tokens: int
    length: int
    token_ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    size_classes: HarmonicSizeClasses = HarmonicSizeClasses(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and pack the token ids into sequences.

    Returns one row per sequence with its ``sequence_id``, ``size_class``, unpadded ``token_ids``
    (bytes, see ``ID_TYPE``) and the ``pieces`` that map tokens to their source documents.
    Sequences still open at the end of a task are repacked into sequences of class 0.

    A null or empty text produces only the EOS token. Long texts are split into as many pieces as
    needed. Every row is packed, including duplicates and rows with null keys. Other columns are
    ignored, and empty input produces no sequences.
    """
    source = select_text_input(docs, text, {key: "doc_id"})
    key_type = source.schema["doc_id"].dataType.simpleString()
    piece_ddl = f"doc_id {key_type}, start BIGINT, length BIGINT, doc_tokens BIGINT, offset BIGINT"
    schema = StructType.fromDDL(
        f"size_class INT, token_ids BINARY, pieces ARRAY<STRUCT<{piece_ddl}>>"
    )
    row_type = pa.struct(to_arrow_schema(schema))
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_json(tokenizer_path)
    )

    def to_record_batch(
        sequences: Iterator[tuple[int, list[_Piece]]],
    ) -> pa.RecordBatch:
        rows = [_build_sequence_row(*sequence) for sequence in sequences]
        return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteBpeEncoder(tokenizer_bc.value)
        packer = _SequencePacker(size_classes)
        for batch in batches:
            yield to_record_batch(
                packer.add(_tokenize_into_pieces(batch, encoder, eos_id, size_classes))
            )
        yield to_record_batch(packer.finish())

    sequences = map_slices(source, pack_partition, schema)
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece: document and sequence offsets, ``token_ids`` and their CRC-32."""
    itemsize = ID_TYPE.itemsize
    piece_ids_sql = (
        f"substring(token_ids, int(offset * {itemsize} + 1), int(length * {itemsize}))"
    )
    return (
        sequences.selectExpr("inline(pieces)", "sequence_id", "size_class", "token_ids")
        .withColumn("token_ids", F.expr(piece_ids_sql))
        .selectExpr(
            *(
                "doc_id",
                "start",
                "length",
                "crc32(token_ids) AS ids_crc32",
                "doc_tokens",
            ),
            *("sequence_id", "offset", "size_class", "token_ids"),
        )
    )


class _SequencePacker:
    """Packs the pieces of one task, keeping one open sequence per size class."""

    def __init__(self, size_classes: HarmonicSizeClasses):
        self._classes = size_classes
        self._open: dict[int, list[_Piece]] = defaultdict(list)
        self._used: dict[int, int] = defaultdict(int)

    def add(self, pieces: Iterator[_Piece]) -> Iterator[tuple[int, list[_Piece]]]:
        """Add pieces and yield ``(size_class, pieces)`` for each completed sequence."""
        for piece in pieces:
            size_class = self._classes.of(piece.length)
            if self._used[size_class] + piece.length > self._classes.capacity:
                yield self._close(size_class)
            self._open[size_class].append(piece)
            self._used[size_class] += piece.length
            if len(self._open[size_class]) == size_class < self._classes.count:
                yield self._close(size_class)

    def finish(self) -> Iterator[tuple[int, list[_Piece]]]:
        """Repack leftover pieces using first-fit decreasing to avoid underfilled sequences."""
        pending = [piece for pieces in self._open.values() for piece in pieces]
        pending.sort(key=lambda piece: -piece.length)
        while pending:
            remaining_capacity = self._classes.capacity
            packed = []
            deferred = []
            for piece in pending:
                if piece.length <= remaining_capacity:
                    packed.append(piece)
                    remaining_capacity -= piece.length
                else:
                    deferred.append(piece)
            pending = deferred
            yield 0, packed

    def _close(self, size_class: int) -> tuple[int, list[_Piece]]:
        del self._used[size_class]
        return size_class, self._open.pop(size_class)


def _tokenize_into_pieces(
    batch: pa.RecordBatch,
    encoder: ByteBpeEncoder,
    eos_id: int,
    size_classes: HarmonicSizeClasses,
) -> Iterator[_Piece]:
    token_ids, offsets = encoder(texts_of(batch))
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()
    itemsize = ID_TYPE.itemsize
    for doc_id, doc_start, doc_end in zip(
        batch["doc_id"].to_pylist(), offsets, offsets[1:]
    ):
        doc_bytes = (
            token_ids[doc_start:doc_end].astype(ID_TYPE, copy=False).tobytes()
            + eos_bytes
        )
        num_tokens = len(doc_bytes) // itemsize
        for start, length in size_classes.cut(num_tokens):
            piece_bytes = doc_bytes[start * itemsize : (start + length) * itemsize]
            yield _Piece(doc_id, start, num_tokens, length, piece_bytes)


def _build_sequence_row(size_class: int, pieces: list[_Piece]) -> tuple:
    piece_metadata, offset = [], 0
    for piece in pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
        )
        offset += piece.length
    return size_class, b"".join(piece.token_ids for piece in pieces), piece_metadata
