"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every vocabulary piece that occurs in a text. A Viterbi pass over
these matches tracks only the best score and its token count at each position, so it needs no
lattice or backtracking.

Texts are first split between characters that are never adjacent in any piece. Every segmentation
has a boundary there, so fragments are counted independently and their counts are cached.
"""

import json
import math
from collections.abc import Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tallyard.llm.batches import FragmentCache, split_fragments, map_texts

# The symbol that represents a space in vocabulary pieces.
SPACE_MARK = "▁"
# An unknown character scores this much less than the least likely piece.
_UNKNOWN_PENALTY = 10.0


class Vocabulary(NamedTuple):
    """A unigram vocabulary with a score for each piece that can match text.

    With ``byte_fallback`` an unknown character counts as one token per UTF-8 byte. Without it,
    consecutive unknown characters count as a single token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool


def read_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a SentencePiece model or a unigram ``tokenizers`` JSON file."""
    if path.endswith(".json"):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        if model["type"] != "Unigram":
            raise ValueError(f"{path} holds no scored pieces")
        reserved = {token["content"] for token in config["added_tokens"]}
        reserved |= {f"<0x{byte:02X}>" for byte in range(256)}
        scores = {
            piece: score
            for piece_id, (piece, score) in enumerate(model["vocab"])
            if piece not in reserved and piece_id != model["unk_id"]
        }
        return Vocabulary(scores, model.get("byte_fallback", False))
    model = SentencePieceProcessor(model_file=path)
    piece_ids = range(model.get_piece_size())
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    regular_ids = (
        i for i in piece_ids if not any(check(i) for check in special_checks)
    )
    scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
    return Vocabulary(scores, any(map(model.is_byte, piece_ids)))


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_cols`` and ``n_tokens``, the token count of each text's best segmentation.

    As in SentencePiece, a space is prepended to each text, and score ties are broken in favour of
    the longest last piece. No other normalisation is applied.

    Null or empty texts have zero tokens, and long texts are not truncated. Every row gets a count,
    including duplicates and rows with nulls; empty input gives empty output. An ``n_tokens``
    column in ``keep_cols`` is replaced, and columns outside ``keep_cols`` are dropped.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    return map_texts(
        docs,
        text_col,
        keep_cols,
        lambda: _TokenCounter(*broadcast_vocab.value),
        "n_tokens BIGINT",
    )


class _TokenCounter:
    """Per-task kernel that counts tokens in Arrow batches of text."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        pieces = {
            piece.replace(SPACE_MARK, " "): score for piece, score in scores.items()
        }
        self._matcher = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self._matcher.add_word(piece, (len(piece), score))
        self._matcher.make_automaton()
        self._alphabet = frozenset(piece for piece in pieces if len(piece) == 1)
        self._unknown_score = min(pieces.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._may_cut = self._forced_cuts(pieces)
        self._memo = FragmentCache(pa.int64())

    def __call__(self, texts: pa.StringArray) -> list[np.ndarray]:
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, SPACE_MARK, " "), " "
        )
        fragments, offsets = split_fragments(prefixed, self._may_cut)
        fragment_counts = self._memo.values(
            fragments, lambda uncached: pa.array(map(self._count, uncached), pa.int64())
        )
        counts = np.add.reduceat(fragment_counts.to_numpy(), offsets[:-1])
        return [np.where(pc.binary_length(texts).to_numpy() > 0, counts, 0)]

    def _count(self, fragment: str) -> int:
        """Count the tokens in the fragment's best segmentation.

        Matches are ordered by end position, longest first, so ties keep the longest last piece.
        """
        matches = self._matcher.iter(fragment)
        unknown_score = self._unknown_score
        if not self._alphabet.issuperset(fragment):
            unknown_indices = (
                i for i, char in enumerate(fragment) if char not in self._alphabet
            )
            unknown_matches = [(i, (1, unknown_score)) for i in unknown_indices]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])
        best_scores = [0.0] + [-math.inf] * len(fragment)
        counts = [0] * len(best_scores)
        ends_with_unknown = [False] * len(best_scores)
        for last_index, (length, score) in matches:
            end = last_index + 1
            start = end - length
            if (path_score := best_scores[start] + score) > best_scores[end]:
                if score != unknown_score:
                    n_tokens = 1
                elif self._byte_fallback:
                    n_tokens = len(fragment[last_index].encode())
                else:
                    n_tokens = 0 if ends_with_unknown[start] else 1
                best_scores[end], counts[end] = path_score, counts[start] + n_tokens
                ends_with_unknown[end] = score == unknown_score
        return counts[-1]

    def _forced_cuts(self, pieces: Mapping[str, float]) -> np.ndarray:
        """Return a mask of byte pairs that occur in no piece and are safe to split between.

        At least one byte must be a known character, so runs of unknown characters are not split.
        """
        known_bytes = [byte for byte in range(128) if chr(byte) in self._alphabet]
        can_split = np.zeros((256, 256), bool)
        can_split[known_bytes, :] = can_split[:, known_bytes] = True
        for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
            can_split[pair] = False
        return can_split
