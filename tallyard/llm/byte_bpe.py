"""Byte-level BPE encoding that tokenizes each distinct word once per task.

The tokenizer pre-tokenizes text with a fixed regex and never merges across those boundaries.
Splitting at guaranteed boundaries therefore preserves the token IDs, and most of the resulting
fragments repeat, so they can be cached.
"""

import json
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyard.llm.batches import FragmentCache, split_fragments

# Exclusive upper bound on whitespace code points.
_WHITESPACE_CODEPOINT_LIMIT = 0x3001


def read_tokenizer_json(path: str) -> str:
    """Read a ``tokenizers`` JSON file and validate that it works with ``ByteBpeEncoder``."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_standard = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or not is_standard
    ):
        raise ValueError(
            f"{path} is not a byte-level tokenizer with the standard split pattern"
        )
    return tokenizer_json


class ByteBpeEncoder:
    """Encode texts to token IDs without adding special tokens.

    Special tokens that appear in the input are encoded as plain text.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._may_cut = _build_safe_split_table()
        self._memo = FragmentCache(pa.list_(pa.uint32()))

    def __call__(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs and the offsets of each text within it."""
        fragments, text_offsets = split_fragments(texts, self._may_cut)
        encoded = self._memo.values(fragments, self._encode_fragments)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[text_offsets]

    def _encode_fragments(self, fragments: list[str]) -> pa.ListArray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [fragments], is_pretokenized=True, add_special_tokens=False
        )
        token_ids = np.array(encoding.ids, np.uint32)
        byte_offsets = np.cumsum(
            [0, *(len(fragment.encode()) for fragment in fragments)]
        )
        offsets = np.searchsorted(
            np.cumsum(self._token_bytes[token_ids]), byte_offsets, "right"
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), token_ids)


def _build_safe_split_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that are safe to split between.

    The pre-tokenizer always splits where ASCII letters end and where whitespace begins.
    """
    letters = list(string.ascii_letters.encode())
    non_letters = [byte for byte in range(128) if byte not in letters]
    whitespace = filter(str.isspace, map(chr, range(_WHITESPACE_CODEPOINT_LIMIT)))
    non_space_end_bytes = sorted(
        set(range(256)) - {char.encode()[-1] for char in whitespace}
    )
    can_split = np.zeros((256, 256), bool)
    can_split[np.ix_(letters, non_letters)] = True
    can_split[np.ix_(non_space_end_bytes, list(b" \n"))] = True
    return can_split
