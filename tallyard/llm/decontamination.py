"""Detect exact and fuzzy matches of benchmark items in documents using q-gram filtering.

One edit changes at most ``q`` of a passage's character q-grams. A match of ``m`` characters
within ``k`` edits therefore shares at least ``m + 1 - q (k + 1)`` q-grams with the passage, all on
``k + 1`` adjacent diagonals (text position minus passage position). Shared q-grams are counted in
overlapping diagonal bands. Only bands that reach this bound can contain a match, so edit distance
is computed only there, by extending outwards from the shared q-grams. Items are indexed in full,
so a passage can start at any offset. The filter has no false negatives.

The benchmark is broadcast in blocks of bounded size. A single block requires no shuffle.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.alignment import Anchors, furthest_reach
from tallyard.llm.batches import (
    Kernel,
    alias_passthrough_columns,
    map_texts,
    select_text_input,
)
from tallyard.operators.joins import join_on
from tallyard.workspace import materialize

_RESULTS = ("contaminated", "matches")
_SPACE = ord(" ")
_SENTENCE_BREAK = re.compile(r"[\n.?!:;。？！]")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Sentinels that delimit documents and items. No character normalizes to either value.
_TEXT_MARK, _ITEM_MARK = 0, 1
# Limits on the texts, q-gram hits and alignment seeds that a task holds in memory at once.
_TEXTS_PER_BATCH = 512
_HITS_PER_BATCH = 1 << 20
_SEEDS_PER_BATCH = 4096


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a benchmark item.

    Texts are lowercased and each run of non-alphanumeric characters is collapsed to one space. A
    *passage* is any substring of an item with at least ``passage_chars`` characters, or the whole
    item if it is shorter. It matches if the edit distance is at most ``edit_percent`` of its
    length. Every matching passage contains a matching one shorter than twice ``passage_chars``,
    which caps the number of edits to try.

    Items shorter than ``min_chars`` would match ordinary text by chance, so they must match
    exactly and appear as a standalone sentence or line. A ``q`` that is too large for a passage's
    edit budget could miss matches and is rejected.
    """

    edit_percent: int = 10
    passage_chars: int = 50
    min_chars: int = 32
    q: int = 8

    def __post_init__(self):
        if (self.shared_grams(self.lengths()) < 1).any():
            raise ValueError("A copy might share no q-gram: lower q or the edits")

    def lengths(self) -> np.ndarray:
        """Return the passage lengths that must be checked to detect a match."""
        return np.arange(
            min(self.min_chars, self.passage_chars), 2 * self.passage_chars
        )

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        return lengths * self.edit_percent // 100

    def shared_grams(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of shared q-grams for each length (the q-gram lemma)."""
        return lengths + 1 - self.q * (self.edits(lengths) + 1)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    item_key: str = "item_id",
    item_text: str = "text",
    block_chars: int = 1 << 20,
) -> DataFrame:
    """Return the ``keep`` columns, a ``contaminated`` flag and the ``matches`` for each document.

    Each match has the ``item_id``, ``start`` and ``end`` (zero-based character offsets, end
    exclusive) and ``edits`` of a matched passage. An item's best match is the one with the most
    unused edit budget, with ties broken by fewest edits and then by position. Further matches are
    reported if they cover at least another passage length of the item. The documents are scanned
    once per ``block_chars`` of benchmark text.

    Null or empty documents and items never match, and long texts are not truncated. Every input
    row gets a result, including duplicates and rows with nulls. Duplicate items are reported
    once. An empty benchmark flags no documents. Result columns replace ``keep`` columns of the
    same name.
    """
    aliases = alias_passthrough_columns(keep, _RESULTS)
    items = select_text_input(benchmark, item_text, {item_key: "item_id"})
    item_type = items.schema["item_id"].dataType.simpleString()
    matches_type = (
        f"ARRAY<STRUCT<item_id {item_type}, start BIGINT, end BIGINT, edits INT>>"
    )
    num_blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars

    def broadcast_index(block: int) -> Broadcast:
        in_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        block_items = items.filter(in_block).distinct().collect()
        return docs.sparkSession.sparkContext.broadcast(
            tuple(_Index.of(block_items, rule))
        )

    def search(
        df: DataFrame, index: Broadcast, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        def create_kernel() -> Kernel:
            return _Index(*index.value).search

        return map_texts(
            df, "text", passthrough_cols, create_kernel, f"matches {matches_type}"
        )

    def match_block(docs_with_id: DataFrame, block: int) -> DataFrame:
        index = broadcast_index(block)
        matched = materialize(
            search(docs_with_id, index, ["row"]).filter("size(matches) > 0")
        )
        index.destroy()
        return matched

    input_df = select_text_input(docs, text, aliases)
    if num_blocks == 1:
        result_df = search(input_df, broadcast_index(0), list(aliases.values()))
    else:
        docs_with_id = materialize(
            input_df.withColumn("row", F.monotonically_increasing_id())
        )
        matched = reduce(
            DataFrame.union, (match_block(docs_with_id, i) for i in range(num_blocks))
        )
        by_row = matched.groupBy("row").agg(
            F.flatten(F.collect_list("matches")).alias("matches")
        )
        result_df = join_on(docs_with_id, materialize(by_row), ["row"])
    matches_col = F.coalesce("matches", F.array())
    result_cols = F.size(matches_col) > 0, F.sort_array(F.array_distinct(matches_col))
    return result_df.select(*aliases.values(), *result_cols).toDF(*aliases, *_RESULTS)


class _Index(NamedTuple):
    """Inverted index from q-gram hashes to positions in a block of concatenated items."""

    rule: MatchRule
    folding: np.ndarray
    chars: np.ndarray
    # Per item: ID, start offset, minimum passage length and minimum shared q-grams for a match.
    item_ids: list
    starts: np.ndarray
    shortest: np.ndarray
    needed: np.ndarray
    # Maximum edits in a match, indexed by the number of shared q-grams.
    budgets: np.ndarray
    # Per q-gram hash: posting list offsets. Per posting: item index and position in ``chars``.
    bounds: np.ndarray
    is_used: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    # IDs of items shorter than ``min_chars``, keyed by normalized text.
    short_items: dict[bytes, list]

    @classmethod
    def of(cls, items: Iterable[tuple], rule: MatchRule) -> "_Index":
        char_map = np.array(
            [ord(c.lower()[0]) if c.isalnum() else _SPACE for c in _iter_bmp_chars()]
        )
        char_map = np.concatenate(
            [char_map, np.arange(len(char_map), 0x110000)]
        ).astype(np.uint32)
        item_ids, item_chars, short_items = [], [], {}
        for item_id, text in items:
            chars, _ = _normalize_chars(text, char_map)
            if len(chars) >= rule.min_chars:
                item_chars.append(chars)
                item_ids.append(item_id)
            elif len(chars):
                short_items.setdefault(chars.tobytes(), []).append(item_id)
        chars, starts = _concat_with_sentinels(item_chars, _ITEM_MARK)
        item_idx = np.repeat(np.arange(len(item_chars)), np.diff(starts))
        item_pos = np.arange(1, len(chars))
        in_bounds = item_pos + rule.q < starts[item_idx + 1]
        item_idx = item_idx[in_bounds]
        item_pos = item_pos[in_bounds]
        # Hash collisions only add candidate hits, and they are rare in a table this sparse.
        num_buckets = 1 << min((16 * len(item_idx) + 1).bit_length(), 23)
        hashes = _hash_qgrams(chars, rule.q, num_buckets)[item_pos]
        bucket_sizes = np.bincount(hashes, minlength=num_buckets)
        order = np.argsort(hashes)
        table = np.append(0, np.cumsum(bucket_sizes)).astype(np.int32), bucket_sizes > 0

        lengths = rule.lengths()
        shared = rule.shared_grams(rule.lengths())
        min_len = np.minimum(np.diff(starts) - 1, rule.passage_chars)
        min_hits = np.minimum.accumulate(shared[::-1])[::-1][min_len - lengths[0]]
        budgets = [
            rule.edits(lengths[shared <= n].max(initial=0))
            for n in range(shared.max() + 1)
        ]
        limits = (min_len, min_hits, np.array(budgets))
        postings = (item_idx[order], item_pos[order])
        return cls(
            rule,
            char_map,
            chars,
            item_ids,
            starts,
            *limits,
            *table,
            *postings,
            short_items,
        )

    def search(self, texts: pa.StringArray) -> list:
        batches = batched(texts.to_numpy(zero_copy_only=False), _TEXTS_PER_BATCH)
        matches = [
            doc_matches
            for batch in batches
            for doc_matches in self._passage_matches(batch)
        ]
        if self.short_items:
            for doc_matches, text in zip(matches, texts.to_pylist()):
                doc_matches.extend(self._short_matches(text))
        return [matches]

    def _short_matches(self, text: str) -> Iterator[tuple]:
        """Yield each short item's first exact match between two sentence boundaries."""
        chars, keep_mask = _normalize_chars(text, self.folding)
        offsets = np.flatnonzero(keep_mask)
        breaks = [match.start() for match in _SENTENCE_BREAK.finditer(text)]
        # A break between two words maps to the single space that its gap was collapsed to.
        gaps = np.searchsorted(offsets, breaks, "right") - 1
        bounds = [
            -1,
            *np.intersect1d(gaps, np.flatnonzero(chars == _SPACE)).tolist(),
            len(chars),
        ]
        seen = set()
        for i, left in enumerate(bounds):
            for right in bounds[
                i + 1 : bisect_right(bounds, left + self.rule.min_chars)
            ]:
                candidate = chars[left + 1 : right].tobytes()
                if candidate in self.short_items and candidate not in seen:
                    seen.add(candidate)
                    span = int(offsets[left + 1]), int(offsets[right - 1]) + 1
                    yield from (
                        (item_id, *span, 0) for item_id in self.short_items[candidate]
                    )

    def _passage_matches(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return each text's best match per item, plus any that cover an additional passage."""
        normalized, keep_masks = zip(
            *(_normalize_chars(text, self.folding) for text in texts)
        )
        chars, starts = _concat_with_sentinels(normalized, _TEXT_MARK)
        best_matches = defaultdict(lambda: defaultdict(dict))
        for seeds in self._seeds(chars):
            for row, item, item_start, item_end, *match in self._copies(
                chars, starts, *seeds
            ):
                by_span = best_matches[row][item]
                by_span[item_start, item_end] = min(
                    by_span.get((item_start, item_end), match), match
                )
        matches = [[] for _ in texts]
        for row, by_item in best_matches.items():
            offsets = np.flatnonzero(keep_masks[row])
            for item, by_span in by_item.items():
                uncovered = np.ones(self.starts[item + 1] - self.starts[item], bool)
                for (_, edits, start, end), (item_start, item_end) in sorted(
                    zip(by_span.values(), by_span)
                ):
                    if uncovered[item_start:item_end].sum() >= self.shortest[item]:
                        uncovered[item_start:item_end] = False
                        span = int(offsets[start]), int(offsets[end - 1]) + 1
                        matches[row].append((self.item_ids[item], *span, edits))
        return matches

    def _seeds(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield seed batches (positions, postings, edit budget) from bands with enough hits."""
        hashes = _hash_qgrams(chars, self.rule.q, len(self.is_used))
        positions = np.flatnonzero(self.is_used.take(hashes))
        if not len(positions):
            return
        hashes = hashes[positions]
        offsets = self.bounds.take(hashes)
        counts = self.bounds.take(hashes + 1) - offsets
        # Bins are wider than any edit budget, so a match's diagonals fit in two adjacent bins.
        width = int(self.budgets[-1]) + 1
        bins_per_item = (len(chars) + len(self.chars)) // width + 2
        for hit_batch in _iter_hit_batches(
            positions, counts, overlap=2 * self.rule.passage_chars + width
        ):
            sizes = counts[hit_batch]
            ends = np.cumsum(sizes)
            postings = np.arange(ends[-1]) + np.repeat(
                offsets[hit_batch] - ends + sizes, sizes
            )
            text_pos = np.repeat(positions[hit_batch], sizes)
            item_idx = self.owners[postings]
            item_pos = self.places[postings]
            band_hits = _count_band_hits(
                item_idx * bins_per_item
                + (text_pos + len(self.chars) - item_pos) // width
            )
            # Consecutive hits on a diagonal give the same alignment, so keep only the first.
            is_run_start = (chars[text_pos - 1] != self.chars[item_pos - 1]) | (
                text_pos == text_pos[0]
            )
            seeds = np.flatnonzero(is_run_start & (band_hits >= self.needed[item_idx]))
            budgets = self.budgets.take(band_hits[seeds], mode="clip")
            for budget in np.unique(budgets).tolist():
                seed_group = seeds[budgets == budget]
                for batch in np.array_split(
                    seed_group, -(-len(seed_group) // _SEEDS_PER_BATCH)
                ):
                    yield text_pos[batch], postings[batch], budget

    def _copies(
        self,
        chars: np.ndarray,
        starts: np.ndarray,
        at: np.ndarray,
        hits: np.ndarray,
        budget: int,
    ) -> list[list[int]]:
        """Extend each seed in both directions and return its best match, if any.

        Each match holds the row, item, item span, excess over the edit budget, edits and text span.
        """
        rows = np.searchsorted(starts[1:] - 1, at, "right")
        items = self.owners[hits]
        # A hit caused by a hash collision may start on a sentinel.
        text = Anchors(
            chars, np.maximum(at, starts[rows]), starts[rows], starts[rows + 1] - 1
        )
        item_bounds = self.starts[items], self.starts[items + 1] - 1
        item = Anchors(self.chars, self.places[hits], *item_bounds)
        item_bwd, text_bwd = furthest_reach(item, text, -1, budget)
        item_fwd, text_fwd = furthest_reach(item, text, 1, budget)
        seeds = np.flatnonzero(item_bwd[-1] + item_fwd[-1] >= self.shortest[items])

        # Enumerate every split of edits between the two sides of the seed, fewest edits first.
        edits, left_edits = np.tril_indices(budget + 1)
        lengths = (
            item_bwd[:, seeds][left_edits] + item_fwd[:, seeds][edits - left_edits]
        )
        excess = 100 * edits[:, None] - self.rule.edit_percent * lengths
        excess[lengths < self.shortest[items[seeds]]] = 1
        best = excess.argmin(axis=0)
        excess = excess.min(axis=0)
        left = (left_edits[best], seeds)
        right = ((edits - left_edits)[best], seeds)
        item_pos = (item.at - item.first)[seeds]
        text_pos = (text.at - text.first)[seeds]
        passage = (
            rows[seeds],
            items[seeds],
            item_pos - item_bwd[left],
            item_pos + item_fwd[right],
        )
        match = (
            excess,
            edits[best],
            text_pos - text_bwd[left],
            text_pos + text_fwd[right],
        )
        return np.column_stack([*passage, *match])[excess <= 0].tolist()


def _concat_with_sentinels(
    arrays: Sequence[np.ndarray], sentinel: int
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate arrays with a sentinel before and after each one.

    Also returns each array's start offset, plus a final offset where the next one would start.
    """
    starts = np.cumsum([1, *(len(array) + 1 for array in arrays)])
    chars = np.full(starts[-1], sentinel, np.uint32)
    for start, array in zip(starts.tolist(), arrays):
        chars[start : start + len(array)] = array
    return chars, starts


def _count_band_hits(bins: np.ndarray) -> np.ndarray:
    """For each hit, count the hits in its bin plus those in the larger adjacent bin."""
    unique_bins, inverse, sizes = np.unique(
        bins, return_inverse=True, return_counts=True
    )
    adjacent = np.diff(unique_bins) == 1
    max_adjacent = np.maximum(
        np.append(0, sizes[:-1] * adjacent), np.append(sizes[1:] * adjacent, 0)
    )
    return (sizes + max_adjacent)[inverse]


def _iter_bmp_chars() -> Iterator[str]:
    return map(chr, range(0x10000))


def _normalize_chars(text: str, char_map: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized code points and a mask of the original characters retained."""
    chars = char_map.take(np.frombuffer(text.encode("utf-32-le"), "<u4"))
    keep_mask = chars != _SPACE
    last_non_space = (
        len(keep_mask) - 1 - keep_mask[::-1].argmax() if len(keep_mask) else 0
    )
    # Keep only the first separator between two words.
    keep_mask[1:last_non_space] |= keep_mask[: max(last_non_space - 1, 0)]
    return chars[keep_mask], keep_mask


def _hash_qgrams(chars: np.ndarray, q: int, num_buckets: int) -> np.ndarray:
    """Hash each q-gram along the last axis into ``num_buckets``, which must be a power of two."""
    num_qgrams = max(0, chars.shape[-1] - q + 1)
    hashes = chars[..., :num_qgrams] * _HASH_MULTIPLIER
    for offset in range(1, q):
        hashes += chars[..., offset : offset + num_qgrams]
        hashes *= _HASH_MULTIPLIER
    return (hashes >> 33 - num_buckets.bit_length()).astype(np.intp)


def _iter_hit_batches(
    positions: np.ndarray, counts: np.ndarray, overlap: int
) -> Iterator[slice]:
    """Yield overlapping slices of ``positions``, each with a bounded number of hits.

    Every window of ``overlap`` characters is fully contained in at least one slice.
    """
    cum_hits = np.cumsum(counts)
    starts = np.searchsorted(
        cum_hits, np.arange(0, cum_hits[-1], _HITS_PER_BATCH), "right"
    )
    for start, next_start in pairwise([*starts, len(positions) - 1]):
        yield slice(start, np.searchsorted(positions, positions[next_start] + overlap))
