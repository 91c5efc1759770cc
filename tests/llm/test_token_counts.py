"""Test token counts against the unigram model of the ``tokenizers`` library."""

from random import Random

import pytest
from tokenizers import Tokenizer, models, normalizers

from tallyard.llm import queries
from tallyard.llm.token_counts import (
    SPACE_MARK,
    Vocabulary,
    count_tokens,
    read_vocabulary,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, get_executed_plan, sample_rows
from tests.support.tables import assert_same_rows


def build_unigram_tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    reserved = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [*((piece, 0.0) for piece in reserved), *vocabulary.scores.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Prepend(SPACE_MARK), normalizers.Replace(" ", SPACE_MARK)]
    )
    return tokenizer


def expected_token_counts(vocabulary: Vocabulary, rows: list[tuple]) -> list[tuple]:
    tokenizer = build_unigram_tokenizer(vocabulary)
    return [(key, len(tokenizer.encode(text or ""))) for key, text in rows]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(queries.tokenizer_path(queries.COUNTING_VOCABULARY))


def test_sample_matches_reference_without_shuffle(spark, sample_dir, vocabulary):
    counts_df = queries.token_counts(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(counts_df)
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(counts_df, expected_token_counts(vocabulary, rows))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_cases_and_empty_input(spark, vocabulary, rows):
    counts_df = count_tokens(documents(spark, rows), vocabulary)
    assert_same_rows(counts_df, expected_token_counts(vocabulary, rows))


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_tie_breaking_and_unknown_characters(spark, tmp_path, byte_fallback):
    rng = Random(5)
    # Score pieces by length so all segmentations tie and only tie-breaking determines the result.
    alphabet = f"abé?{SPACE_MARK}"
    multichar_pieces = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 4))) for _ in range(25)
    )
    scores = {
        piece: -float(len(piece)) for piece in [*f"abc{SPACE_MARK}", *multichar_pieces]
    }
    custom_vocab = Vocabulary(scores, byte_fallback)
    build_unigram_tokenizer(custom_vocab).save(str(tmp_path / "unigram.json"))
    assert read_vocabulary(str(tmp_path / "unigram.json")) == custom_vocab
    rows = [(n, "".join(rng.choices("aaabbb  cé?😀", k=n % 30))) for n in range(2000)]
    assert_same_rows(
        count_tokens(documents(spark, rows), custom_vocab),
        expected_token_counts(custom_vocab, rows),
    )
