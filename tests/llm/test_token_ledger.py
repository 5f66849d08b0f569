import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobmill.llm.support.tokenizer import Tokenizer, count_tokens_per_text
from jobmill.llm.token_ledger import (
    TokenLedger,
    count_tokens,
    build_delete_deltas,
    build_update_deltas,
)
from jobmill.storage.files import HadoopFileSystem
from tests.comparison import collect_rows
from tests.llm.corpus import documents, generate_text


@pytest.fixture(scope="module")
def tokenizers():
    return [
        Tokenizer.load(name)
        for name in ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")
    ]


def reference_token_counts(rows, tokenizers):
    totals = {}
    for _, text, lang, source in rows:
        for tokenizer in tokenizers:
            doc_count, token_count = totals.get(
                key := (source, lang, tokenizer.version), (0, 0)
            )
            totals[key] = doc_count + 1, token_count + len(
                tokenizer.encoding.encode_ordinary(text or "")
            )
    return {key + counts for key, counts in totals.items()}


@settings(deadline=None)
@given(
    texts=st.lists(st.text("ab's1. \n\t é漢😀", max_size=30), min_size=2, max_size=5)
)
def test_per_word_token_counts_match_full_text_encoding(tokenizers, texts):
    for tokenizer, counts in zip(
        tokenizers, count_tokens_per_text(pa.array(texts).slice(1), tokenizers)
    ):
        assert counts.tolist() == [
            len(tokenizer.encoding.encode_ordinary(text)) for text in texts[1:]
        ]


def test_long_texts_and_character_runs_are_encoded_without_truncation(tokenizers):
    tokenizer = tokenizers[0]
    text = generate_text(1, 20_000) + "'s  \n\n 12,"
    assert tokenizer.encode(text) == tokenizer.encoding.encode_ordinary(text)
    repeated_chars = "a" * 100_000 + " " * 1_500_000
    assert tokenizer.encoding.decode(tokenizer.encode(repeated_chars)) == repeated_chars


def test_bpe_merges_are_preserved_in_long_character_runs(tokenizers):
    unspaced_text = generate_text(2, 20_000).replace(" ", "")
    whitespace_runs = [
        chars * length
        for chars in (" ", "\n", " \t\xa0")
        for length in (8191, 8192, 8193, 20_001)
    ]
    texts = [
        unspaced_text,
        "the" * 9000,
        *(f"{whitespace}a{whitespace}b.{whitespace}" for whitespace in whitespace_runs),
    ]
    for tokenizer, counts in zip(
        tokenizers, count_tokens_per_text(pa.array(texts), tokenizers)
    ):
        expected = [tokenizer.encoding.encode_ordinary(text) for text in texts]
        assert counts.tolist() == list(map(len, expected))
        assert list(map(tokenizer.encode, texts)) == expected


def test_incremental_totals_match_full_recount(spark, workspace, tokenizers):
    def make_counts_df(rows):
        return count_tokens(documents(spark, rows), tokenizers)

    unchanged_rows = [
        (1, generate_text(1, 20_000), "en", "web"),
        (2, None, None, None),
        (3, "", "en", "web"),
    ]
    unchanged_rows.append((None, "<|endoftext|>", "en", None))
    deleted_rows = [(4, "gone", "de", "books"), (4, "gone", "de", "books")]
    original_rows = [(5, "a draft", "fr", "web")]
    updated_rows = [(5, "the final wording", "en", "news")]
    ledger = TokenLedger(spark, workspace / "ledger")
    assert ledger.totals().isEmpty()
    assert ledger.commit(
        make_counts_df(unchanged_rows + deleted_rows + original_rows), "2024/01 crawl*"
    )
    assert ledger.commit(
        build_delete_deltas(
            ledger.counts_of(documents(spark, [(4, None), (99, None)]))
        ),
        1,
    )
    assert ledger.commit(
        build_update_deltas(
            make_counts_df(original_rows), make_counts_df(updated_rows)
        ),
        "fix-1",
    )
    assert ledger.commit(make_counts_df([]), "empty")

    reopened = TokenLedger(spark, ledger.path)
    assert not reopened.commit(make_counts_df(deleted_rows), 1)
    assert reopened.batch_ids() == ["2024/01 crawl*", "1", "fix-1", "empty"]
    assert set(collect_rows(reopened.totals())) == reference_token_counts(
        unchanged_rows + updated_rows, tokenizers
    )


def test_failed_commit_leaves_ledger_unchanged(
    spark, workspace, tokenizers, monkeypatch
):
    rows = [(1, "some words", "en", "web")]
    counts_df = count_tokens(documents(spark, rows), tokenizers)
    ledger = TokenLedger(spark, workspace / "ledger")
    with pytest.raises(ValueError, match="never put in"):
        ledger.commit(build_delete_deltas(counts_df), "first")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(HadoopFileSystem, "rename", lambda *_: 1 / 0)
        ledger.commit(counts_df, "first")
    assert ledger.commit(counts_df, "first")
    assert set(collect_rows(ledger.totals())) == reference_token_counts(
        rows, tokenizers
    )
