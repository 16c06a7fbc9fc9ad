from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer, normalizers

from clickloom.llm.token_ledger import TokenLedger
from clickloom.llm.tokens import BroadcastTokenizer, WordEncoder
from clickloom.plans.storage import Location
from tests.helpers import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    reference_token_ids,
    plain_tokenizer,
    generate_text,
)

TOKENIZER_NAMES = ("word_bpe_49k.json", "byte_bpe_50k.json")
FRAGMENTS = [
    *" \n\t\r.,'aZ7éΣİ漢😀́  　\x85\x1c\x00",
    " ",
    " ",
    "the",
    "'s",
    "<|endoftext|>",
    "...",
]


@cache
def forgetful_encoder(name: str) -> WordEncoder:
    return WordEncoder(plain_tokenizer(name).to_str(), remembered_words=40)


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), max_size=8
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoder = forgetful_encoder(name)
    assert encoder.by_words
    assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == [
        reference_token_ids(name, text) for text in texts
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_str(plain_tokenizer(TOKENIZER_NAMES[1]).to_str())
    tokenizer.normalizer = normalizers.Prepend("_")
    encoder = WordEncoder(tokenizer.to_str())
    assert not encoder.by_words
    assert encoder.encode(pa.array(["a b c"])).to_pylist() == [
        tokenizer.encode("a b c").ids
    ]


@pytest.mark.parametrize(
    "token", [AddedToken("<end of turn>"), AddedToken("<turn>", rstrip=True)], ids=str
)
def test_added_token_spanning_whitespace_is_not_split(token):
    tokenizer = Tokenizer.from_str(plain_tokenizer(TOKENIZER_NAMES[1]).to_str())
    tokenizer.add_tokens([token])
    text = f"so {token.content} it goes"
    assert WordEncoder(tokenizer.to_str()).encode(pa.array([text])).to_pylist() == [
        tokenizer.encode(text).ids
    ]


@pytest.fixture(scope="module")
def tokenizers(spark):
    return [BroadcastTokenizer.load(spark, name) for name in TOKENIZER_NAMES]


@pytest.fixture
def ledger(spark, tmp_path, tokenizers):
    return TokenLedger(spark, str(tmp_path), tokenizers)


def reference_token_counts(rows, tokenizers):
    totals = {}
    for _, text, lang, source in rows:
        for name, tokenizer in zip(TOKENIZER_NAMES, tokenizers):
            counts = {
                "docs": 1,
                "bytes": len((text or "").encode()),
                "tokens": len(reference_token_ids(name, text)),
            }
            totals.setdefault((source, lang, tokenizer.version), Counter()).update(
                counts
            )
    return [(*group_key, *counts.values()) for group_key, counts in totals.items()]


def test_totals_match_full_recount_after_inserts_updates_and_deletes(
    spark, ledger, tokenizers
):
    state = {
        n: (n, generate_text(n), ["aa", None][n % 2], f"site{n % 3}") for n in range(20)
    } | {20: (20, None, "bb", None)}
    assert ledger.totals().isEmpty()
    assert ledger.commit("first", create_documents_df(spark, state.values()))
    assert_rows_equal(
        ledger.totals(), reference_token_counts(state.values(), tokenizers)
    )

    upserts = [
        (1, "shorter now", None, "site1"),
        (2, generate_text(2), "cc", "moved"),
        state[3],
        (30, "", "aa", "site0"),
    ]
    deletes_df = create_documents_df(
        spark, [(4, None), (4, None), (20, None), (999, None), (None, None)]
    )
    assert ledger.commit("second", create_documents_df(spark, upserts), deletes_df)
    state = {
        doc_id: row
        for doc_id, row in (state | {row[0]: row for row in upserts}).items()
        if doc_id not in (4, 20)
    }
    assert_rows_equal(
        ledger.totals(), reference_token_counts(state.values(), tokenizers)
    )
    assert {
        row.doc_id
        for row in ledger.journal().filter("n_tokens < 0 OR n_docs < 0").collect()
    } == {1, 2, 4, 20}

    reopened_ledger = TokenLedger(spark, ledger.folder.path, tokenizers)
    assert not reopened_ledger.commit(
        "first", create_documents_df(spark, [(4, "delivered again")])
    )
    assert (
        reopened_ledger.commit(3)
        and not reopened_ledger.commit(3)
        and list(reopened_ledger.batches()) == ["first", "second", "3"]
    )
    assert_rows_equal(
        reopened_ledger.totals(), reference_token_counts(state.values(), tokenizers)
    )


def test_failed_batch_is_counted_exactly_once_on_retry(
    spark, ledger, tokenizers, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("lost before the note was written")

    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    deletes_df = create_documents_df(spark, [(9004, None)])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "create", raise_os_error)
        ledger.commit("odd", docs_df, deletes_df)
    assert ledger.totals().isEmpty() and ledger.commit("odd", docs_df, deletes_df)
    rows_by_size = sorted(
        EDGE_CASE_ROWS,
        key=lambda row: (
            len(row[1] or ""),
            len(reference_token_ids(TOKENIZER_NAMES[0], row[1])),
        ),
    )
    longest_by_id = {row[0]: row for row in rows_by_size if row[0] not in (None, 9004)}
    expected_rows = [
        *longest_by_id.values(),
        *(row for row in EDGE_CASE_ROWS if row[0] is None),
    ]
    assert_rows_equal(
        ledger.totals(),
        reference_token_counts(
            [(*row, None, None) for row in expected_rows], tokenizers
        ),
    )


def test_compaction_preserves_totals_and_drops_cancelled_entries(
    spark, tmp_path, tokenizers
):
    ledger, state = TokenLedger(spark, str(tmp_path), tokenizers[:1], fan_in=2), {}
    for batch_id in range(5):
        upserts = {
            n: (
                n,
                generate_text(batch_id + n, 10 + batch_id),
                "aa",
                f"site{batch_id % 2}",
            )
            for n in (100, batch_id)
        }
        assert ledger.commit(
            batch_id,
            create_documents_df(spark, upserts.values()),
            create_documents_df(spark, [(batch_id - 2, None)]),
        )
        state = {
            doc_id: row
            for doc_id, row in (state | upserts).items()
            if doc_id != batch_id - 2
        }
    assert_rows_equal(
        ledger.totals(), reference_token_counts(state.values(), tokenizers[:1])
    )
    expected_counts = [
        (doc_id, 1, len(reference_token_ids(TOKENIZER_NAMES[0], text)))
        for doc_id, text, *_ in state.values()
    ]
    assert_rows_equal(
        ledger.balances().select("doc_id", "n_docs", "n_tokens"), expected_counts
    )
    scanned_tables = {
        "/".join(file.split("/")[-3:-1]) for file in ledger.balances().inputFiles()
    }
    assert scanned_tables == {"v000004/merged", "v000005/journal"}
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "v000004/merged")).select("doc_id"),
        [(2,), (3,), (100,)],
    )
