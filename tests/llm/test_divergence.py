import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.divergence import (
    apply_rules,
    jensen_shannon_distance,
    fit_reference_distributions,
)
from clickloom.llm.texts import CharacterClass, TextBatch
from tests.helpers import assert_rows_equal, get_executed_plan
from tests.llm.samples import (
    LANGUAGES,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CLEAN_ROWS = [
    (n, generate_text(n, 40 + 7 * n, lang), lang)
    for n, lang in enumerate(list(LANGUAGES) * 20)
]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def references(spark):
    return fit_reference_distributions(
        create_documents_df(
            spark,
            CLEAN_ROWS
            + EDGE_CASE_ROWS
            + [(500, generate_text(0), "rare"), (501, None, "aa")],
        ),
        5,
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "a ", "é#\n", "\x0b", " ", "😀", "\x1c"])
        ).map("".join)
    )
)
def test_counts_match_reference_implementation(texts):
    batch = TextBatch(pa.array(["skipped", *texts], pa.string())[1:])
    symbol_counts = batch.characters[:, CharacterClass.MARKUP]
    actual = zip(
        batch.words,
        batch.word_characters,
        symbol_counts,
        batch.lines()[1],
        batch.repeated_words(),
    )
    assert list(actual) == list(map(plain_counts, texts))


def test_jensen_shannon_distance_matches_definition():
    def kl_divergence(probs, mixture):
        return sum(
            prob * math.log2(prob / mixture_prob)
            for prob, mixture_prob in zip(probs, mixture)
            if prob
        )

    p = np.array([0.75, 0.25, 0])
    q = np.array([0.2, 0.3, 0.5])
    expected = math.sqrt(
        (kl_divergence(p, (p + q) / 2) + kl_divergence(q, (p + q) / 2)) / 2
    )
    assert jensen_shannon_distance(
        np.array([[3, 1, 0], [2, 3, 5]]), q
    ) == pytest.approx([expected, 0], abs=1e-7)
    assert jensen_shannon_distance(
        np.array([[4, 0]]), np.array([0.0, 1.0])
    ) == pytest.approx([1])


def test_references_are_per_language_mean_histograms(references):
    assert [reference.lang for reference in references] == list(LANGUAGES)
    for reference in references:
        texts, words = [
            text.split() for _, text, lang in CLEAN_ROWS if lang == reference.lang
        ], reference.words.to_pylist()
        assert set(words) == set(LANGUAGES[reference.lang][0].split())
        mean_freqs = [
            np.mean([text.count(word) / len(text) for text in texts]) for word in words
        ]
        assert reference.word_shares == pytest.approx(
            [*mean_freqs, 1 - sum(mean_freqs)], abs=1e-4
        )
        assert reference.character_shares.sum() == pytest.approx(1, abs=1e-4)


def test_fits_one_reference_per_language_at_high_cardinality(spark):
    rows = [(n, f"word{n % 600} and", f"lang{n % 600}") for n in range(3000)]
    words_by_lang = {
        reference.lang: reference.words.to_pylist()
        for reference in fit_reference_distributions(create_documents_df(spark, rows))
    }
    assert words_by_lang == {f"lang{n}": ["and", f"word{n}"] for n in range(600)}


def test_rejects_divergent_texts_unless_too_short(spark, references):
    rare_words = [word for word in generate_text(7, 600).split() if len(word) > 3]
    cases = [
        (100, generate_text(1, 300).upper(), "aa", False),
        (101, generate_text(2, 300).replace(" ", "### "), "aa", False),
        (102, " ".join(rare_words), "aa", False),
        (103, generate_text(3, 300, "cc"), "aa", False),
        (104, " ".join(rare_words[:40]), "aa", True),
        (105, "A B C D E F G H I J K", "aa", True),
        (106, generate_text(4, 300, "cc"), None, True),
        (107, generate_text(5, 300, "bb"), "unlisted", True),
    ]
    result_df = apply_rules(
        create_documents_df(spark, [case[:3] for case in cases] + CLEAN_ROWS),
        references,
    )
    assert get_executed_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result_df)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert not any(row.base_failed for row in rows_by_id.values())
    assert {doc_id for doc_id, row in rows_by_id.items() if not row.kept} == {
        case[0] for case in cases if not case[3]
    }
    assert (rows_by_id[106].reference_lang, rows_by_id[107].reference_lang) == (
        "cc",
        "bb",
    )


def test_counts_edge_case_rows_and_falls_back_to_base_rules_without_references(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a b c d e " * 2 + generate_text(1, 40)),
        (2, "a b c d e " * 2 + generate_text(1, 39)),
    ]
    expected = []
    for doc_id, text in rows:
        counts = plain_counts(text or "")
        failed = counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
        expected.append((doc_id, *counts, failed, not failed, None, "theirs"))
    result_df = apply_rules(create_documents_df(spark, rows), [])
    assert_rows_equal(
        result_df.select(
            "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "word_distance", "words"
        ),
        expected,
    )


def test_empty_corpus_returns_no_references_or_rows(spark, references):
    assert fit_reference_distributions(create_documents_df(spark, [])) == []
    assert apply_rules(create_documents_df(spark, []), references).isEmpty()
