import random

import numpy as np
import pandas as pd
import pytest

from clickloom.llm import queries
from clickloom.llm.language_id import (
    LanguageIdentifier,
    code_distance,
    build_code_matrix,
)
from clickloom.sources.tables import table_path
from tests.helpers import assert_rows_equal, get_executed_plan
from tests.llm.samples import (
    LANGUAGES,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 60, lang), lang)
        for n, lang in enumerate(["aa"] * 150 + ["bb", "cc"] * 20)
    ]
    invalid_rows = [(500, None, "dd"), (501, "123", "dd"), *EDGE_CASE_ROWS]
    return LanguageIdentifier.fit(
        create_documents_df(spark, rows + rows[:1] * 100 + invalid_rows),
        examples_per_language=50,
    )


def create_language_identifier(
    num_languages: int, bit_weights: np.ndarray | None = None
) -> LanguageIdentifier:
    code = build_code_matrix(num_languages)
    return LanguageIdentifier(
        (),
        code,
        np.ones_like(code) if bit_weights is None else bit_weights,
        np.empty(0),
    )


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (6, 16), (40, 15), (200, 19)]
)
def test_decode_corrects_bit_errors_up_to_half_the_code_distance(languages, distance):
    model = create_language_identifier(languages)
    assert (
        code_distance(model.code) >= distance
        and (np.ptp(model.code, axis=0) == 2).all()
    )
    error_mask = (
        np.random.default_rng(0).random(model.code.shape).argsort(axis=1)
        < (distance - 1) // 2
    )
    assert model.decode(3 * np.where(error_mask, -model.code, model.code)).argmax(
        axis=1
    ).tolist() == list(range(languages))


def test_low_weight_bits_do_not_determine_prediction():
    code = build_code_matrix(4)
    flipped_bits = np.flatnonzero(code[0] != code[1])[:3]
    margins = 3 * code[:1]
    bit_weights = np.ones_like(code)
    margins[:, flipped_bits] *= -1
    bit_weights[:, flipped_bits] = 0.01
    assert (
        create_language_identifier(4).decode(margins).argmax() == 1
        and create_language_identifier(4, bit_weights).decode(margins).argmax() == 0
    )


def test_identifies_unseen_texts_and_flags_mixed_languages_as_ambiguous(spark, model):
    rows = [
        (n, generate_text(1000 + n, 30, lang).title(), lang)
        for n, lang in enumerate(list(LANGUAGES) * 10)
    ]
    mixed_rows = [
        (-1, f"{generate_text(1, num_words)} {generate_text(2, 100 - num_words, 'cc')}")
        for num_words in range(20, 80, 2)
    ]
    predictions_df = model.identify(create_documents_df(spark, rows + mixed_rows))
    assert model.languages == tuple(LANGUAGES) and "Exchange" not in get_executed_plan(
        predictions_df
    )
    predictions = predictions_df.toPandas()
    monolingual = predictions[predictions.doc_id >= 0]
    ambiguous = predictions[predictions.ambiguous]
    assert (
        (monolingual.lang_pred == monolingual.lang).all()
        and monolingual.score.min() > 0.9
        and not monolingual.ambiguous.any()
    )
    assert len(ambiguous) and {*ambiguous.lang_pred, *ambiguous.runner_up} == {
        "aa",
        "cc",
    }


def test_texts_without_letters_are_undetermined(spark, model):
    rows = model.identify(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (1, "́ ²"), (2, "x")])
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 2
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LANGUAGES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.runner_up, row.ambiguous) == (
                "und",
                0,
                None,
                True,
            )
    assert model.identify(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("rows", "verdict"),
    [([], ("und", 0.0, True)), ([(1, "word", "aa")], ("aa", 1.0, False))],
)
def test_fit_handles_zero_or_one_language(spark, rows, verdict):
    predictions_df = LanguageIdentifier.fit(create_documents_df(spark, rows)).identify(
        create_documents_df(spark, [(1, "text")])
    )
    assert_rows_equal(
        predictions_df.select("lang_pred", "score", "ambiguous"), [verdict]
    )


def test_large_language_set_uses_fewer_classifiers_than_languages(spark):
    def generate_language_text(language_id: int, seed: int) -> str:
        rng = random.Random(language_id)
        syllables = ["".join(rng.choices("abcdefghijklmnop", k=2)) for _ in range(10)]
        return "".join(random.Random(seed).choices([*syllables, " ", " ", " "], k=80))

    rows = [(n, generate_language_text(n % 80, n), f"l{n % 80}") for n in range(1400)]
    model = LanguageIdentifier.fit(create_documents_df(spark, rows[:1200]))
    predictions = model.identify(create_documents_df(spark, rows[1200:])).toPandas()
    assert (
        model.code.shape[1] < 80
        and (predictions.lang_pred == predictions.lang).mean() >= 0.97
    )


def test_held_out_documents_are_identified(spark, small_tables):
    predictions = queries.identified_languages(spark, small_tables).toPandas()
    test_set = predictions[predictions.held_out].merge(
        pd.read_parquet(table_path(small_tables, "documents"))
    )
    assert (
        len(predictions) / 4 < len(test_set) < len(predictions) / 2
        and (test_set.lang_pred == test_set.lang).mean() >= 0.98
    )
