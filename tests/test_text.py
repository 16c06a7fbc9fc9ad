import pytest

from clickloom.operators import text
from clickloom.sources.tables import create_local_df
from tests.helpers import assert_rows_equal

WORDS = ["山", "山水", "水画廊", "ab", "a.c", "c山", "𠀀山", "\\E", "]-^", "", "'"]
SEGMENTATIONS = [
    ["山水", "画", "廊"],
    ["ab", "cd", "山"],
    ["xabc", "山"],
    ["a.c", "axc"],
    ["𠀀山", "𠀀", "𠀁"],
    ["\\E", "]-^", "\n", "'", "_", " "],
    ["山水"] * 3000,
    [],
]


@pytest.mark.parametrize("session", ["spark", "large"])
def test_tokenize_uses_forward_maximum_matching(request, session):
    spark = request.getfixturevalue(session)
    names_df = create_local_df(
        spark, enumerate([*map("".join, SEGMENTATIONS), None]), "id INT, name STRING"
    )
    tokens_df = text.tokenize(
        names_df, "id", "name", create_local_df(spark, zip(WORDS), "word STRING")
    )
    assert_rows_equal(tokens_df.drop("name"), enumerate([*SEGMENTATIONS, None]))


def test_empty_lexicon_falls_back_to_alphanumeric_runs_and_single_characters(spark):
    names_df = create_local_df(spark, [(0, "山水a1")], "id INT, name STRING")
    tokens_df = text.tokenize(
        names_df, "id", "name", create_local_df(spark, [], "word STRING")
    )
    assert_rows_equal(tokens_df.select("tokens"), [(["山", "水", "a1"],)])


def test_rare_tokens_are_counted_by_occurrence_not_by_row(spark):
    token_lists = [["a", "a", "a", "b"], ["b", "(", "(", "("], []]
    tokens_df = create_local_df(
        spark, enumerate(token_lists), "id INT, tokens ARRAY<STRING>"
    )
    filtered_df = text.drop_rare_tokens(
        tokens_df, "id", min_count=3, unwanted=["("]
    ).select("id", "kept")
    assert_rows_equal(filtered_df, enumerate([["a", "a", "a"], [], []]))


def test_words_are_lower_cased_by_unicode_rules(spark):
    df = create_local_df(spark, [(0, "ΟΔΟΣ οδος İx")], "id INT, text STRING")
    assert_rows_equal(
        text.term_counts(df, ["id"], text.extract_words_expr("text")),
        [(0, "οδος", 2), (0, "i", 1), (0, "x", 1)],
    )
