"""Tokenization, term counts and sparse document-term matrices for names and documents."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    expr,
    length,
    lit,
    regexp_extract_all,
)

from clickloom.functions.literals import array_literal, quoted, text, texts
from clickloom.functions.vectors import elements
from clickloom.plans.lookup import lookup_join, measure_size_bytes
from clickloom.plans.ordering import add_row_numbers
from clickloom.plans.storage import materialize
from clickloom.session import LEXICON_BYTES

# Stop tokens for company names: half- and full-width brackets, and legal suffixes.
BRACKETS = ("(", ")", "（", "）")
LEGAL_SUFFIXES = ("有限公司", "有限责任", "公司")
STOP_TOKENS = (*BRACKETS, *LEGAL_SUFFIXES)

_ASCII_ALNUM_PATTERN = "[A-Za-z0-9]+"
_WORD_PATTERN = r"[\p{L}\p{N}_]+"


def tokenize(df: DataFrame, key: str, column: str, lexicon_df: DataFrame) -> DataFrame:
    """Add a ``tokens`` column by forward maximum matching, which also handles text without spaces.

    Each token is the longest lexicon ``word`` at the current position, falling back to the longest ASCII
    alphanumeric run and then to a single code point. A small lexicon is compiled into one regular expression,
    avoiding a shuffle. A large one is joined to the substrings of each row, which requires a unique ``key``.
    """
    words_df = lexicon_df.select("word").filter("word != ''")
    if measure_size_bytes(words_df) > LEXICON_BYTES.of(df.sparkSession):
        return _tokenize_by_join(df, key, column, materialize(words_df.distinct()))
    pattern = f"(?s){_build_longest_match_pattern(sorted(set(words_df.toArrow()['word'].to_pylist())))}|{_ASCII_ALNUM_PATTERN}|."
    return df.withColumn("tokens", regexp_extract_all(column, lit(pattern), 0))


def _build_longest_match_pattern(words: Sequence[str]) -> str:
    """Build a longest-match regex from sorted words. It bisects on the first character instead of trying each word."""
    groups = [
        list(group) for _, group in itertools.groupby(words, key=lambda word: word[0])
    ]
    if len(groups) <= 2:
        return (
            "|".join(
                _escape_regex(word) for word in sorted(words, key=len, reverse=True)
            )
            or "(?!)"
        )
    mid = sum(map(len, groups[: len(groups) // 2]))
    first_half_lookahead = (
        f"(?=[{_escape_regex(words[0][0])}-{_escape_regex(words[mid - 1][0])}])"
    )
    return f"{first_half_lookahead}(?:{_build_longest_match_pattern(words[:mid])})|{_build_longest_match_pattern(words[mid:])}"


def _escape_regex(word: str) -> str:
    return "".join(
        character if character.isalnum() else rf"\x{{{ord(character):x}}}"
        for character in word
    )


def _tokenize_by_join(
    df: DataFrame, key: str, column: str, words_df: DataFrame
) -> DataFrame:
    text_col = quoted(column)
    word_lengths_expr = array_literal(
        str(row[0]) for row in words_df.select(length("word")).distinct().collect()
    )
    substrings_df = (
        df.selectExpr(
            quoted(key),
            text_col,
            f"explode(sequence(1, greatest(length({text_col}), 1))) AS _start",
        )
        .selectExpr("*", f"explode({word_lengths_expr}) AS _length")
        .filter(f"_start + _length - 1 <= length({text_col})")
        .selectExpr(
            quoted(key), "_start", f"substr({text_col}, _start, _length) AS word"
        )
    )
    matches_df = lookup_join(
        substrings_df, words_df.withColumn("_length", length("word")), ["word"]
    ).filter("_length > 0")
    longest_matches_df = matches_df.groupBy(key, "_start").agg(
        F.max("_length").alias("_length")
    )
    matches_by_key_df = longest_matches_df.groupBy(key).agg(
        expr("map_from_entries(collect_list(struct(_start, _length))) AS _longest")
    )
    alnum_length_expr = f"length(regexp_extract(substr({text_col}, place), {text('^' + _ASCII_ALNUM_PATTERN)}, 0))"
    token_length_expr = (
        f"coalesce(try_element_at(_longest, place), greatest({alnum_length_expr}, 1))"
    )
    starts_expr = (
        f"aggregate(sequence(1, greatest(length({text_col}), 1)), array(1), (starts, place) -> "
        f"IF(place = element_at(starts, -1), array_append(starts, place + {token_length_expr}), starts))"
    )
    segments_expr = f"transform(_starts, (start, i) -> substr({text_col}, start, get(_starts, i + 1) - start))"
    tokens_expr = (
        f"IF({text_col} IS NULL, NULL, filter({segments_expr}, token -> token != ''))"
    )
    joined_df = df.join(matches_by_key_df, key, "left").selectExpr(
        "*", f"{starts_expr} AS _starts"
    )
    return joined_df.selectExpr(*map(quoted, df.columns), f"{tokens_expr} AS tokens")


def explode_tokens(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode ``tokens`` into ``(keep_cols..., position, token)`` rows with 1-based positions."""
    exploded_df = df.selectExpr(
        *map(quoted, keep_cols),
        f"posexplode({elements('tokens')}) AS (position, token)",
    )
    return exploded_df.withColumn("position", col("position") + 1)


def remove_tokens_expr(tokens_expr: str, unwanted: Sequence[str]) -> str:
    """Return a SQL expression that removes the ``unwanted`` tokens. Unlike ``array_except``, it keeps duplicates."""
    for token in unwanted:
        tokens_expr = f"array_remove({tokens_expr}, {text(token)})"
    return tokens_expr


def extract_words_expr(text_expr: str) -> str:
    """Return a SQL expression that extracts lowercased runs of letters, numbers and underscores from a string."""
    return f"regexp_extract_all(lower({text_expr}), {text(_WORD_PATTERN)}, 0)"


def term_frequencies(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the ``tokens`` and rank them by descending count, breaking ties by code point."""
    counts_df = (
        explode_tokens(df, group_cols)
        .groupBy(*group_cols, "token")
        .agg(count("*").alias("n"))
    )
    return add_row_numbers(
        counts_df,
        [desc("n"), "token"],
        "rank",
        group_cols,
        start=1,
        size="vocabulary_size",
    )


def drop_rare_tokens(
    df: DataFrame, key: str, min_count: int = 2, unwanted: Sequence[str] = ()
) -> DataFrame:
    """Add ``kept``: the ``tokens`` that occur at least ``min_count`` times in the corpus and are not in ``unwanted``."""
    tokens_df = explode_tokens(df, [key])
    rare_tokens_df = materialize(
        tokens_df.groupBy("token").count().filter(col("count") < min_count)
    )
    rare_occurrences_df = lookup_join(tokens_df, rare_tokens_df, ["token"]).filter(
        col("count").isNotNull()
    )
    rare_by_key_df = rare_occurrences_df.groupBy(key).agg(
        collect_set("token").alias("_rare")
    )
    joined_df = df.join(rare_by_key_df, key, "left")
    joined_df = joined_df.withColumn(
        "_rare", expr(f"concat(coalesce(_rare, array()), {texts(unwanted)})")
    )
    return joined_df.withColumn(
        "kept", expr("filter(tokens, token -> NOT array_contains(_rare, token))")
    ).drop("_rare")


def term_counts(df: DataFrame, keep_cols: Sequence[str], words_expr: str) -> DataFrame:
    """Count the terms in each row's SQL array ``words_expr``, returning ``(keep_cols..., term, n)``.

    Each array is sorted and run-length encoded within its row to avoid a shuffle.
    """
    run_ends_expr = "filter(transform(_words, (word, i) -> i + 1), i -> _words[i - 1] IS DISTINCT FROM get(_words, i))"
    run_expr = (
        "struct(_words[stop - 1] AS term, stop - coalesce(get(_ends, i - 1), 0L) AS n)"
    )
    runs_expr = f"transform(_ends, (stop, i) -> {run_expr})"
    sorted_words_df = df.selectExpr(
        *map(quoted, keep_cols), f"sort_array({words_expr}) AS _words"
    ).selectExpr("*", f"{run_ends_expr} AS _ends")
    return sorted_words_df.selectExpr(*map(quoted, keep_cols), f"inline({runs_expr})")


def vocabulary(df: DataFrame, words_expr: str) -> DataFrame:
    """Return ``(term, term_index)`` for the distinct terms in ``words_expr``, indexed from 0 in code point order."""
    return add_row_numbers(
        df.selectExpr(f"explode({words_expr}) AS term").distinct(),
        ["term"],
        "term_index",
    )
