import math
import random
import re
from collections import Counter, defaultdict

import pytest

from clickloom.llm.line_templates import Boilerplate, TemplateConfig
from tests.helpers import assert_rows_equal
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, generate_text

NAMES = ["Ann", "Bob", "Cyd", "Dee", "Eli", "Fay"]


def generate_page(page_id: int) -> str:
    name = NAMES[page_id]
    lines = [
        f"Posted by {name} in the members forum",
        generate_text(page_id),
        "",
        f"Last updated on 2020-01-0{page_id} by  {name}@example.org\r",
        f"It was {generate_text(50 + page_id, 6)}",
        f"{page_id} {page_id + 10} {page_id + 20}",
        "Home",
    ]
    return "\n".join(lines + ["Only four pages have this line"] * (page_id < 4))


@pytest.fixture(scope="module")
def found(spark):
    duplicate_rows = [
        (100 + n, f"{generate_text(7)}\n{generate_text(8)}") for n in range(30)
    ]
    rows = [
        *((n, generate_page(n)) for n in range(6)),
        (99, generate_page(0)),
        (6, "Home"),
        (None, "Home\nHome"),
        (7, "Refrain\n" * 9),
    ]
    return Boilerplate.find(
        create_documents_df(spark, rows + duplicate_rows + EDGE_CASE_ROWS)
    )


def test_variable_fields_are_replaced_with_wildcards(found):
    expected = [
        ("Posted by <*> in the members forum", 6),
        ("Last updated on <*> by <*>", 6),
        ("Home", 8),
    ]
    assert_rows_equal(found.templates.select("template", "documents"), expected)


def test_only_recurring_templates_are_dropped(found):
    expected = []
    for doc_id, text in found.docs.select("doc_id", "text").collect():
        lines = [] if text is None else text.split("\n")
        dropped_indices = [
            index
            for index, line in enumerate(lines)
            if line.startswith(("Posted by", "Last updated", "Home"))
        ]
        cleaned_text = (
            None
            if text is None
            else "\n".join(
                line for index, line in enumerate(lines) if index not in dropped_indices
            )
        )
        expected.append((doc_id, cleaned_text, len(lines), dropped_indices, "theirs"))
    assert_rows_equal(
        found.remove().select("doc_id", "text", "n_lines", "dropped_lines", "lines"),
        expected,
    )


def test_keep_first_preserves_boilerplate_in_first_document(found):
    cleaned_df = found.remove(keep_first=True, report=False)
    assert cleaned_df.columns == found.docs.columns
    with_boilerplate_df = cleaned_df.filter("text RLIKE 'Posted|Last updated|Home'")
    assert_rows_equal(
        with_boilerplate_df.select("doc_id", "text"),
        [(0, generate_page(0)), (99, generate_page(0))],
    )


def reference_dropped_lines(texts, config):
    """Return the dropped line indices for each text, using an in-memory implementation of the parse tree."""

    def tokenize(line):
        tokens = line.split()
        masked = [
            "<*>" if re.search(r"[0-9@]|://", token) else token for token in tokens
        ]
        num_constants = len(masked) - masked.count("<*>")
        return tuple(
            masked
            if num_constants >= config.min_constant_share * len(masked)
            else tokens
        )

    def get_leaf_key(tokens):
        return len(tokens), tokens[: config.leading_tokens]

    def get_segment_keys(tokens):
        suffix = tokens[config.leading_tokens :]
        num_segments = min(max(len(suffix), 1), config.max_variables + 1)
        return [
            (
                get_leaf_key(tokens),
                n,
                suffix[
                    n
                    * len(suffix)
                    // num_segments : (n + 1)
                    * len(suffix)
                    // num_segments
                ],
            )
            for n in range(num_segments)
        ]

    def filter_recurring(key_fn, tokenized_lines):
        texts_by_key = defaultdict(set)
        for tokens in tokenized_lines:
            for key in key_fn(tokens):
                texts_by_key[key] |= texts_by_line[tokens]
        return [
            line
            for line in tokenized_lines
            if any(
                len(texts_by_key[key]) >= config.min_documents for key in key_fn(line)
            )
        ]

    def get_template_keys(tokens):
        token_counts = [
            support[get_leaf_key(tokens), *indexed_token]
            for indexed_token in enumerate(tokens)
        ]
        sorted_counts = sorted(
            (count for count, token in zip(token_counts, tokens) if token != "<*>"),
            reverse=True,
        )
        min_constants = math.ceil(config.min_constant_share * len(tokens))
        baseline_support = sorted_counts[
            : max(
                min_constants,
                len(sorted_counts) - config.max_variables,
                config.leading_tokens + 1,
            )
        ][-1]
        return [
            tuple(
                token if 2 * count > baseline_support else "<*>"
                for count, token in zip(token_counts, tokens)
            )
        ]

    texts_by_line = defaultdict(set)
    support = Counter()
    for text in texts:
        for tokens in filter(None, map(tokenize, text.split("\n"))):
            texts_by_line[tokens].add(text)
    candidates = filter_recurring(get_segment_keys, list(texts_by_line))
    for tokens in candidates:
        support.update(
            {
                (get_leaf_key(tokens), *indexed_token): len(texts_by_line[tokens])
                for indexed_token in enumerate(tokens)
            }
        )
    dropped_lines = set(filter_recurring(get_template_keys, candidates))
    return [
        [
            index
            for index, line in enumerate(text.split("\n"))
            if tokenize(line) in dropped_lines
        ]
        for text in texts
    ]


@pytest.mark.parametrize(
    ("session", "parsing"),
    [("spark", TemplateConfig()), ("large", TemplateConfig(3, 1, 0.7, 1))],
)
def test_dropped_lines_match_reference_on_random_input(request, session, parsing):
    rng = random.Random(0)

    def generate_line():
        return " ".join(
            rng.choices(
                [*"abcdefgh", "7", "x1"],
                [16, 8, 4, 2, 1, 1, 1, 1, 2, 1],
                k=rng.randrange(11),
            )
        )

    texts = ["\n".join(generate_line() for _ in range(6)) for _ in range(150)]
    expected = reference_dropped_lines(texts, parsing)
    assert 100 < sum(map(len, expected)) < 700
    cleaned_df = Boilerplate.find(
        create_documents_df(request.getfixturevalue(session), enumerate(texts)), parsing
    ).remove()
    assert_rows_equal(cleaned_df.select("doc_id", "dropped_lines"), enumerate(expected))
