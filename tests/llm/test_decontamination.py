import math
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
import regex
import xxhash

from clickloom.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    flag_contamination,
)
from clickloom.sources.tables import create_local_df
from tests.helpers import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)

# Synthetic benchmark. The last six items share an instruction prefix.
INSTRUCTIONS = generate_text(99, 45)
BENCHMARK_ITEMS = [
    *(
        (n, generate_text(100 + n, num_words))
        for n, num_words in enumerate([5, 14, 30, 30, 60, 90])
    ),
    (6, f"{generate_text(106, 20)}?\n{generate_text(107, 12)}"),
    *((10 + n, f"{INSTRUCTIONS} {generate_text(110 + n, 4)}") for n in range(6)),
]


def create_benchmark_df(spark, items):
    return add_conflicting_columns(
        create_local_df(spark, items, "item_id BIGINT, text STRING")
    )


@cache
def shingle_hash(words):
    hash_value = 42
    for word in words:
        hash_value = xxhash.xxh64_intdigest(word.encode(), hash_value)
    return hash_value


def shingles_of(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
    return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]


def reference_contamination(text, config):
    """Find matches by brute force, comparing each passage with every window of its size without pruning or indexing."""
    doc_freq = Counter(
        shingle for _, item in BENCHMARK_ITEMS for shingle in set(shingles_of(item))
    )

    def compute_tfidf(shingles):
        counts = Counter(shingles).items()
        return Counter(
            {
                shingle: n
                * round(
                    256
                    * math.log2(1 + len(BENCHMARK_ITEMS) / max(doc_freq[shingle], 1))
                )
                for shingle, n in counts
            }
        )

    def compute_simhash(weights):
        hash_bits = (
            np.array(list(map(shingle_hash, weights)), np.uint64)[:, None]
            >> np.arange(64, dtype=np.uint64)
            & 1
        )
        return 2 * (np.array(list(weights.values())) @ hash_bits) > weights.total()

    doc_shingles, best_matches = shingles_of(text), {}
    for item_id, item in BENCHMARK_ITEMS:
        for passage in [
            shingles_of(item),
            *(line for line in map(shingles_of, item.split("\n")) if len(line) >= 9),
        ]:
            passage_weights = compute_tfidf(passage)
            for start in range(max(len(doc_shingles) - len(passage), 0) + 1):
                window = doc_shingles[start : start + len(passage)]
                window_weights = compute_tfidf(window)
                similarity = (window_weights & passage_weights).total() / (
                    window_weights | passage_weights
                ).total()
                if similarity >= config.min_similarity:
                    if (
                        distance := int(
                            (
                                compute_simhash(window_weights)
                                != compute_simhash(passage_weights)
                            ).sum()
                        )
                    ) <= config.radius:
                        leak = (-similarity, item_id, start, len(window) + 4, distance)
                        best_matches[item_id] = min(
                            leak, best_matches.get(item_id, leak)
                        )
    return [(-leak[0], *leak[1:]) for leak in sorted(best_matches.values())]


def generate_contaminated_texts():
    rng = random.Random(0)
    for i, (_, item) in enumerate(BENCHMARK_ITEMS * 2):
        words = item.split()
        for _ in range(i % 3):
            words[rng.randrange(len(words))] = rng.choice(["other", "", "two words"])
        yield f"{generate_text(i, rng.choice([0, 3, 15]))} {' '.join(words)} {generate_text(-i, rng.choice([0, 15]))}"
    yield " ".join(BENCHMARK_ITEMS[5][1].split()[3:-4])
    yield f"{BENCHMARK_ITEMS[2][1]} {BENCHMARK_ITEMS[3][1]} {BENCHMARK_ITEMS[2][1]}"


@pytest.mark.parametrize(
    ("session", "matching"),
    [
        ("spark", MatchConfig()),
        ("large", MatchConfig(min_similarity=0.5, radius=11, blocks=6)),
    ],
)
def test_flag_contamination_matches_brute_force(request, session, matching):
    spark = request.getfixturevalue(session)
    rows = list(enumerate(generate_contaminated_texts()))
    flagged_rows = flag_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, BENCHMARK_ITEMS),
        matching,
    ).collect()
    expected = {
        doc_id: reference_contamination(text, matching) for doc_id, text in rows
    }
    assert {row.doc_id: list(map(tuple, row.leaks)) for row in flagged_rows} == expected
    assert all(row.contaminated == bool(row.leaks) for row in flagged_rows)
    assert max(
        leak[-1] for leaks in expected.values() for leak in leaks
    ) > 7 and not all(expected.values())


def test_drops_only_contaminated_rows_with_edge_case_inputs(spark):
    contaminated_rows = [
        (1, f"{generate_text(1)} {BENCHMARK_ITEMS[2][1].upper().replace(' ', ', ')}!"),
        (2, f"{generate_text(2, 30_000)} {BENCHMARK_ITEMS[4][1]}"),
        (3, f"{generate_text(3)} {generate_text(106, 20)} {generate_text(4)}"),
        (None, BENCHMARK_ITEMS[1][1]),
        (9009, BENCHMARK_ITEMS[1][1]),
        (9009, BENCHMARK_ITEMS[1][1]),
    ]
    clean_rows = [
        (4, f"{INSTRUCTIONS} {generate_text(5)}"),
        (5, f"{generate_text(6)} {' '.join(BENCHMARK_ITEMS[5][1].split()[:20])}"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = create_documents_df(spark, contaminated_rows + clean_rows)
    result_df = drop_contaminated(
        docs_df,
        create_benchmark_df(
            spark,
            [
                *BENCHMARK_ITEMS,
                *BENCHMARK_ITEMS[:2],
                (20, None),
                (21, ""),
                (None, "lone"),
            ],
        ),
    )
    assert result_df.columns == docs_df.columns
    assert_rows_equal(
        result_df.select("doc_id", "text", "contaminated"),
        [(*row, "theirs") for row in clean_rows],
    )


def test_empty_benchmark_flags_no_rows(spark):
    flagged_df = flag_contamination(
        create_documents_df(spark, EDGE_CASE_ROWS[:4]), create_benchmark_df(spark, [])
    )
    assert_rows_equal(flagged_df.select("contaminated", "leaks"), [(False, [])] * 4)
