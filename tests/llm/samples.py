"""Small synthetic corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from clickloom.sources.tables import create_local_df

# Each synthetic language has a few stop words, plus syllables used to generate all other words.
LANGUAGES = {
    "aa": ("the of and to in", "th er on an re he st ou"),
    "bb": ("der die und von zu", "sch ung ei ü keit ach tz pf"),
    "cc": ("и в не на что", "ко ст ра ни ло ве ду жи"),
}

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row key count score root fingerprint words lines line length size piece rank label quality fold draw leaks "
    "digest page payload original matches kept stays contaminated dropped found counts deleted language texts"
).split()


def generate_text(seed: int, num_words: int = 80, lang: str = "aa") -> str:
    rng = random.Random(seed)
    stop_words, syllables = (part.split() for part in LANGUAGES[lang])
    return " ".join(
        (
            rng.choice(stop_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c\n"),
    (9004, "lone"),
    (9005, "Ünï 😀 ΟΔΟΣ İ wide spaces é\x00\x1c 漢字\r\nsecond  line.\n"),
    (9006, "12 34 !!"),
    (9007, "\n".join(generate_text(seed, 700) for seed in range(9100, 9200))),
    (9008, generate_text(9008)),
    (9008, generate_text(9008)),
    (9009, generate_text(9009)),
    (9009, generate_text(9010)),
    (None, generate_text(9011)),
    (None, None),
    (-(2**63), generate_text(9012)),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], with_conflicts: bool = True
) -> DataFrame:
    """Create a ``doc_id, text, lang, source`` DataFrame from null-padded rows, with conflicting columns by default."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return add_conflicting_columns(
        create_local_df(
            spark, padded_rows, "doc_id BIGINT, text STRING, lang STRING, source STRING"
        ),
        with_conflicts,
    )


def add_conflicting_columns(df: DataFrame, enabled: bool = True) -> DataFrame:
    return (
        df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})
        if enabled
        else df
    )


@cache
def plain_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(tokenizer_name: str, text: str | None) -> list[int]:
    return (
        plain_tokenizer(tokenizer_name).encode(text or "", add_special_tokens=False).ids
    )
