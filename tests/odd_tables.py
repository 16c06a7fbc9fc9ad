"""Small tables of edge-case rows. All data is synthetic, and much of it is intentionally malformed."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.sources.tables import SCHEMAS, table_path

NAN = float("nan")
MAX_INT64 = 2**63 - 1
START_TIME = datetime(2026, 3, 28, 23)

TOKENS = [
    None,
    "",
    "-1",
    "0",
    "0.0",
    "007",
    "1e5",
    "a",
    "A",
    " a",
    "a ",
    "a,b",
    'say "hi"',
    "\\",
    "x\ny",
    "x\r\ny",
]
TOKENS += ["\r", "#", "é", "ｚ", "𠀀", "NULL", "tab\tbed"]
VALID_NUMBERS = ["0", "-0", "7", "-3.25", "1e2", "1E-2", "?", "12.50", "007"]
INVALID_NUMBERS = [
    "",
    " 1",
    "1 ",
    "+1",
    ".5",
    "5.",
    "1e100",
    "NaN",
    "1d",
    "٣",
    "??",
    "1\r",
]
WORDS = [
    "公司",
    "有限",
    "有限公司",
    "有限责任",
    "山",
    "山水",
    "山水画",
    "水画廊",
    "𠀀山",
    "ab",
    "a.c",
    "[x]",
    "B2",
    "",
]
NAME_PARTS = [
    *WORDS,
    "(",
    ")",
    "（",
    "）",
    "abc",
    "AB_c",
    "axc",
    "𠀁",
    "廊",
    "É",
    "\t",
    "\u2028",
    "9",
]
TEXTS = [
    None,
    "",
    " ,;",
    "A a\ta",
    "A a\ta",
    "Ünï_1 ünï_1 x-y ½ 山水 𠀀",
    "b " * 500,
    "ｚ z",
]


def generate_edge_case_rows() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "display_ads": _generate_display_ads(rng),
        "mobile_ads": _generate_mobile_ads(rng),
        "movie_ratings": _generate_ratings(rng),
        "movies": [
            (n, rng.choice([None, "Élan ", '"Q"', "Same"]), None, None, [n % 2] * 19)
            for n in range(0, 30, 2)
        ],
        "page_lines": _generate_page_lines(rng),
        "cover_lines": _add_line_ids(
            cover=[
                _generate_line(rng, ",", [], 54, [rng.choice("11223708")])
                for _ in range(40)
            ]
            + [""]
        ),
        "bike_lines": _generate_bike_lines(rng),
        "company_lines": _generate_company_lines(rng),
        "lexicon": [(word, None) for word in WORDS],
        "shop_impressions": _generate_impressions(rng),
        "field_vectors": _generate_field_vectors(rng),
        "score_log": _generate_score_log(rng),
        "documents": list(enumerate(TEXTS)),
    }


def write_edge_case_tables(output_dir: str) -> None:
    for name, rows in generate_edge_case_rows().items():
        write_rows(table_path(output_dir, name), name, rows)


def write_rows(path: str, table_name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def _generate_display_ads(rng: random.Random) -> list[tuple]:
    def generate_dense_values() -> list:
        return [
            None,
            5.0,
            *(
                rng.choice([None, NAN, 0.0, -0.0, -4.0, 1e9, rng.randrange(50)])
                for _ in range(11)
            ),
        ]

    return [
        (
            line_id,
            rng.choice([0, 0, 1, None]),
            *generate_dense_values(),
            None,
            f"own{line_id}",
            *rng.choices(TOKENS, k=24),
        )
        for line_id in [MAX_INT64, -MAX_INT64, *range(-5, 200, 3)]
    ]


def _generate_mobile_ads(rng: random.Random) -> list[tuple]:
    def sample_codes(count: int) -> list:
        return rng.choices([None, -1, -20, 0, 2, 10], k=count)

    def sample_tokens() -> list:
        return [
            None,
            rng.choice(["12", "-3", ""]),
            rng.choice(["12", "1e5"]),
            *rng.choices(TOKENS, k=6),
        ]

    return [
        (
            str(10**19 + n),
            n % 2,
            26030200 + n % 3,
            *sample_codes(2),
            *sample_tokens(),
            *sample_codes(10),
        )
        for n in range(60)
    ]


def _generate_ratings(rng: random.Random) -> list[tuple]:
    user_ids = [MAX_INT64, MAX_INT64, MAX_INT64, -3, 0, 5, 6]
    ratings = [None, NAN, 1.0, 2.0, 4.0, 5.0]
    rows = [
        (rng.choice(user_ids), rng.randrange(40), rng.choice(ratings), rng.randrange(5))
        for _ in range(150)
    ]
    return rows + rows[:20]


def _generate_line(
    rng: random.Random,
    separator: str,
    prefix: list[str],
    num_features: int,
    suffix: list[str],
) -> str:
    fields = [*prefix, "1", *rng.choices(VALID_NUMBERS, k=num_features - 1), *suffix]
    corruption_sample = rng.random()
    if corruption_sample < 0.25:
        fields[rng.randrange(len(fields))] = rng.choice(INVALID_NUMBERS)
    elif corruption_sample < 0.35:
        fields = rng.choice(
            [fields[:-1], [*fields, ""], [*fields[:-1], fields[-1] + "\r"]]
        )
    return separator.join(fields)


def _add_line_ids(**lines_by_file: list[str]) -> list[tuple]:
    rows = [
        (file_name, line)
        for file_name, lines in lines_by_file.items()
        for line in lines
    ]
    return [(7 * index - 20, *row) for index, row in enumerate(rows)][::-1]


def _generate_page_lines(rng: random.Random) -> list[tuple]:
    def generate_pages(count: int, labels: list[str]) -> list[str]:
        contents = ['{""a"":1}'] * 8 + ["tab\tinside", " "]
        categories = ["?", "", "news", "News", " news", "𠀀", "ｚ"]
        prefixes = (
            [f"http://p{n}.example", "n", rng.choice(contents), rng.choice(categories)]
            for n in range(count)
        )
        return [
            '"'
            + _generate_line(rng, '"\t"', prefix, 22, labels and [rng.choice(labels)])
            + '"'
            for prefix in prefixes
        ]

    train = generate_pages(70, ["0", "1"] * 5 + ["1.0"])
    score = generate_pages(15, [])
    return _add_line_ids(
        train=[*train, train[0], train[5], "", score[0]], score=[*score, score[0]]
    )


def _generate_bike_lines(rng: random.Random) -> list[tuple]:
    def generate_rentals() -> list[str]:
        prefixes = (["x", "", rng.choice(VALID_NUMBERS), "year"] for _ in range(25))
        return [
            _generate_line(
                rng, ",", prefix, 10, ["?", "junk", rng.choice(VALID_NUMBERS)]
            )
            for prefix in prefixes
        ]

    return _add_line_ids(
        north=["head,er", *generate_rentals(), "head,er"],
        south=[*generate_rentals(), "head,er", ""],
        empty=[""],
    )


def _generate_company_lines(rng: random.Random) -> list[tuple]:
    def generate_name() -> str:
        return "".join(rng.choices(NAME_PARTS, k=rng.choice([1, 1, 2, 4, 30])))

    def pad_line(line: str) -> str:
        return (
            rng.choice(["", "", " ", "\t"])
            + line
            + rng.choice(["", "", " ", "\r", " more fields"])
        )

    brands = ["山", "山", "山", "Ab", "ab", "𠀀", ""]
    separators = [" "] * 8 + ["  ", "\u3000"]
    pairs = [
        pad_line(
            f"{rng.choice(brands)}{rng.choice(separators)}{generate_name()} {rng.choice('000111x')}"
        )
        for _ in range(90)
    ]
    quotas = [
        pad_line(
            generate_name()
            + rng.choice(["", "", "", " 0", " 2.5", " -1e2", "  3", " ?"])
        )
        for _ in range(90)
    ]
    return _add_line_ids(
        pairs=[*pairs, *pairs[:9], "", "alone"],
        quotas=[*quotas, "Once", "twice(twice)", "", " \t"],
    )


def _generate_impressions(rng: random.Random) -> list[tuple]:
    gap_seconds = [0, 0, 1, 1, 1, 1, 5, 30 * 60, 30 * 60 + 1e-6, 5000]
    # Users 1 and MAX_INT64 are skewed keys with far more impressions than the rest; one clicks often, the other rarely.
    click_rates = {1: 0.8, MAX_INT64: 0.02, 2: 0.4, 3: 0.0, 0: 0.5, None: 0.5}
    last_shown_at = dict.fromkeys(click_rates, START_TIME)
    rows = []
    for impression_id in rng.sample(range(-100, 10_000), 400):
        user = rng.choices(list(click_rates), [8, 8, 2, 1, 1, 2])[0]
        last_shown_at[user] += timedelta(
            seconds=rng.choice(gap_seconds) if user != 1 or rng.random() < 0.3 else 1
        )
        tags = rng.choice(
            [
                None,
                [],
                [0, 0],
                [41] * 6,
                rng.choices([None, 0, 40, 41, 42, 999], k=rng.randrange(12)),
            ]
        )
        ids = (
            rng.randrange(10, 24),
            rng.choice([None, 30, 999]),
            rng.choice([None, 31]),
            32,
        )
        clicked = int(rng.random() < click_rates[user])
        rows.append(
            (
                impression_id,
                last_shown_at[user],
                user,
                *ids,
                tags,
                rng.choice([None, NAN, 0.0, 0.25]),
                clicked,
            )
        )
    rows += rows[:40] + rows[50:51] * 30
    rng.shuffle(rows)
    return rows


def _generate_field_vectors(rng: random.Random) -> list[tuple]:
    def generate_vector() -> list[float]:
        return rng.choice(
            [
                [0.0] * 8,
                [0.5] * 8,
                *([rng.randrange(-8, 9) / 4 for _ in range(8)] for _ in range(4)),
            ]
        )

    fields = {
        "user": [0, 1, 2, MAX_INT64, *range(100, 120)],
        "item": [*range(10, 22), *range(-60, -20)],
        "User": [5],
    }
    fields |= {"category": [30], "brand": [31], "slot": [32], "tag": [40, 42]}
    rows = [
        (feature, field, rng.randrange(-4, 5) / 8, generate_vector())
        for field, ids in fields.items()
        for feature in ids
    ]
    return [*rows, (41, "tag", 0.5, [-1.0] * 8)]


def _generate_score_log(rng: random.Random) -> list[tuple]:
    scores = [
        None,
        NAN,
        0.0,
        -0.0,
        0.5,
        1.0,
        -3.0,
        7.0,
        *(rng.random() for _ in range(30)),
    ]
    models = [
        ("busy", "binary", [None, NAN, 2.0, *[0.0, 1.0] * 4], scores, 150),
        ("Busy", "binary", [0.0, 1.0], [0.25], 10),
        ("all negative", "binary", [0.0], scores, 10),
        ("all positive", "binary", [1.0], scores, 10),
        ("unknown", "binary", [None], scores, 3),
        (
            "busy",
            "multiclass",
            [None, 0.0, 2.0, 6.0, 7.0],
            [NAN, 0.0, 2.0, 2.5, 3.0],
            40,
        ),
        ("amounts", "regression", [None, NAN, -2.0, 1e6], scores, 30),
    ]
    timestamps = [
        START_TIME + timedelta(minutes=minutes) for minutes in (0, 59, 60, 3000)
    ]
    samples = [
        (
            model,
            task,
            rng.choice(timestamps),
            rng.choice(labels),
            rng.choice(predictions),
        )
        for model, task, labels, predictions, count in models
        for _ in range(count)
    ]
    rows = [(score_id, *row) for score_id, row in enumerate(samples)]
    return rows + rows[::5]
