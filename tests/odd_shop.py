"""Generate a small dataset with the worst-case skew and dirty data that the input tables allow.

One user and one product each account for a third of the ratings and messages, a third of the products have identical
tags, and ids span the full 64-bit range. All data, including the malformed lines, is synthetic.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

USER_IDS = [7, -3, 0, 2**63 - 1, -(2**63), *(2**33 + 11 * i for i in range(65))]
PRODUCT_IDS = [5, 0, -9, 7, 2**63 - 1, -(2**63), *(2**35 + 7 * i for i in range(94))]
BUSY_USER = USER_IDS[0]
HOT_PRODUCT = PRODUCT_IDS[0]
START_OF_2024 = 1_704_067_200
START_OF_2025 = 1_735_689_600

_RECS_TYPE = pa.list_(pa.struct({"product_id": pa.int64(), "score": pa.float64()}))
_COLUMN_TYPES = {
    "score": pa.float64(),
    "arrived_at": pa.timestamp("us"),
    "recs": _RECS_TYPE,
    "features": pa.list_(pa.float64()),
    **dict.fromkeys(
        ["line_text", "payload", "product_name", "image_url", "categories", "tags"],
        pa.string(),
    ),
}
_EDGE_CASE_RATING_LINES = [
    "",
    ",,,",
    "user,product,score,time",
    "7;5;4;1",
    "7,5,4",
    "7,5,4,,",
    " 7,5,4,1",
    "7,9223372036854775808,4,1",
    "\N{ARABIC-INDIC DIGIT SEVEN},5,4,1",
    "7,5,NaN,1",
    "7,5,1e999,1",
    "7,5,4d,1",
    "7,5,4,1.5",
    "7,5,4,2024-02-29 23:59:59",
    "7,5,4,2023-02-29 10:00:00",
    "+7,005, .5\t,-1,extra,,",
    "7,5,0,253402300800",
    "7,5,-0.0,253402300800",
    "424242,434343,+4.5e0,1735689600000",
]
_EDGE_CASE_TAGS = [
    None,
    "",
    "|",
    " | ",
    "|a||b|",
    "A|a|É|e\u0301",
    "x\u00a0y|x\u3000y",
    "书|好看\t书",
    "🙂|tag1",
]
_EDGE_CASE_PRODUCT_LINES = [
    "",
    "id^name^c^v^url^cats^tags",
    "5^a^b^c^d^e^",
    "5 ^a^b^c^d^e^f",
    "+5^ a\t^^^^^ ^extra",
]


def write_edge_case_dataset(output_dir: Path) -> None:
    rng = Random(1)
    tables = {
        "ratings": ("user_id product_id score rated_at", _generate_rating_rows(rng)),
        "rating_lines": (
            "line_no line_text",
            list(enumerate(_generate_rating_lines(rng, 200), start=1)),
        ),
        "rating_messages": ("message_id arrived_at payload", _generate_messages(rng)),
        "products": (
            "product_id product_name image_url categories tags",
            _generate_product_rows(rng),
        ),
        "product_lines": (
            "line_no line_text",
            list(enumerate(_generate_product_lines(rng), start=1)),
        ),
        "similarity_lists": (
            "product_id recs",
            [(product_id, _generate_recs(rng, 70)) for product_id in PRODUCT_IDS[:-4]],
        ),
        "user_lists": (
            "user_id recs",
            [
                (user_id, _generate_recs(rng, 26))
                for user_id in [*USER_IDS[::2], 424242]
            ],
        ),
        "user_list_updates": ("update_id user_id recs", _generate_updates(rng)),
        "user_factors": ("user_id features", _generate_vectors(rng, USER_IDS[1:-8])),
        "product_factors": (
            "product_id features",
            _generate_vectors(rng, PRODUCT_IDS[:-3]),
        ),
    }
    for table, (columns, rows) in tables.items():
        rng.shuffle(rows)
        schema = pa.schema(
            {name: _COLUMN_TYPES.get(name, pa.int64()) for name in columns.split()}
        )
        pq.write_table(
            pa.table(list(zip(*rows, strict=True)), schema=schema),
            output_dir / f"{table}.parquet",
        )


def _generate_rating(rng: Random) -> tuple[int, int, float, int]:
    user_id = BUSY_USER if rng.random() < 1 / 3 else rng.choice(USER_IDS)
    candidate_ids = PRODUCT_IDS[:70] if user_id == BUSY_USER else PRODUCT_IDS
    product_id = HOT_PRODUCT if rng.random() < 1 / 3 else rng.choice(candidate_ids)
    return (
        user_id,
        product_id,
        rng.randint(1, 10) / 2,
        rng.randrange(START_OF_2024, START_OF_2025 + 1, 86_400),
    )


def _generate_rating_rows(rng: Random) -> list[tuple]:
    rows = [_generate_rating(rng) for _ in range(600)]
    edge_case_values = [
        [None],
        [None],
        [None, nan, inf, -inf, -2.0, 50.0],
        [None, 0, -1, START_OF_2024 * 1_000, -(2**63)],
    ]
    edge_case_rows = [
        (*row[:column], value, *row[column + 1 :])
        for column, values in enumerate(edge_case_values)
        for value in values
        for row in rng.sample(rows, 4)
    ]
    return (
        rows
        + 2 * edge_case_rows
        + rows[:20]
        + 70 * rows[:1]
        + [(None, None, None, None), (616161, None, 3.0, 1)]
    )


def _generate_rating_lines(rng: Random, count: int) -> list[str]:
    lines = [",".join(map(str, _generate_rating(rng))) for _ in range(count)]
    lines += lines[:10] + _EDGE_CASE_RATING_LINES
    return rng.sample(lines, len(lines))


def _generate_messages(rng: Random) -> list[tuple]:
    # Broker timestamps are not monotonic, so timestamp order can differ from arrival order.
    start = datetime(2025, 1, 2, 22, tzinfo=UTC)
    return [
        (
            3 * i - 100,
            start + timedelta(minutes=15 * i + rng.choice([0, 0, 7, -40])),
            payload,
        )
        for i, payload in enumerate([None, *_generate_rating_lines(rng, 240)])
    ]


def _generate_tags(rng: Random) -> str:
    if rng.random() < 1 / 3:
        return "tag0|tag1|variant"
    return "|".join(
        f"tag{int(60 * rng.random() ** 3)}" for _ in range(rng.randint(2, 6))
    )


def _generate_product_rows(rng: Random) -> list[tuple]:
    names = ["Tea", "茶", "", None]
    categories = ["tea|food", " tea |Tea||", "书|books", "", None]
    ids = [*PRODUCT_IDS[:-10], *PRODUCT_IDS[20:26]]
    tags = [
        *_EDGE_CASE_TAGS,
        *(_generate_tags(rng) for _ in ids[len(_EDGE_CASE_TAGS) :]),
    ]
    rows = [
        (
            product_id,
            rng.choice(names),
            rng.choice(["a.png", None]),
            rng.choice(categories),
            tag_text,
        )
        for product_id, tag_text in zip(ids, tags, strict=True)
    ]
    return rows + rows[10:14]


def _generate_product_lines(rng: Random) -> list[str]:
    ids = [*PRODUCT_IDS[30:], *PRODUCT_IDS[-3:]]
    lines = [
        f'{product_id}^ "Name" {product_id}^1,2^V^b.png^tea|food^{_generate_tags(rng)}|Unseen'
        for product_id in ids
    ]
    return lines + _EDGE_CASE_PRODUCT_LINES


def _generate_recs(rng: Random, max_entries: int) -> list[dict | None] | None:
    if rng.random() < 0.1:
        return rng.choice([None, []])
    edge_case_scores = [None, nan, inf, 0.0, -0.0, -0.4, 0.3, 0.3, 0.75]
    entries = [
        {
            "product_id": rng.choice([None, *PRODUCT_IDS]),
            "score": (
                rng.choice(edge_case_scores)
                if rng.random() < 0.2
                else round(0.77 * rng.random(), 3)
            ),
        }
        for _ in range(rng.randint(1, max_entries))
    ]
    return [*entries, None] if rng.random() < 0.2 else entries


def _generate_updates(rng: Random) -> list[tuple]:
    updates = [
        (update_id, _generate_rating(rng)[0], _generate_recs(rng, 5))
        for update_id in range(-20, 100)
    ]
    return updates + updates[:15]


def _generate_vectors(rng: Random, ids: list[int]) -> list[tuple]:
    base = [rng.gauss(0.2, 0.4) for _ in range(20)]
    edge_case_vectors = [
        None,
        [],
        base[:19],
        [*base, 1.0],
        [nan, *base[1:]],
        [None, *base[1:]],
        [0.0] * 20,
        [-1.0] * 20,
    ]
    edge_case_vectors += [base, base, [3 * component for component in base]]
    regular_vectors = [
        [rng.gauss(0.2, 0.4) for _ in range(20)] for _ in ids[len(edge_case_vectors) :]
    ]
    return list(zip(ids, regular_vectors + edge_case_vectors, strict=True))
