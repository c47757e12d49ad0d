"""Input tables for the tests. All rows, including the corrupted CSV text, are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from cartcast.features.matrix import CATEGORICAL_FEATURES, FEATURES
from cartcast.intake.records import TABLE_BY_FILE_KIND
from cartcast.sources.schemas import SCHEMAS

NAN = float("nan")
START_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)

# User 1's order ids are out of sequence and their hours wrap past midnight; user 2's order gaps are
# all 0. Product 15 has no history, and ids 2 and 10 sort differently as strings and as numbers.
TINY_SHOP = {
    "basket_orders": [
        (13, 1, "prior", 1, 0, 8, None),
        (11, 1, "prior", 2, 3, 23, 10.0),
        (12, 1, "train", 3, 2, 1, 20.0),
        (21, 2, "prior", 1, 5, 6, NAN),
        (22, 2, "prior", 2, 5, 6, 0.0),
        (23, 2, "test", 3, 5, 18, 0.0),
        (31, 3, "prior", 1, 1, 10, None),
        (32, 3, "train", 2, 1, 10, 7.0),
        (41, 4, "prior", 1, 2, 9, None),
        (42, 4, "test", 2, 4, 15, 30.0),
    ],
    "products": [
        (2, 'milk, "whole"', 1, 1),
        (3, "bread", 2, 1),
        (7, "tea", 130, 2),
        (10, "eggs", 1, 1),
        (15, "jam", 2, 1),
    ],
    "prior_lines": [
        (13, 2, 1, 0),
        (13, 10, 2, 0),
        (13, 3, 3, 0),
        (11, 10, 1, 1),
        (11, 2, 2, 1),
        (21, 2, 1, 0),
        (21, 10, 2, 0),
        (22, 2, 1, 1),
        (31, 3, 1, 0),
        (41, 7, 1, 0),
    ],
    "train_lines": [(12, 2, 1, 1), (12, 3, 2, 1), (12, 15, 3, 0), (32, 15, 1, 0)],
    "score_log": [
        (12, 2, 0.9),
        (12, 3, 0.22),
        (12, 10, 0.22),
        (32, 3, 0.01),
        (23, 2, 0.3),
        (23, 10, 0.8),
        (42, 7, 0.22),
    ],
    "saved_models": [("current", 2, 1, START_TIME)],
    "saved_trees": [
        ("current", 1, 0, "UP_orders", 1.0, None, True, 1, 2, 0.0),
        ("current", 1, 1, None, None, None, None, None, None, -2.0),
        ("current", 1, 2, None, None, None, None, None, None, 1.0),
        ("current", 2, 0, None, None, None, None, None, None, 50.0),
    ],
}

_PRODUCT_IDS = [-4, 0, *range(2, 26), 100_002, 2**40]
_UNCATALOGUED_PRODUCT_IDS = [77, 2**62]
_TARGET_EVAL_SETS = ["train"] * 8 + ["test"] * 5 + [None, "Train", "test "]
_USER_IDS = [-1, 0, *range(1, 40), 21_475, 42_950, 2**61]


def generate_skewed_shop(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all input tables, skewed towards one user, order, product, score and event."""
    rng = random.Random(seed)
    orders = _generate_orders(rng)
    ids = {
        name: [o[0] for o in orders if o[2] == name]
        for name in ("prior", "train", "test")
    }
    noise_ids = [5, *(order[0] for order in rng.sample(orders, 8))]
    scored_ids = ids["train"][2:] + ids["test"][2:] + noise_ids
    return {
        "basket_orders": orders,
        "products": [
            (
                p,
                rng.choice([None, "", " Tea", "抹茶"]),
                rng.choice([1, 1, 2, 300]),
                p % 3,
            )
            for p in [*_PRODUCT_IDS, 999]
        ],
        "prior_lines": _generate_order_lines(rng, ids["prior"][3:] + noise_ids),
        "train_lines": _generate_order_lines(rng, ids["train"][:-3] + noise_ids),
        "score_log": [
            (line[0], line[1], _random_score(rng))
            for line in _generate_order_lines(rng, scored_ids * 2)
        ],
        "line_feed": _generate_line_feed(rng, orders),
        "csv_drops": _generate_exports(rng),
        "saved_models": [
            ("current", 8, 3, START_TIME),
            ("b", 8, None, START_TIME),
            ("bare", 8, 5, START_TIME),
        ],
        "saved_trees": _generate_trees(rng, "current", 5)
        + _generate_trees(rng, "b", 16)
        + _generate_trees(rng, "lost", 1),
    }


def _random_product_id(rng: random.Random) -> int:
    return (
        2
        if rng.random() < 0.3
        else rng.choice(_PRODUCT_IDS + _UNCATALOGUED_PRODUCT_IDS)
    )


def _generate_orders(rng: random.Random) -> list[tuple]:
    order_ids = iter(rng.sample(range(2**33, 2**33 + 5000), 1000))
    rows = []
    for user_id in _USER_IDS:
        num_orders = 120 if user_id == 1 else rng.randint(1, 9)
        gaps = (
            [0.0] if user_id == 2 else [None, NAN, -1.0, 0.0, 0.5, 3.0, 7.0, 7.0, 30.0]
        )
        for position in range(1, num_orders + 1):
            is_target = position == num_orders or rng.random() < 0.15
            eval_sets = _TARGET_EVAL_SETS if is_target else ["prior"]
            order_number = max(1, position + rng.choice([0, 0, 0, 0, -1, 2]))
            time_fields = rng.randint(0, 7), rng.randint(0, 24), rng.choice(gaps)
            rows.append(
                (
                    next(order_ids),
                    user_id,
                    rng.choice(eval_sets),
                    order_number,
                    *time_fields,
                )
            )
    rng.shuffle(rows)
    return rows


def _generate_order_lines(rng: random.Random, order_ids: list[int]) -> list[tuple]:
    line_order_ids = [
        order_id for order_id in order_ids for _ in range(rng.randint(1, 7))
    ]
    line_order_ids += [order_ids[0]] * (len(line_order_ids) // 2)
    rows = [
        (o, _random_product_id(rng), rng.randint(0, 6), rng.choice([0, 1, 1, 2]))
        for o in line_order_ids
    ]
    return rows + rng.sample(rows, 20)


def _random_score(rng: random.Random) -> float | None:
    edge_cases = [None, NAN, -1.0, 0.0, 1.0, 1.5, 0.01, 0.25, 0.29, 0.57, *[0.22] * 12]
    return rng.choice(edge_cases) if rng.random() < 0.6 else rng.random() ** 2


def _generate_line_feed(rng: random.Random, orders: list[tuple]) -> list[tuple]:
    user_ids = [None, 555, *_USER_IDS]
    order_headers = [
        (9000 + n, rng.choice(user_ids), rng.randint(1, 12)) for n in range(40)
    ]
    order_headers += [(order[0], order[1], order[3]) for order in orders[:5]] + [
        (9100, 1, 200)
    ] * 20
    rows = []
    for event_id in range(300):
        event_time = START_TIME + timedelta(minutes=20 * rng.randint(0, 200))
        delay = timedelta(
            hours=rng.choice([-1, 0, 2, 2, 50]), microseconds=rng.randint(0, 1)
        )
        product_id = None if rng.random() < 0.1 else _random_product_id(rng)
        line = product_id, rng.randint(1, 4), rng.choice([None, 0, 1])
        timestamps = None if rng.random() < 0.1 else event_time, event_time + delay
        rows.append((event_id, *rng.choice(order_headers), *line, *timestamps))
    rows.append((300, 9200, None, 1, None, 1, None, None, START_TIME))
    rows += rng.sample(rows, 40) + [rows[0]] * 150
    rng.shuffle(rows)
    return rows


def _generate_exports(rng: random.Random) -> list[tuple]:
    edge_cases = {
        "bigint": [
            " 7 ",
            "+007",
            "-3",
            "",
            "1.0",
            "9" * 19,
            "0" * 25 + "4",
            "٣",
            "1\t",
            '"5"',
        ],
        "int": [
            " 7",
            "2147483647",
            "2147483648",
            "-2147483648",
            "",
            "1e3",
            "- 1",
            '""',
            '" 2"',
        ],
        "double": ["", "NaN", "7.5", ".5", "-1.", "nan", "Infinity", "1d", "?", '"3"'],
        "string": [
            "",
            '""',
            " prior ",
            '"a, ""b"""',
            '12" pie',
            "抹茶",
            '"' + 'x""' * 4000 + '"',
        ],
    }
    files = [
        ("orders", None),
        ("priors", ""),
        ("train", "\ufeff\r\n\n"),
        ("notes", "a,b\n1,2"),
    ]
    for kind, table in list(TABLE_BY_FILE_KIND.items()) * 6:
        columns = list(SCHEMAS[table].items()) + [("note", "string")] * rng.randint(
            0, 1
        )
        rng.shuffle(columns)
        columns = columns[rng.random() < 0.15 :]
        lines = [",".join(rng.choice([name, f'"{name}"']) for name, _ in columns)]
        for _ in range(rng.choice([0, 5, 25, 25])):
            fields = [
                (
                    rng.choice(edge_cases[dtype])
                    if rng.random() < 0.3
                    else str(rng.randint(20, 30))
                )
                for _, dtype in columns
            ]
            record = ",".join(fields)
            lines.append(
                rng.choice([record] * 12 + ["", " ", lines[0], f"{record},", fields[0]])
            )
        newline = rng.choice(["\n", "\r\n"])
        files.append(
            (
                kind,
                rng.choice(["", "\ufeff"])
                + newline.join(lines)
                + rng.choice(["", newline]),
            )
        )
    files += files[-4:]
    return [
        (file_id, kind, START_TIME + timedelta(days=rng.randint(0, 2)), text)
        for file_id, (kind, text) in enumerate(files)
    ]


def _generate_trees(rng: random.Random, model_name: str, num_trees: int) -> list[tuple]:
    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.08 else value

    rows = []
    for tree_no in range(1, num_trees + 1):
        for node_no in range(15):
            feature = rng.choice([*FEATURES, *CATEGORICAL_FEATURES, "days_since_ratio"])
            condition = rng.choice([0.0, 0.5, 1.0, 3.0, 7.0]), None
            if feature in CATEGORICAL_FEATURES:
                condition = None, rng.sample([300, 2, 1, 0], rng.randint(0, 2))
            split = [
                feature,
                *condition,
                rng.random() < 0.5,
                2 * node_no + 1,
                2 * node_no + 2,
            ]
            split = map(maybe_null, split) if node_no < 8 else [None] * 6
            rows.append(
                (model_name, tree_no, node_no, *split, rng.randint(-64, 48) / 64)
            )
    return rows
