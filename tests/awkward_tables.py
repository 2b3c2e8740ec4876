"""Small input tables covering the edge cases that their schemas allow. All data is synthetic."""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from basketlens.schema import BASKET_FEATURES, SHOPPER_FEATURES, TABLE_SCHEMAS

EDGE_CASE_NAMES = [
    "Organic Pear",
    "Inorganic Brie",
    "ORGANIC kale",
    "Orgánico",
    "Plum",
    "plum",
    " Plum ",
    "",
    None,
    "NA",
    "null",
    'Pie, 9" tray',
    '"Quoted"',
    "back\\slash\\",
    "two\nlines",
    "carriage\r\nreturn",
    "tab\there",
    "抹茶 🌶",
    "#hash",
]
BUSY_USER, HUGE_ORDER, HOT_PRODUCT = 1, 3, 7


def write_tables(output_dir, rows_by_table):
    """Write every input table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_rows():
    rng = random.Random(5)
    orders = _generate_orders(rng)
    lines = _generate_order_lines(rng, orders)
    return {
        "grocery_orders": orders,
        "order_products_prior": lines[200:],
        "order_products_train": lines[:200],
        "products": [
            (
                product_id,
                rng.choice(
                    [*EDGE_CASE_NAMES, f"item {product_id}"]
                    + [f"thing {product_id}"] * 20
                ),
                *_random_aisle_and_department(rng),
            )
            for product_id in range(1, 91)
        ],
        "aisles": list(
            enumerate(
                ["fruit", "cheese", "Cheese", "cheese", None, " buns", "buns", "deli"],
                1,
            )
        ),
        "departments": list(
            enumerate(["produce", "Produce", None, "pets", "dairy eggs"], 1)
        ),
        "aisle_categories": [
            ("veg", ["fruit", "fruit", None]),
            ("dairy", ["cheese", "no such aisle"]),
            ("gluten", ["buns"]),
            ("snack", ["buns", "cheese"]),
            ("meat", ["deli"]),
            ("fish", None),
            ("prepared", [" buns"]),
            ("Beverage", ["fruit"]),
        ],
        "panel_shoppers": _generate_panel(rng),
        "profile_uploads": _generate_uploads(rng),
        "scenario_requests": _generate_scenario_requests(rng),
        "model_weights": _generate_weights(rng),
        "description_edits": [
            (9, 1, 1, "first"),
            (2, 2, 1, "a later file wins, whatever its edit ids"),
            (3, 2, 2, "overwritten"),
            (4, 2, 2, None),
            (5, 2, 3, ""),
            (6, 2, 4, " "),
            (7, 3, 5, "🌶" * 240),
            (10, 4, 1, "in a refused file"),
            (11, 4, 6, "x" * 241),
            (12, 5, 3, "in a refused file"),
            (13, 5, None, "no label"),
            (14, 6, 7, "no such label"),
        ],
    }


def _random_aisle_and_department(rng):
    return rng.choice([*range(1, 9)] * 3 + [None, 99]), rng.choice(
        [1, 1, 2, 3, 4, None, 77]
    )


def _maybe_inject_edge_case(rng, value, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.06 else value


def _generate_orders(rng):
    orders = []
    for user_id in range(1, 61):
        n_orders = 150 if user_id == BUSY_USER else rng.randint(1, 9)
        for order_number in range(1, n_orders + 1):
            eval_set = (
                "prior"
                if order_number < n_orders
                else rng.choice(["train", "train", "test"])
            )
            days_since_prior = float(rng.randint(0, 30)) if order_number > 1 else None
            orders.append(
                (
                    len(orders) + 1,
                    user_id,
                    _maybe_inject_edge_case(
                        rng, eval_set, "train", "Prior ", "", "two\nlines"
                    ),
                    _maybe_inject_edge_case(
                        rng,
                        order_number,
                        order_number - 1,
                        order_number + 1,
                        0,
                        -(2**31),
                        2**31 - 1,
                    ),
                    _maybe_inject_edge_case(rng, rng.randrange(7), None, 7, -1),
                    _maybe_inject_edge_case(rng, rng.randrange(24), None, 24),
                    _maybe_inject_edge_case(
                        rng,
                        days_since_prior,
                        None,
                        math.nan,
                        math.inf,
                        -math.inf,
                        45.5,
                        -1.0,
                    ),
                )
            )
    return orders


def _generate_order_lines(rng, orders):
    lines = []
    for order_id in [order[0] for order in orders if order[2] != "test"] + [9001, 9002]:
        order_size = (
            10_001
            if order_id == HUGE_ORDER
            else rng.choice([0, 1, 2, 3, 5, 6, 10, 11, 20, 21])
        )
        for cart_position in range(1, order_size + 1):
            product_id = (
                HOT_PRODUCT
                if rng.random() < 0.33
                else _maybe_inject_edge_case(rng, rng.randint(1, 80), None, 500)
            )
            lines.append(
                (
                    order_id,
                    product_id,
                    _maybe_inject_edge_case(rng, cart_position, None),
                    _maybe_inject_edge_case(rng, rng.randrange(2), None),
                )
            )
    lines += rng.sample(lines, 60)
    rng.shuffle(lines)
    return lines


def _generate_profile(rng):
    column_types = {
        field.name: field.dataType.typeName()
        for field in TABLE_SCHEMAS["panel_shoppers"]
    }
    profile = {
        name: rng.randrange(9) if column_types[name] == "long" else rng.random()
        for name in SHOPPER_FEATURES
    }
    return profile | {"n_hod_3": 0, "snack": 0.1, "fish": rng.choice([0.0, -0.0, 0.25])}


def _generate_panel(rng):
    duplicate_profile = _generate_profile(rng)
    rows = []
    for index in range(180):
        profile = dict(duplicate_profile) if index % 3 == 0 else _generate_profile(rng)
        profile["order_size_std"] = _maybe_inject_edge_case(
            rng, profile["order_size_std"], None, math.nan, math.inf
        )
        profile["veg"] = _maybe_inject_edge_case(
            rng, profile["veg"], None, math.nan, -math.inf
        )
        label = _maybe_inject_edge_case(rng, rng.choice([1, 1, 2, 3, 5, -4, 40]), None)
        rows.append((2**60 + 7 * index, *profile.values(), label))
    rng.shuffle(rows)
    return rows


def profiles_to_csv(profiles, header=SHOPPER_FEATURES, line_terminator="\n"):
    rows = [
        header,
        *([str(profile.get(name, "x y")) for name in header] for profile in profiles),
    ]
    return "".join(",".join(row) + line_terminator for row in rows)


def _generate_uploads(rng):
    raw = [_generate_profile(rng) for _ in range(4)]
    scaled = [
        {name: round(rng.uniform(-5, 5), 3) for name in SHOPPER_FEATURES}
        for _ in range(3)
    ]
    shuffled_header = rng.sample([*SHOPPER_FEATURES, "user_id", "label"], 53)
    valid_values = ["7", "-.5", "3.", "+1E-05", "5", "1e-999"]
    invalid_values = [
        "",
        " 1",
        "1 ",
        "1f",
        "1d",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        "-1e999",
        ".",
        "e5",
        "--1",
        "١",
        "1\r",
    ]
    contents = [
        profiles_to_csv(raw),
        profiles_to_csv(scaled, shuffled_header, "\r\n"),
        profiles_to_csv(raw[:1]),
        profiles_to_csv([_generate_profile(rng) for _ in range(2_100)]),
        profiles_to_csv(
            [
                *(_generate_profile(rng) for _ in range(1_500)),
                raw[0] | {"veg": "late fault"},
            ]
        ),
        "\n\r\n"
        + profiles_to_csv(
            [scaled[0] | {"order_size_std": "", "user_id": ""}] * 2,
            shuffled_header,
            "\n\n",
        ),
        None,
        "",
        profiles_to_csv([]),
        profiles_to_csv(raw, SHOPPER_FEATURES[1:]),
        profiles_to_csv(raw, [*SHOPPER_FEATURES, "extra"]),
        profiles_to_csv(raw, ["", *SHOPPER_FEATURES]),
        profiles_to_csv(raw, [*SHOPPER_FEATURES, "veg"]),
        profiles_to_csv(raw, [*SHOPPER_FEATURES, "label", "label"]),
        profiles_to_csv(raw) + "1,2,3",
        profiles_to_csv(raw).rstrip() + ",",
        profiles_to_csv(raw) + " ",
        *(
            profiles_to_csv([scaled[0], scaled[1] | {"dairy": value}])
            for value in valid_values + invalid_values
        ),
    ]
    files = [("store.csv", content) for content in contents]
    files += [(name, contents[0]) for name in (None, "a.CSV", "a.csv ", "csv", ".csv")]
    start_time = datetime(2025, 3, 3, 23, 30)
    return [
        (upload_id, name, start_time + timedelta(hours=5 * upload_id), content)
        for upload_id, (name, content) in enumerate(files)
    ]


def _generate_scenario_requests(rng):
    rows = [(0, datetime(2025, 3, 3), *[None] * 8)]
    for scenario_id in range(1, 80):
        sliders = [
            _maybe_inject_edge_case(rng, rng.randint(-300, 300), None, 2**31 - 1)
            for _ in range(3)
        ]
        diet_flags = [rng.choice([True, False, None]) for _ in range(4)]
        requested_at = datetime(2025, 3, 3) + timedelta(hours=7 * scenario_id)
        rows.append(
            (
                scenario_id,
                requested_at,
                sliders[0],
                rng.choice([-3, -1, 1, 3, None]),
                *sliders[1:],
                *diet_flags,
            )
        )
    return rows + [rows[5]] * 40


def _generate_weights(rng):
    model_specs = {
        ("centroids", 1): ([1], BASKET_FEATURES),
        ("centroids", 7): ([1, 2, 4, 9], BASKET_FEATURES),
        ("classifier", 2): ([1, 2], (*SHOPPER_FEATURES, "intercept")),
        ("classifier", 3): ([1, 2, 3, 4, 9], (*SHOPPER_FEATURES, "intercept")),
        ("factors", 1): ([1, 2, 3, 4], SHOPPER_FEATURES),
        ("factors", 2): ([1, 2, 4, 5], SHOPPER_FEATURES),
    }
    rows = [
        (
            *model_key,
            component,
            feature,
            _maybe_inject_edge_case(rng, rng.gauss(0, 0.7), math.nan, math.inf),
        )
        for model_key, (components, features) in model_specs.items()
        for component in components
        for feature in (*features, "Veg")
        if rng.random() < 0.95
    ]
    # Component 5 duplicates component 2, so the two always tie and 5 always loses the tie-break.
    duplicate_rows = [
        (kind, revision, 5, *rest)
        for kind, revision, component, *rest in rows
        if component == 2
    ]
    return rows + [row for row in duplicate_rows if row[0] != "factors"]
