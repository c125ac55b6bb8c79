"""Generate a full set of small input tables with edge-case values.

All data, including the corrupted text, is synthetic.
"""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from demandlab.columns import (
    MEASURES,
    NUMERIC_INPUTS,
    STANDARD_FEATURES,
    STANDARD_LEVELS,
)
from demandlab.sources import schemas

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}

INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf]
DATES = [
    *"1/2/2024 01/02/2024 29/02/2024 29/02/2023 31/04/2024 0/1/2024 1/13/2024 2024-01-02".split(),
    *"1/1/1678 31/12/1677 31/12/2261 1/1/2262 1/1/0000 31/12/1969 1/1/24 1/1/20245 soon".split(),
    *(
        " 1/1/2024",
        "1/1/2024\n",
        "1/1/2024 10:00",
        "\N{FULLWIDTH DIGIT ONE}/1/2024",
        "",
        None,
    ),
]
SAMPLE_CODES = [
    *"S001 s1 S001 S001 -7 S12-34 none 9223372036854775807 9223372036854775808".split(),
    *("P" + "0" * 40 + "5", "S\N{FULLWIDTH DIGIT ONE}", "x" * 5000 + "8", "", None),
]
SAMPLE_TEXTS = [
    *"toys toys toys Toys TOYSX toysxx east north winter nan NA a.b `a` ${env:HOME} it's".split(),
    *(
        "\t Toys\N{NO-BREAK SPACE}",
        "\N{IDEOGRAPHIC SPACE}WEST\n",
        " ",
        "",
        None,
        None,
        "#1",
    ),
    *('say "hi", twice', "back\\slash\\", "two\nlines", "cr\rlf\r\n", "long " * 600),
    *(
        "\N{LATIN CAPITAL LETTER I WITH CIRCUMFLEX}LES",
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH TILDE}",
    ),
]
CSV_FIELDS = [
    *'12 -3.5 +.5 7. 1e3 1E-2 1e999 7d 0x10 $4 inf "12,5" "8" "" "a""b" NA #N/A null None'.split(),
    *("", " 6 ", " NA ", "\t5", "1/2/2024", "S007", "Toysx", "1 2", "-", ".", '" 9"'),
]
START_TIME = datetime(2026, 3, 1, tzinfo=UTC)
SECONDS_PER_DAY = 86_400


def write_table(
    folder: Path, name: str, column_types: schemas.ColumnTypes, rows: list[dict]
) -> str:
    """Write rows as one Parquet file and return its path. Missing fields are written as null."""
    schema = pa.schema(
        (column, ARROW_TYPES[data_type]) for column, data_type in column_types.items()
    )
    path = folder / f"{name}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(path)


def write_edge_case_tables(folder: Path) -> None:
    """Write all twelve edge-case tables to ``folder``."""
    rng = random.Random(7)
    requests = _generate_requests(rng)
    unlabelled_schema = {
        k: v for k, v in schemas.LABELLED_FEATURES_SCHEMA.items() if k != "objetivo"
    }
    tables = {
        "inventory_raw": (schemas.EXPORT_SCHEMA, _generate_export(rng)),
        "inventory_lines": (
            schemas.CSV_LINES_SCHEMA,
            _add_duplicates(rng, _generate_csv_lines(rng)),
        ),
        "demand_history": (schemas.HISTORY_SCHEMA, _generate_history(rng)),
        "scoring_requests": (schemas.REQUESTS_SCHEMA, _add_duplicates(rng, requests)),
        "demand_reports": (
            schemas.REPORTS_SCHEMA,
            _add_duplicates(rng, _reports(rng, requests)),
        ),
        "prediction_log": (
            schemas.PREDICTION_LOG_SCHEMA,
            _add_duplicates(rng, _generate_predictions(rng)),
        ),
        "features_train": (
            schemas.LABELLED_FEATURES_SCHEMA,
            _generate_features(rng, 603, unseen=0),
        ),
        "features_test": (
            schemas.LABELLED_FEATURES_SCHEMA,
            _generate_features(rng, 150, unseen=0.05),
        ),
        "features_new": (unlabelled_schema, _generate_features(rng, 90, unseen=0.05)),
        "saved_transform": (
            schemas.SAVED_TRANSFORM_SCHEMA,
            _generate_saved_transform(rng),
        ),
        "saved_linear": (schemas.SAVED_LINEAR_SCHEMA, _generate_linear_models(rng)),
        "saved_forest": (schemas.SAVED_FOREST_SCHEMA, _generate_forest(rng)),
    }
    for name, (schema, rows) in tables.items():
        write_table(folder, name, schema, rng.sample(rows, len(rows)))


def _random_number(rng: random.Random) -> float | None:
    if rng.random() < 0.06:
        return rng.choice(
            [*INVALID_NUMBERS, 0.0, -0.0, -250.0, 5000.0, 0.1 + 0.2, 1e-300]
        )
    return rng.randrange(1, 400) / 4


def _assign_ids(
    rng: random.Random, rows: list[dict], id_col: str = "row_id"
) -> list[dict]:
    """Assign ids that include both int64 limits and values too close for double precision."""
    clustered_ids = rng.sample(range(2**60, 2**60 + 5 * len(rows)), len(rows) - 4)
    ids = [-(2**63), -5, 0, 2**63 - 1, *clustered_ids]
    return [row | {id_col: row_id} for row, row_id in zip(rows, ids, strict=True)]


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate a sample of rows, and add skew by repeating one to about a third of the table."""
    return rows + rng.sample(rows, len(rows) // 10) + [rows[-1]] * (len(rows) // 2)


def _random_record(rng: random.Random) -> dict:
    return {
        **{name: _random_number(rng) for name in MEASURES},
        **{
            name: rng.choice(SAMPLE_TEXTS)
            for name in ("category", "region", "seasonality")
        },
        "holiday_promotion": rng.choice([0, 0, 1, 1, 2, 10, -1, None]),
        "store_id": rng.choice([1] * 8 + [2, 2, 2, 3, 3, 3, -4, 2**62, None]),
        "product_id": rng.choice([1, 2, 5, None]),
        "date_timestamp": rng.choice(
            [
                19754 * SECONDS_PER_DAY,
                19782 * SECONDS_PER_DAY,
                19900 * SECONDS_PER_DAY,
                20500 * SECONDS_PER_DAY,
                None,
            ]
        ),
    }


def _generate_export(rng: random.Random) -> list[dict]:
    rows = [
        _random_record(rng)
        | {"date_text": rng.choice(DATES + DATES[:3] * 5)}
        | {
            "store_code": rng.choice(SAMPLE_CODES),
            "product_code": rng.choice(SAMPLE_CODES),
        }
        for _ in range(500)
    ]
    return _assign_ids(rng, _add_duplicates(rng, rows))


def _generate_history(rng: random.Random) -> list[dict]:
    rows = [_random_record(rng) for _ in range(500)]
    for row in rows:
        if row["store_id"] == 2:
            row |= {"discount": 0.1, "competitor_pricing": 3 * (row["price"] or 0.0)}
        if row["store_id"] == 3:
            row["demand_forecast"] = 0.7
    rows += [
        {"store_id": 8},
        {"store_id": 9, "price": 3.0, "date_timestamp": -SECONDS_PER_DAY},
    ]
    rows += [{"price": price} for price in (*INVALID_NUMBERS, 0.0, -0.0)]
    rows += [
        {"region": "a", "category": "b"},
        {"region": "ab"},
        {"category": "ab"},
        rows[0],
    ]
    return _assign_ids(rng, _add_duplicates(rng, rows))


def _generate_requests(rng: random.Random) -> list[dict]:
    offsets = [timedelta(0), timedelta(microseconds=-1), timedelta(hours=13)]
    rows = [
        _random_record(rng)
        | {
            "requested_at": START_TIME
            + timedelta(rng.randrange(40))
            + rng.choice(offsets)
        }
        for _ in range(200)
    ]
    for row in rows[::3]:
        row |= {"category": "toys", "region": "east", "seasonality": "winter"}
    return _assign_ids(rng, rows, "request_id")


def _reports(rng: random.Random, requests: list[dict]) -> list[dict]:
    microsecond = timedelta(microseconds=1)
    window = timedelta(days=14)
    delays = [
        -microsecond,
        timedelta(0),
        timedelta(days=3),
        window,
        window + microsecond,
    ]
    unknown_request = {"request_id": 77, "requested_at": START_TIME}
    return [
        {
            "request_id": request["request_id"],
            "reported_at": request["requested_at"] + rng.choice(delays),
            "actual": _random_number(rng),
        }
        for request in [
            *rng.choices(requests, k=240),
            unknown_request,
            *[requests[9]] * 120,
        ]
    ]


def _generate_predictions(rng: random.Random) -> list[dict]:
    models = ["Regresion Lineal", "Random Forest", "random forest", ""]
    rows = [
        (
            rng.choice(models),
            rng.choice([1, 1, 1, 2, 3, None]),
            _random_number(rng),
            _random_number(rng),
        )
        for _ in range(300)
    ]
    for model in models[:2]:
        rows += [(model, 4, 0.1, 0.1)] * 3 + [
            (model, 5, 7.0, 7.0),
            (model, 6, 0.1, 0.1),
        ]
        rows += [(model, 6, 0.1, float(len(model)))]
        rows += [
            (model, 7, actual, actual + rng.gauss(0, len(model) / 2))
            for actual in range(40)
        ]
    rows += [("exact", 1, 2.0, 2.0)] * 2 + [
        ("unusable", 1, None, 1.0),
        ("once", 1, 0.0, -3.0),
    ]
    columns = ("model_name", "store_id", "actual", "predicted")
    log_rows = [
        dict(zip(columns, row, strict=True))
        | {"logged_at": START_TIME + timedelta(hours=hour % 97)}
        for hour, row in enumerate(rows)
    ]
    return _assign_ids(rng, log_rows, "prediction_id")


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    headers = list(schemas.CSV_HEADERS.values())
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    malformed_lines = [
        'a"b,1',
        '"open,1',
        '"a"b',
        ' "a"',
        '"',
        "",
        "\r",
        bom,
        " ",
        ",",
        "," * 15,
    ]
    malformed_lines.append('"' + 'x"",' * 20_000 + '",S1')

    def generate_body(n_fields: int = 15) -> list[str]:
        field_counts = [n_fields] * 20 + [n_fields - 3, n_fields + 1]
        return [
            ",".join(rng.choices(CSV_FIELDS, k=k)) for k in field_counts
        ] + malformed_lines

    files = {
        "plain": [",".join(headers), *generate_body()],
        "windows": [
            bom + ",".join(headers) + "\r",
            *(line + "\r" for line in generate_body()),
        ],
        "reordered, quoted": [
            ",".join(f'"{name}"' for name in reversed(headers)),
            *generate_body(),
        ],
        "no target": [
            ",".join(n for n in headers if n != "Demand Forecast"),
            *generate_body(14),
        ],
        "no weather": [
            ",".join(n for n in headers if n != "Weather Condition"),
            *generate_body(14),
        ],
        "repeated names": ["Price,price,Price,Remark, Date", *generate_body(5)],
        "bad header": ['Date,"Price', *generate_body()],
        "empty header": ["", *generate_body()],
        "only header": [",".join(headers)],
        "no header": [None, *generate_body()],
        "nothing": [None, ""],
        "last": ["Price", "1"],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]


def _generate_features(rng: random.Random, n_rows: int, unseen: float) -> list[dict]:
    rows = []
    for _ in range(n_rows):
        row = dict.fromkeys(STANDARD_FEATURES, 0.0)
        row |= {f"pc{k}": rng.gauss(0, 1.5) for k in (1, 2, 3)} | {"pc5": 0.1}
        row["pc4"] = rng.choice([-0.5, -0.0, 0.0, 0.5, 0.5 + 1e-12])
        for column, levels in STANDARD_LEVELS.items():
            if rng.random() >= unseen:
                row[
                    f"{column}___{rng.choice([x for x in levels if x != 'furniture'])}"
                ] = 1.0
        signal = (
            100 + 30 * row["pc1"] - 12 * row["pc2"] + 15 * row["holiday_promotion___1"]
        )
        has_label = rng.random() > 0.04
        rows.append(
            row
            | {
                "objetivo": (
                    rng.gauss(signal, 15) if has_label else rng.choice(INVALID_NUMBERS)
                )
            }
        )
    return _assign_ids(rng, rows + rows[:10])


def _generate_saved_transform(rng: random.Random) -> list[dict]:
    scales = dict.fromkeys(NUMERIC_INPUTS, (50.0, 30.0)) | {
        "date_timestamp": (1.7e9, 2e7)
    }
    rows = [
        (name, *scale, [rng.gauss(0, 0.4) for _ in range(5)], [])
        for name, scale in scales.items()
    ]
    rows += [(name, 0.0, 1.0, [], levels) for name, levels in STANDARD_LEVELS.items()]
    return [dict(zip(schemas.SAVED_TRANSFORM_SCHEMA, row, strict=True)) for row in rows]


def _generate_linear_models(rng: random.Random) -> list[dict]:
    models = {
        "linear": STANDARD_FEATURES[::2],
        "winner": STANDARD_FEATURES[1:],
        "retired": ("pc1", "pc6", "PC2", "weather___rain"),
        "flat": (),
    }
    return [
        {"model_name": name, "feature": feature, "weight": rng.gauss(0, 20)}
        for name, features in models.items()
        for feature in ("Intercept", *features)
    ]


def _generate_forest(rng: random.Random) -> list[dict]:
    """Generate trees with random node ids: a single leaf, two balanced and one of depth 20."""
    ids = iter(rng.sample(range(-(2**40), 2**40), 2000))
    nodes = []

    def build_subtree(tree_id: int, depth: int, max_depth: int) -> int:
        node_id, is_leaf = next(ids), depth >= max_depth
        left = node_id if is_leaf else build_subtree(tree_id, depth + 1, max_depth)
        right = (
            node_id if is_leaf else build_subtree(tree_id, depth + 1, min(max_depth, 5))
        )
        split = (
            ("", 0.0)
            if is_leaf
            else (rng.choice(STANDARD_FEATURES), rng.choice([0, 0.5, 1]))
        )
        nodes.append(
            (node_id, tree_id, depth, is_leaf, *split, left, right, rng.gauss(100, 40))
        )
        return node_id

    for tree_id, max_depth in [(-3, 0), (0, 4), (5, 5), (2**50, 20)]:
        build_subtree(tree_id, 0, max_depth)
    return [dict(zip(schemas.SAVED_FOREST_SCHEMA, node, strict=True)) for node in nodes]
