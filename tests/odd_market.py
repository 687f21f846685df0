"""A small synthetic market dataset that deliberately includes invalid inputs and edge cases."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

from quoteloom import tables
from tests.builders import (
    INF,
    NAN,
    make_bar,
    entry,
    make_history,
    random_walk,
    session,
    write_input,
)

NUM_SESSIONS = 420
ASSET_TYPES = {
    **dict.fromkeys(
        ["ONE", "one", "TWIN_A", "TWIN_B", "FLAT", "OLD", "RENAMED"], "stock"
    ),
    **dict.fromkeys(["lower", "ÉCLAIR", "GONE", "gone", "YOUNG", "PAUSED"], "fii"),
    **{"OTHER": "Stock", "NEW": "etf", "NEVER": "etf"},
}
CORRUPTIONS = [
    *({name: None} for name in ("date", "ticker", *tables.BAR_VALUE_COLUMNS)),
    *({name: value} for name in tables.PRICE_COLUMNS for value in (NAN, INF, -1.0)),
    *({"volume": volume} for volume in (0, -5, 2**40)),
    {"open": 0.0, "high": -0.0, "low": 0.0, "volume": None},
    dict.fromkeys(tables.PRICE_COLUMNS, 0.0),
    dict.fromkeys(tables.BAR_VALUE_COLUMNS),
    {"ticker": "OUTDATED.X"},
]


def write_edge_case_market(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    price_series = {
        asset: random_walk(seed * 99 + n, NUM_SESSIONS + 9)
        for n, asset in enumerate(ASSET_TYPES)
    }
    price_series["TWIN_B"], price_series["RENAMED"] = (
        price_series["TWIN_A"],
        price_series["OLD"],
    )
    price_series["FLAT"][-150:] = 10.1
    write_input(
        output_dir, tables.ASSET_CATALOG, [entry(*item) for item in ASSET_TYPES.items()]
    )
    edited_asset_types = ASSET_TYPES | {
        "ALIEN": "stock",
        "FLAT": "fii",
        "TWIN_A": "",
        "gone": "two|types",
    }
    lines = ("|".join(entry(*item)) for item in edited_asset_types.items())
    write_input(output_dir, tables.CATALOG_LINES, enumerate(lines))
    write_input(
        output_dir, tables.BRONZE_PRICES, _generate_bronze_bars(rng, price_series)
    )
    write_input(
        output_dir, tables.PROVIDER_BARS, _generate_provider_bars(rng, price_series)
    )
    write_input(output_dir, tables.ASSET_REQUESTS, _generate_requests(rng))
    screens = [(1, None, None), (2, [], True), (3, ["fii", None, "fii"], True)]
    write_input(output_dir, tables.SAVED_SCREENS, [*screens, (4, ["Stock"], False)])
    labels = [("top_3", "bucket", 'The "best", ▲'), ("LOW", "risk", "")]
    write_input(output_dir, tables.CODE_LABELS, labels)
    return str(output_dir)


def _generate_bronze_bars(rng: random.Random, price_series: dict) -> list[dict]:
    session_ranges = {
        "PAUSED": [(0, 300), (NUM_SESSIONS - 2, NUM_SESSIONS)],
        "OLD": [(0, 140)],
        "RENAMED": [(120, NUM_SESSIONS)],
        "GONE": [(0, 330)],
        "YOUNG": [(NUM_SESSIONS - 3, NUM_SESSIONS)],
        "NEW": [],
        "NEVER": [],
    }
    bars = [
        make_bar("NEW ", NUM_SESSIONS - 1),
        make_bar("ONE\t", 3),
        make_bar("ALIEN", 3),
        make_bar("", 3),
    ]
    for asset, prices in price_series.items():
        for start, end in session_ranges.get(asset, [(0, NUM_SESSIONS)]):
            for row in make_history(asset, prices[start:end], start):
                corrupted = row | rng.choice(CORRUPTIONS)
                near_duplicate = row | {
                    "asset": f" {asset}",
                    "date": row["date"] + dt.timedelta(hours=23),
                }
                variants = [
                    [row],
                    [row, row, near_duplicate],
                    [corrupted],
                    [row, corrupted],
                ]
                bars += rng.choices(
                    variants, [90, 6, *2 * [0 if "TWIN" in asset else 2]]
                )[0]
    rng.shuffle(bars)
    return bars


def _generate_provider_bars(rng: random.Random, price_series: dict) -> list[dict]:
    bars = []
    for run in range(NUM_SESSIONS + 1, NUM_SESSIONS + 6):
        for asset in [*sorted(price_series.keys() - {"NEVER", "OLD"}), "ALIEN"]:
            start = run - (280 if asset == "NEW" else rng.choice([1, 2, 9]))
            response = make_history(
                asset, price_series.get(asset, price_series["ONE"])[start:run], start
            )
            index = rng.randrange(len(response))
            evening_override = {
                "date": response[index]["date"] + dt.timedelta(hours=21),
                "volume": 7,
            }
            response[index] |= rng.choice(
                [{}, {}, {}, evening_override, rng.choice(CORRUPTIONS)]
            )
            metadata = {"run_date": session(run), "has_adj_close": rng.random() < 0.8}
            bars += [row | metadata | {"ticker": f"{asset}.X"} for row in response]
    return bars + bars[:3]


def _generate_requests(rng: random.Random) -> list[tuple]:
    codes = [*ASSET_TYPES, " one\t", "éclair\u00a0", "ONE.X", "", " "]
    requests = [
        (
            request_id,
            None,
            rng.choice(
                ["snapshot", "explain", "history", "drop", "compare", "Drop", None]
            ),
            rng.choice([None, *codes, *3 * [",".join(rng.choices(codes, k=4))]]),
            rng.choice([None, -1, 0, 1, 45, 2**31 - 1]),
            rng.choice([None, NAN, INF, -10.0, 0.0, 0.02, 1.0, 5.0]),
        )
        for request_id in range(700)
    ]
    return requests + requests[::9]
