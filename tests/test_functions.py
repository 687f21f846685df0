import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteloom.functions import text, times
from tests.builders import INF, NAN, make_df, settings, values


def apply(column_fn, dtype, inputs):
    df = make_df(f"x {dtype}", [(value,) for value in inputs])
    return values(df.select(column_fn(F.col("x")).alias("y")), "y")


def test_two_decimals_rounds_exact_binary_value():
    half_steps = np.arange(-4000, 4000) / 200
    adjacent_floats = [np.nextafter(half_steps, direction) for direction in (-INF, INF)]
    random_values = np.random.default_rng(0).normal(size=3000) * np.logspace(
        -6, 13, 3000
    )
    numbers = [
        *np.concatenate([half_steps, *adjacent_floats, random_values]).tolist(),
        -0.0,
        -1e-9,
        0.999,
    ]
    assert apply(text.two_decimals, "double", numbers) == [
        f"{number:.2f}" for number in numbers
    ]


def test_missing_numbers_are_formatted_as_dash():
    assert apply(text.number_text, "double", [None, NAN, 1234.5]) == [
        "-",
        "-",
        "1234.50",
    ]
    assert apply(text.percent_text, "double", [None, -0.00001, 0.125]) == [
        "-",
        "-0.00%",
        "12.50%",
    ]


def test_rank_changes_and_unlabelled_codes_are_formatted_as_display_text():
    assert apply(text.rank_move_text, "double", [3, -12, 0, None]) == [
        "Improved 3",
        "Worsened 12",
        "Stable",
        "No history",
    ]
    assert apply(text.code_as_words, "string", ["top_3", "a_new_code", None]) == [
        "Top 3",
        "A New Code",
        "-",
    ]


def test_asset_code_trims_unicode_whitespace_and_uppercases():
    raw_codes = ["\u00a0ab3\t", "\u3000 a b\r\n", None, "\u2003", "ação"]
    assert apply(text.asset_code, "string", raw_codes) == ["AB3", "A B", "", "", "AÇÃO"]


def test_parse_double_accepts_only_decimal_numbers():
    valid_cases = {"1.5": 1.5, "-.5": -0.5, "+2.": 2.0, "1e-2": 0.01}
    invalid_inputs = ["", "NaN", "Infinity", "1d", "0x10", "1.5O", "1,5", "1\n", None]
    assert apply(text.parse_double, "string", valid_cases) == list(valid_cases.values())
    assert set(apply(text.parse_double, "string", invalid_inputs)) == {None}


def test_parse_whole_rounds_half_to_even_and_preserves_64_bit_precision():
    expected = {
        "2.5": 2,
        "3.5": 4,
        "-2.5": -2,
        "2.7": 3,
        str(2**53 + 1): 2**53 + 1,
        "1e30": None,
    }
    assert apply(text.parse_whole, "string", expected) == list(expected.values())


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Tokyo"])
def test_timestamps_are_parsed_as_utc_in_any_session_time_zone(zone):
    # In São Paulo, the first timestamp falls in a DST gap and the second in a DST overlap.
    expected = {
        "2018-11-04": dt.datetime(2018, 11, 4),
        "2018-02-18T02:30:00Z": dt.datetime(2018, 2, 18, 2, 30),
        "2025-11-24 00:00:00-03:00": dt.datetime(2025, 11, 24, 3),
        "2025-11-24T00:00:00+09:00": dt.datetime(2025, 11, 23, 15),
        "2025-11-24 18:30:05": dt.datetime(2025, 11, 24, 18, 30, 5),
        **dict.fromkeys(
            ["2025-02-30", "24/11/2025", "2025", "2025-11-24 25:00:00", "today", ""]
        ),
    }
    with settings({"spark.sql.session.timeZone": zone}):
        parsed = apply(times.parse_utc_time, "string", expected)
        round_tripped = apply(
            lambda x: times.to_utc_ntz(times.from_utc_ntz(x)), "timestamp_ntz", parsed
        )
    assert parsed == round_tripped == list(expected.values())
