import numpy as np
import pandas as pd
import pytest

from quoteloom.operators.rolling import TrailingStats
from tests.builders import make_df, random_walk


def compute_rolling_stats(x, y, window_size, start=0) -> pd.DataFrame:
    stats = TrailingStats(["series"], "t")
    columns = {
        "mean": stats.mean("x", window_size),
        "level": stats.level("x", window_size),
        "low": stats.lowest("x", window_size),
        "high": stats.highest("x", window_size),
        "variance": stats.variance("x", window_size),
        "covariance": stats.covariance("x", "y", window_size),
    }
    points = [(1, t, float(a), float(b)) for t, (a, b) in enumerate(zip(x, y))][start:]
    stats_df = stats.attach(
        make_df("series int, t int, x double, y double", points), columns
    )
    return stats_df.toPandas().set_index("t").sort_index()


@pytest.mark.parametrize("rows", [7, 10, 25, 90, 120])
def test_blockwise_stats_match_pandas_rolling_windows(rows):
    x = pd.Series(random_walk(1, 300))
    y = pd.Series(random_walk(2, 300))
    actual = compute_rolling_stats(x, y, rows)
    np.testing.assert_allclose(actual["mean"], x.rolling(rows).mean(), rtol=1e-12)
    np.testing.assert_allclose(actual["level"], x.rolling(rows).mean(), rtol=1e-12)
    np.testing.assert_array_equal(actual["low"], x.rolling(rows, min_periods=1).min())
    np.testing.assert_array_equal(actual["high"], x.rolling(rows, min_periods=1).max())
    np.testing.assert_allclose(
        actual["variance"], x.rolling(rows).var(ddof=0), rtol=1e-8
    )
    np.testing.assert_allclose(
        actual["covariance"], x.rolling(rows).cov(y, ddof=0), atol=1e-9
    )


def test_constant_window_has_exact_mean_and_zero_variance():
    x = [1e9, -3.0, *[10.1] * 90]
    last_row = compute_rolling_stats(x, random_walk(3, 92), 90).iloc[-1]
    assert (last_row["level"], last_row["variance"], last_row["covariance"]) == (
        10.1,
        0,
        0,
    )


def test_window_stats_are_bit_identical_regardless_of_series_start():
    x, y = random_walk(4, 200), random_walk(5, 200)
    full_pdf = compute_rolling_stats(x, y, 90)
    truncated_pdf = compute_rolling_stats(x, y, 90, start=37)
    pd.testing.assert_frame_equal(
        full_pdf.loc[126:], truncated_pdf.loc[126:], check_exact=True
    )
