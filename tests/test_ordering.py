"""Tests for large-group operators, using pandas and plain Python as reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quoteloom.operators import ordering
from quoteloom.operators.graph import connected_components
from quoteloom.operators.joins import join_lookup
from tests.builders import LARGE_SCALE_CONF, make_df, row_multiset, settings, values

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Build skewed data with one dominant group, half of ``x`` tied at 0 and nulls in ``y``."""
    rng = np.random.default_rng(1)
    is_null = rng.random(NUM_ROWS - 1) < 0.2
    return pd.DataFrame(
        {
            "team": [*rng.choice(4, NUM_ROWS - 1, p=[0.85, 0.1, 0.04, 0.01]), 9],
            "id": np.arange(NUM_ROWS),
            "x": np.minimum(rng.normal(size=NUM_ROWS).round(1), 0),
            "y": [*np.where(is_null, np.nan, rng.normal(size=NUM_ROWS - 1)), np.nan],
        }
    )


def make_partitioned_df(pdf: pd.DataFrame):
    rows = pdf.astype(object).where(pdf.notna(), None).to_dict("records")
    return make_df("team long, id long, x double, y double", rows).repartition(5)


def test_row_numbers_are_assigned_per_group(skewed, either_size):
    sort_keys = [F.desc("x"), "id"]
    actual_df = ordering.with_row_number(
        make_partitioned_df(skewed), "n", ["team"], sort_keys, NUM_ROWS
    ).orderBy("id")
    expected = (
        skewed.sort_values(["x", "id"], ascending=[False, True])
        .groupby("team")
        .cumcount()
    )
    assert values(actual_df, "n") == (expected.sort_index() + 1).tolist()


def test_percentiles_average_tied_ranks_and_skip_nulls(skewed, either_size):
    measures = {"px": F.col("x"), "py": F.col("y")}
    actual_df = ordering.with_percentiles(
        make_partitioned_df(skewed), measures, ["team"], ["id"], NUM_ROWS
    )
    expected_pdf = skewed.groupby("team")[["x", "y"]].rank(pct=True)
    np.testing.assert_array_equal(
        actual_df.orderBy("id").toPandas()[["px", "py"]], expected_pdf
    )


def test_medians_are_exact(skewed, either_size):
    measures = {"mx": F.col("x"), "my": F.col("y")}
    extra_aggs = [F.count("*").alias("n")]
    medians = ordering.compute_medians(
        make_partitioned_df(skewed), measures, ["team"], ["id"], extra_aggs, NUM_ROWS
    )
    medians = medians.orderBy("team").toPandas()
    np.testing.assert_allclose(
        medians[["mx", "my"]], skewed.groupby("team")[["x", "y"]].median()
    )
    assert medians["n"].sum() == NUM_ROWS


def test_large_group_is_split_across_partitions(skewed):
    with settings(LARGE_SCALE_CONF):
        numbered_df = ordering.with_row_number(
            make_partitioned_df(skewed), "n", ["team"], ["x", "id"]
        )
        partition_sizes = values(
            numbered_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes) < NUM_ROWS / 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(skewed, either_size, how):
    df = make_partitioned_df(skewed).select(
        F.nullif("team", F.lit(3)).alias("team"), "x"
    )
    lookup_df = make_df(
        "team long, name string", [(0, "hot"), (1, "warm"), (7, "unused")]
    )
    expected_df = df.join(lookup_df, "team", how)
    assert row_multiset(join_lookup(df, lookup_df, ["team"], how)) == row_multiset(
        expected_df
    )


@pytest.mark.parametrize(
    "key", ["id div 8000", "nullif(id div 8000, 0)"], ids=["zero", "null"]
)
def test_hot_key_duplicates_are_split_across_partitions(spark, key):
    duplicates_df = spark.range(0, 8000, numPartitions=32).selectExpr(f"{key} AS team")
    lookup_df = make_df("team long, name string", [(0, "hot")])
    with settings(LARGE_SCALE_CONF):
        joined_df = join_lookup(duplicates_df, lookup_df, ["team"], "left")
        partition_sizes = values(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 8000 and max(partition_sizes) <= 8000 / 3


def test_connected_components_of_chain_star_and_cycle():
    chain = np.random.default_rng(2).permutation(60).tolist()
    edges = [*zip(chain, chain[1:]), *((199, leaf) for leaf in range(100, 199))]
    edges += [(201, 202), (202, 203), (203, 201), (202, 201), (300, 300)]
    component_by_node = dict(
        values(connected_components(make_df("a long, b long", edges)))
    )
    assert component_by_node == {
        **dict.fromkeys(chain, 0),
        **dict.fromkeys(range(100, 200), 100),
        **dict.fromkeys([201, 202, 203], 201),
    }


def test_running_totals_accumulate_across_partitions(spark, either_size):
    df = spark.range(200).selectExpr(
        "id div 2 AS place", "1 AS one", "id % 7 - 3 AS amount"
    )
    actual_df = ordering.with_running_totals(df, ["place"], ["one", "amount"])
    expected = [
        (n, 2 * n + 2, sum(k % 7 - 3 for k in range(2 * n + 2))) for n in range(100)
    ]
    assert sorted(values(actual_df)) == sorted(2 * expected)
    assert ordering.with_running_totals(df.limit(0), ["place"], ["one"]).isEmpty()
