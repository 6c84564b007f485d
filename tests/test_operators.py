"""Compare generic operators with brute-force versions on inputs that force data splitting."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from saverscope.operators.chunks import (
    CHUNK_COLUMN,
    MAX_CHUNK_BOUNDARIES,
    SeriesChunker,
    asof_join,
)
from saverscope.operators.components import connected_components
from saverscope.operators.frames import latest_per_key
from saverscope.operators.medians import exact_medians
from saverscope.operators.series import (
    series_window,
    expanding_window,
    rolling_window,
    with_ewma,
)
from saverscope.operators.skew import salted_join
from saverscope.operators.tiles import compare_in_tiles
from tests.support import assert_frames_equal, create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def series(spark):
    """Return a skewed DataFrame of 2,000 rows, about half of them in one series."""
    rng = random.Random(2)
    rows = [
        (f"s{n % 2 and rng.randrange(60)}", n, rng.randrange(10_000))
        for n in range(2000)
    ]
    rng.shuffle(rows)
    return create_df(spark, rows, "name string, time bigint, value int")


def test_latest_per_key_preserves_null_in_latest_row(spark):
    df = create_df(
        spark, [("a", 1, 5), ("a", 2, None)], "name string, time int, value int"
    )
    assert collect_sorted_rows(latest_per_key(df, ["name"], ["time"])) == [
        ("a", 2, None)
    ]
    assert collect_sorted_rows(latest_per_key(df.limit(0), [], ["time"])) == []


@pytest.mark.parametrize("decay", [0.94, 0.1])
def test_ewma_matches_recursive_formula_across_blocks(spark, decay):
    rng = random.Random(3)
    values = [rng.random() if n % 4000 < 3700 else 0.0 for n in range(13_000)]
    rows = [("a", day, value) for day, value in enumerate(values)]
    df = create_df(spark, rows, "name string, day int, x double")
    expected = [values[0]]
    for value in values[1:]:
        expected.append(decay * expected[-1] + (1 - decay) * value)
    actual = collect_sorted_rows(
        with_ewma(df, ["name"], "day", "x", decay), "day", "ewma"
    )
    assert [ewma for _, ewma in actual] == pytest.approx(
        expected, rel=1e-10, abs=1e-290
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, series, how):
    lookup_df = create_df(
        spark, [("s0", 1), ("s0", 2), ("s7", 3), (None, 4)], "name string, tag int"
    )
    salted_df = salted_join(series, lookup_df, ["name"], "time", how, rows_per_salt=10)
    assert_frames_equal(salted_df, series.join(lookup_df, "name", how))


def test_salted_join_spreads_only_hot_keys_across_partitions(series):
    keys_df = series.select("name").distinct()
    joined_df = salted_join(series, keys_df, ["name"], "time", rows_per_salt=50)
    key_partitions = collect_sorted_rows(joined_df, "name", "spark_partition_id()")
    partitions_per_key = Counter(name for name, _ in set(key_partitions))
    assert [name for name, count in partitions_per_key.items() if count > 1] == ["s0"]
    assert (
        max(Counter(partition_id for _, partition_id in key_partitions).values())
        < 2000 / 4
    )


def test_chunker_splits_long_series_in_order(series):
    chunked_df = SeriesChunker.sample(series, ["name"], ["time"]).assign(series)
    chunk_ids = [
        chunk
        for _, chunk in collect_sorted_rows(
            chunked_df.where("name = 's0'"), "time", CHUNK_COLUMN
        )
    ]
    assert chunk_ids == sorted(chunk_ids)
    assert max(Counter(chunk_ids).values()) < len(chunk_ids) / 5


@pytest.mark.parametrize("size", [1, 40, 2000])
def test_chunked_windows_match_unchunked_windows(series, size):
    def with_rolling_sum(df, window):
        return df.withColumn("total", F.sum("value").over(rolling_window(window, 8)))

    chunker = SeriesChunker.sample(series, ["name"], ["time"], size)
    rolling_df = chunker.look_back(chunker.assign(series), 7, with_rolling_sum)
    actual_df = chunker.with_running_extremes(
        rolling_df, {"high": "value"}, {"low": "value"}
    )
    full_window = series_window(["name"], "time")
    expected_df = with_rolling_sum(series, full_window).withColumns(
        {
            "high": F.max("value").over(expanding_window(full_window)),
            "low": F.min("value").over(expanding_window(full_window)),
        }
    )
    assert_frames_equal(actual_df.select(*expected_df.columns), expected_df)


def test_single_series_supports_max_chunk_boundaries(spark):
    df = spark.range(60_000).selectExpr(
        "string(id div 60000) AS name", "id AS time", "-id AS x"
    )
    chunker = SeriesChunker.sample(df, ["name"], ["time"], MAX_CHUNK_BOUNDARIES)
    assert chunker.most_cuts > 2**15
    peaks_df = chunker.with_running_extremes(
        chunker.one_per_position(df), {"peak": "x"}
    )
    assert collect_sorted_rows(peaks_df, "count(*)", "min(peak)") == [(60_000, 0)]


def test_chunker_detects_duplicate_skew_and_deduplicates(spark, series):
    duplicates_df = create_df(
        spark, [("s9", -1, 0)] * 1000, "name string, time bigint, value int"
    )
    skewed_df = series.unionByName(duplicates_df)
    chunker = SeriesChunker.sample(skewed_df, ["name"], ["time"])
    assert chunker.is_crowded
    assert not SeriesChunker.sample(series, ["name"], ["time"]).is_crowded
    assert_frames_equal(
        chunker.one_per_position(skewed_df).select(*skewed_df.columns),
        skewed_df.distinct(),
    )


@pytest.mark.parametrize("size", [1, 60, 1000])
def test_asof_join_returns_entire_latest_row_without_lookahead(spark, size):
    rng = random.Random(4)
    keys = ["a", "a", "a", "b", None]
    requests = [(rng.choice([*keys, "c"]), rng.randrange(60), n) for n in range(300)]
    ticks = [
        (rng.choice(keys), rng.randrange(5, 60), n, rng.choice([n, None]))
        for n in range(300)
    ]
    joined_df = asof_join(
        create_df(spark, requests, "key string, asked int, ask int"),
        create_df(
            spark, ticks + ticks[:20] * 4, "key string, seen int, tick int, value int"
        ),
        ["key"],
        ("asked", "ask"),
        ("seen", "tick"),
        size,
    )
    expected = []
    for key, request_time, request_id in requests:
        candidates = [
            tick[1:]
            for tick in ticks
            if key and tick[0] == key and tick[1] <= request_time
        ]
        expected.append((request_id, *max(candidates, default=(None, None, None))))
    assert collect_sorted_rows(joined_df, "ask", "seen", "tick", "value") == expected


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(5)
    groups = {
        size: [rng.gauss(0, 1) for _ in range(size)]
        for size in [*range(1, 40), 5000, 5001]
    }
    groups[0] = [float(rng.randrange(3)) for _ in range(3000)]
    groups[-1] = [0.0, 1.0] * 500
    df = create_df(
        spark, [(g, x) for g, xs in groups.items() for x in xs], "name int, x double"
    )
    medians_df = exact_medians(df.repartition(7), ["name"], "x", accuracy)
    expected = sorted(
        (name, len(xs), statistics.median(xs)) for name, xs in groups.items()
    )
    assert collect_sorted_rows(medians_df, "name", "row_count", "median") == expected


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain_nodes = list(range(100, 164))
    random.Random(6).shuffle(chain_nodes)
    star_edges = [(99, leaf) for leaf in range(10, 99)]
    edges = [*zip(chain_nodes, chain_nodes[1:]), *star_edges, (1, 2), (2, 1), (3, 3)]
    roots = dict(
        collect_sorted_rows(
            connected_components(create_df(spark, edges, "node int, other int"))
        )
    )
    assert roots == {2: 1} | dict.fromkeys(range(11, 100), 10) | dict.fromkeys(
        range(101, 164), 100
    )


def test_compare_in_tiles_compares_each_pair_exactly_once(spark):
    def generate_pairs(block, other_block):
        if other_block is None:
            pairs = list(combinations(block["member"], 2))
        else:
            pairs = [(a, b) for a in block["member"] for b in other_block["member"]]
        return pd.DataFrame(
            [(*sorted(pair), len(block)) for pair in pairs], columns=["a", "b", "seen"]
        )

    members = [("large", n) for n in range(40)] + [
        ("small", 50),
        ("small", 51),
        ("single", 60),
    ]
    df = create_df(spark, members, "name string, member int")
    pairs_df = compare_in_tiles(
        df, ["name"], "member", generate_pairs, "a int, b int, seen int", block_size=2
    )
    actual = collect_sorted_rows(pairs_df)
    assert [row[:2] for row in actual] == [*combinations(range(40), 2), (50, 51)]
    assert max(row[2] for row in actual) < 10
