"""Compare the generic operators with brute-force results on their large-input code paths."""

import random
from collections import Counter
from itertools import accumulate, product

import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from offertrail.errors import BadDataError
from offertrail.operators import pairs
from offertrail.operators.copies import replicate_rows
from offertrail.operators.counts import validate_unique_key
from offertrail.operators.joins import (
    BROADCAST_BYTES_CONF_KEY,
    HOT_KEY_ROWS_CONF_KEY,
    lookup_join,
)
from offertrail.operators.maps import collect_to_maps
from offertrail.operators.ordering import with_row_numbers, with_exclusive_prefix_sum
from offertrail.operators.scoring import compute_roc_auc
from tests.support import to_multiset, get_physical_plan


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def test_replicate_rows_distributes_hot_key_across_all_partitions(spark):
    df = replicate_rows(
        make_df(spark, key=["hot", None, "gone"], copies=[1_000_003, 2, 0])
    )
    assert dict(df.groupBy("key").count().collect()) == {"hot": 1_000_003, None: 2}
    hot_key_df = df.withColumn("task", spark_partition_id()).where("key = 'hot'")
    partition_sizes = [
        row["count"] for row in hot_key_df.groupBy("task").count().collect()
    ]
    assert len(partition_sizes) == 4
    assert max(partition_sizes) < 1.25 * 1_000_003 / 4


def test_replicate_rows_numbers_copies_consecutively_across_chunks(spark):
    counts = {"hot": 1000, "whole piece": 256, "one more": 257, None: 1, "gone": 0}
    counts_df = make_df(spark, key=list(counts), copies=list(counts.values()))
    expected = [(key, i) for key, count in counts.items() for i in range(count)]
    assert to_multiset(replicate_rows(counts_df, number="copy")) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    "limit", [10, 100], ids=["hot keys salted", "hot keys broadcast"]
)
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_above_broadcast_threshold_matches_plain_join(
    spark, settings, how, limit
):
    df = make_df(
        spark, key=["hot"] * 50 + ["unknown"] * 20 + [None] * 20 + ["a", "b", "b"]
    )
    lookup_df = make_df(spark, key=["hot", "b", "unused", None], value=[1, 2, 3, 4])
    settings(BROADCAST_BYTES_CONF_KEY, limit)
    settings(HOT_KEY_ROWS_CONF_KEY, 10)
    assert to_multiset(lookup_join(df, lookup_df, ["key"], how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_lookup_is_broadcast_only_when_measured_size_is_below_threshold(
    spark, settings
):
    df = make_df(spark, key=[1])
    lookup_df = make_df(spark, key=[1], text=["x" * 1000])
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings(BROADCAST_BYTES_CONF_KEY, 2000)
    assert "Broadcast" in get_physical_plan(lookup_join(df, lookup_df, ["key"]))
    settings(BROADCAST_BYTES_CONF_KEY, 1000)
    assert "Broadcast" not in get_physical_plan(lookup_join(df, lookup_df, ["key"]))


def test_row_numbers_and_prefix_sums_span_range_partitions(spark):
    keys = random.Random(1).sample(range(1000), 1000)
    df = make_df(spark, key=keys, weight=[key % 7 for key in keys]).repartition(3)
    numbered_df = with_row_numbers(df, ["key"], "number")
    assert [(row.number, row.key) for row in numbered_df.collect()] == list(
        enumerate(range(1000), 1)
    )
    totals_df = with_exclusive_prefix_sum(df, [desc("key")], "weight", "before")
    sorted_rows = sorted(totals_df.collect(), reverse=True)
    expected = list(accumulate((row.weight for row in sorted_rows), initial=0))[:-1]
    assert [row.before for row in sorted_rows] == expected
    assert "SinglePartition" not in get_physical_plan(numbered_df) + get_physical_plan(
        totals_df
    )


def test_pair_counts_do_not_depend_on_tile_size(spark, monkeypatch):
    monkeypatch.setattr(pairs, "TILE_BASKETS", 16)
    monkeypatch.setattr(pairs, "TILE_ITEMS", 3)
    rng = random.Random(2)
    items = ["", "é", *"abcdefgh"]
    left, right = (
        [rng.sample(items, rng.randrange(6)) for _ in range(200)] for _ in range(2)
    )
    expected = Counter(pair for basket in zip(left, right) for pair in product(*basket))
    baskets_df = make_df(spark, a=[*left, None], b=[*right, ["a"]]).repartition(2)
    pair_counts = pairs.count_pairs(baskets_df, "a", "b").collect()
    assert {
        (item_a, item_b): count for item_a, item_b, count in pair_counts
    } == expected


def test_roc_auc_handles_pair_counts_exceeding_int64(spark):
    large_count = 10**12
    scored_df = make_df(
        spark,
        model=["a", "a", "b", "b", "c"],
        score=[1, 2, 1, 2, 1],
        positives=[large_count, 3 * large_count, 1, 0, 5],
        negatives=[large_count, large_count, 0, 1, 0],
    )
    auc_by_model = {
        row.model: row.auc for row in compute_roc_auc(scored_df, "model").collect()
    }
    assert auc_by_model == {"a": pytest.approx(5 / 8), "b": 0, "c": None}


def test_collect_to_maps_drops_null_keys_and_values(spark):
    entries_df = make_df(
        spark, user=[1, 1, 1], offer=["b", "", None], x=[1, 2, 3], y=[None, 5, 6]
    )
    maps_df = collect_to_maps(entries_df, ["user"], "offer", {"xs": "x", "ys": "y"})
    assert maps_df.collect() == [(1, {"": 2, "b": 1}, {"": 5})]


def test_validate_unique_key_rejects_duplicates(spark):
    with pytest.raises(BadDataError, match="views has 2 rows for user_id 7"):
        validate_unique_key(make_df(spark, user_id=[7, 8, 7]), "user_id", "views")
