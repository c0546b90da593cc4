"""Tests for source mixing: target weights, Poisson sampling and shuffled output order."""

import math
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, lit, octet_length, sqrt

from offertrail.llm import jobs
from offertrail.llm.mixing import mix_sources, poisson_quantile, build_poisson_cdf
from offertrail.operators.joins import BROADCAST_BYTES_CONF_KEY, HOT_KEY_ROWS_CONF_KEY
from tests.llm.support import documents, make_edge_case_rows
from tests.support import to_multiset, get_physical_plan


@pytest.fixture(scope="module")
def skewed(spark):
    sources = ["hot"] * 9000 + ["small"] * 1000 + [None] * 1000 + ["unwanted"] * 100
    return documents(
        spark, [(n, "text", "en", source) for n, source in enumerate(sources)]
    )


@pytest.mark.parametrize("rate", [1e-6, 0.3, 4.0, 3000.0])
def test_inverse_cdf_matches_poisson_quantiles(spark, rate):
    pmf = (
        math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in range(4000)
    )
    expected = np.searchsorted(list(accumulate(pmf)), np.arange(1, 200) / 200, "right")
    min_count, cdf = build_poisson_cdf(lit(rate))
    cdf_df = spark.range(1).select(min_count.alias("fewest"), cdf.alias("cumulative"))
    points = cdf_df.selectExpr("*", "explode(sequence(1, 199)) AS step")
    actual = points.select(
        poisson_quantile(points.fewest, points.cumulative, points.step / 200)
    )
    assert [row[0] for row in actual.collect()] == expected.tolist()


def test_poisson_sampling_matches_target_weights(spark, skewed):
    mixed = mix_sources(
        skewed, {"hot": 1, "small": 2, None: 1, "absent": 9}, epochs=2
    ).collect()
    shares = {
        name: n / 22_200 for name, n in Counter(row.source for row in mixed).items()
    }
    assert shares == pytest.approx({"hot": 0.25, "small": 0.5, None: 0.25}, rel=0.05)
    copies = Counter(row.doc_id for row in mixed)
    counts = [copies[doc_id] for doc_id in range(9000, 10_000)]
    assert (np.mean(counts), np.var(counts)) == pytest.approx((11.1, 11.1), rel=0.15)
    assert to_multiset((row.doc_id, row.copy) for row in mixed) == to_multiset(
        (doc_id, copy) for doc_id, count in copies.items() for copy in range(count)
    )
    order = [row.doc_id for row in mixed]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.03
    assert np.mean(np.diff(order) == 0) < 0.01


def test_sampling_depends_on_seed_but_not_partitioning_or_join_strategy(
    spark, settings, skewed
):
    def collect_sample(docs, **options):
        return mix_sources(docs, **options).select("doc_id", "copy").collect()

    baseline = collect_sample(skewed)
    assert collect_sample(skewed, seed=1) != baseline
    settings(BROADCAST_BYTES_CONF_KEY, 0)
    settings(HOT_KEY_ROWS_CONF_KEY, 5000)
    assert collect_sample(skewed.repartition(7)) == baseline


def test_small_source_with_large_weight_is_fully_upsampled(spark):
    docs = documents(spark, [(1, "x" * 99_999, "en", "big"), (2, None, None, "tiny")])
    upsampled = mix_sources(docs, {"big": 1, "tiny": 1}).where("source = 'tiny'")
    count, n_distinct, max_copy = upsampled.selectExpr(
        "count(*)", "count(DISTINCT copy)", "max(copy)"
    ).first()
    assert count == n_distinct == max_copy + 1 == pytest.approx(50_000, rel=0.02)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_heavily_duplicated_row_keeps_its_weight_and_is_evenly_shuffled(
    spark, settings, broadcast_bytes
):
    settings(BROADCAST_BYTES_CONF_KEY, broadcast_bytes)
    rows = [(0, "text", "en", "echo")] * 3000 + [
        (n, "text", "en", "rest") for n in range(1, 6001)
    ]
    docs = documents(spark, rows).withColumn("tags", create_map("lang", "source"))
    weights = {"echo": 1, "rest": 1}
    mixed = mix_sources(docs, weights).collect()
    for half in (mixed[:4000], mixed[-4000:]):
        assert Counter(row.source for row in half)["echo"] == pytest.approx(
            2000, rel=0.08
        )
    assert (
        len({row.shuffle_key for row in mixed})
        == len(mixed)
        == pytest.approx(9000, rel=0.05)
    )
    assert mix_sources(docs.repartition(7, "doc_id"), weights).collect() == mixed


def test_edge_case_rows_are_preserved(spark):
    docs = documents(spark, make_edge_case_rows())
    mixed = mix_sources(docs, epochs=15, with_details=False)
    assert mixed.columns == docs.columns
    assert set(mixed.collect()) == set(docs.collect())
    assert mix_sources(docs, {"absent": 1}).collect() == []
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"a": -1})


def test_default_weight_is_proportional_to_sqrt_of_source_size(spark, sample_dir):
    mixed = jobs.mixed_documents(spark, sample_dir)
    sqrt_sizes = jobs.read_table(spark, sample_dir).groupBy("source")
    sqrt_sizes = dict(sqrt_sizes.agg(sqrt(F.sum(octet_length("text")))).collect())
    expected = {
        source: sqrt_size / sum(sqrt_sizes.values())
        for source, sqrt_size in sqrt_sizes.items()
    }
    assert dict(mixed.select("source", "target_weight").collect()) == pytest.approx(
        expected
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(mixed))
