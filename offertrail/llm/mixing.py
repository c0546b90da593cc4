"""Mixing sources to target weights by Poisson replication, with built-in functions alone.

A source's repetition rate is the amount wanted from it divided by the amount it has. Each document
inverts the Poisson distribution of that mean at a point given by its own hash, and is repeated
that often. No document needs to know of another, so a hot source costs nothing extra, and a task
that is run again makes the same choices.
"""

from __future__ import annotations

from collections.abc import Mapping
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    ceil,
    coalesce,
    col,
    concat,
    element_at,
    exp,
    floor,
    greatest,
    lit,
    octet_length,
    sequence,
    sqrt,
    transform,
    xxhash64,
)

from offertrail.functions.constants import typed_literal
from offertrail.llm.columns import (
    bind,
    prefix_scan,
    disambiguate_row_hashes,
    deterministic_uniform,
)
from offertrail.operators.joins import lookup_join
from offertrail.session import get_shuffle_partitions
from offertrail.storage import materialize_with_metrics

# Without explicit weights, a source weighs its size to this power, which lifts the small ones.
SIZE_EXPONENT = 0.5

# One task writes at most this many copies of a document.
COPIES_PER_CHUNK = 1024


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    epochs: float = 1.0,
    size: Column | None = None,
    size_exponent: float = SIZE_EXPONENT,
    seed: int = 0,
    with_details: bool = True,
) -> DataFrame:
    """Repeat and shuffle documents, so that each ``source`` has its weight's share on average.

    The result is ``epochs`` times as large as the input. Amounts are measured in ``size``, by
    default the bytes of ``text``; a null or smaller size counts as 1. Weights are scaled to add up
    to 1 over the sources that occur, and a source that ``weights`` does not name is left out. Rows
    without a source form one of their own, named by None.

    Every copy has the input's columns. ``with_details`` adds, replacing any of the same names, its
    source's ``target_weight`` and repetition ``rate``, its number ``copy`` from 0, and the
    ``shuffle_key`` by which the result is sorted. Rows that are repeated, share an id or have none
    each draw their own count and places, so even a huge group of them neither skews the shares nor
    fills one task. An empty table, or one with no weighted source, gives no rows.
    """
    if epochs < 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("Epochs and weights cannot be negative")
    size = greatest(octet_length("text") if size is None else size, lit(1))
    # Prefixed, so that a missing source differs from every name and can still be joined on.
    source = coalesce(concat(lit("="), col("source").cast("string")), lit(""))
    sizes = docs.groupBy(source.alias("source")).agg(
        F.sum(size).cast("double").alias("size")
    )
    plans, top_rate = _compute_sampling_rates(sizes, weights, epochs, size_exponent)

    # The caller's columns travel under numbers, so that no name of theirs can clash.
    numbered = [f"column_{place}" for place in range(len(docs.columns))]
    rows = docs.select("*", source, xxhash64("doc_id", lit(seed)))
    rows = disambiguate_row_hashes(
        rows.toDF(*numbered, "source", "identity"), "identity"
    )
    drawn = lookup_join(rows, plans, ["source"]).withColumn(
        "copies",
        poisson_quantile(
            col("fewest"), col("cumulative"), deterministic_uniform("identity")
        ),
    )
    copies = _replicate(drawn.drop("source", "fewest", "cumulative"), top_rate)
    shuffled = copies.withColumn("shuffle_key", xxhash64("identity", "copy"))
    added = ["target_weight", "rate", "copy", "shuffle_key"] if with_details else []
    own = [
        col(number).alias(name)
        for number, name in zip(numbered, docs.columns)
        if name.lower() not in added
    ]
    return shuffled.orderBy("shuffle_key").select(*own, *added)


def build_poisson_cdf(rate: Column) -> tuple[Column, Column]:
    """The smallest count worth considering, and the cumulative probabilities from there on.

    Less than 10^-20 of the distribution lies outside the table. Each probability is worked out
    from the one before, because ``exp(-rate)`` underflows for a high rate.
    """
    reach = 10 * sqrt(rate) + 15
    fewest = greatest(floor(rate - reach), lit(0))
    counts = sequence(fewest + 1, ceil(rate + reach))
    log_ratios = array_prepend(
        transform(counts, lambda count: F.log(rate / count)), 0.0
    )
    sums = prefix_scan(
        transform(prefix_scan(log_ratios, add), lambda log: exp(log)), add
    )
    return fewest, bind(
        sums, lambda own: transform(own, lambda one: one / element_at(own, -1))
    )


def poisson_quantile(fewest: Column, cumulative: Column, point: Column) -> Column:
    """The smallest count whose cumulative probability exceeds ``point``."""
    passed = bind(
        point, lambda own: F.size(F.filter(cumulative, lambda chance: chance <= own))
    )
    return fewest + passed


def _compute_sampling_rates(
    sizes: DataFrame,
    weights: Mapping[str | None, float] | None,
    epochs: float,
    exponent: float,
) -> tuple[DataFrame, float]:
    """The weight, rate and Poisson table of each source that is wanted, and the highest rate."""
    if weights is None:
        weight = F.pow("size", exponent)
    else:
        by_key = {
            "" if name is None else f"={name}": one for name, one in weights.items()
        }
        weight = typed_literal(by_key, "map<string, double>")[col("source")]
    sizes, totals = materialize_with_metrics(
        sizes.withColumn("weight", weight),
        size=F.sum("size"),
        weight=F.sum("weight"),
        density=F.max(col("weight") / col("size")),
    )
    wanted = epochs * (totals["size"] or 0)
    total_weight = totals["weight"] or 1
    share = col("weight") / total_weight
    plans = sizes.select(
        "source",
        share.alias("target_weight"),
        (share * wanted / col("size")).alias("rate"),
    )
    fewest, cumulative = build_poisson_cdf(col("rate"))
    plans = plans.where("rate > 0").withColumns(
        {"fewest": fewest, "cumulative": cumulative}
    )
    return plans, (totals["density"] or 0) * wanted / total_weight


def _replicate(drawn: DataFrame, top_rate: float) -> DataFrame:
    """One row per ``copy``. Documents of a source with a very high rate are spread out first."""
    pieces = drawn.selectExpr(
        "*",
        f"explode(IF(copies > 0, sequence(0L, copies - 1, {COPIES_PER_CHUNK}), NULL)) AS first",
    )
    if top_rate > COPIES_PER_CHUNK:
        is_heavy = col("rate") > COPIES_PER_CHUNK
        n_tasks = get_shuffle_partitions(drawn.sparkSession)
        heavy = pieces.where(is_heavy).repartition(n_tasks, "identity", "first")
        pieces = pieces.where(~is_heavy).unionByName(heavy)
    numbers = f"sequence(first, least(first + {COPIES_PER_CHUNK}, copies) - 1)"
    return pieces.selectExpr("*", f"explode({numbers}) AS copy").drop("first", "copies")
