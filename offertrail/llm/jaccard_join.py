"""An exact Jaccard self-join on word shingles, using dual traversal of signature trees.

A single tree over the corpus would have saturated bitmaps and prune nothing, so trees are built
per bucket, and buckets are assigned so that every similar pair shares at least one:

1. A count-min sketch orders all shingles from rare to frequent. Two similar sets must share one
   of their rarest shingles (the prefix filter). Most documents have so many unique shingles that
   they are pruned here. Identical sets are deduplicated to one representative.
2. Sets that share a prefix shingle go to a bucket keyed by their smallest ID, the ``hub``. Near
   duplicates share many shingles but few hubs, so each set is replicated to few buckets.
3. Buckets are partitioned into tiles of bounded size. Each task builds the trees of one or two
   tiles and traverses them to find and verify similar pairs (edges).

Texts are lowercased (ASCII only). A text shorter than the shingle width has one shingle. A text
that is null or has no words has none and matches nothing. Shingles are compared by 64-bit hashes.
Rows with a null ID have no edges, and rows that share an ID are treated as connected. Columns
other than ``doc_id`` and ``text`` are ignored, and empty input produces empty results.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    floor,
    lit,
    log,
    pmod,
    posexplode,
    size,
    struct,
    xxhash64,
)

from offertrail.llm import count_min
from offertrail.llm.blocks import Blocks
from offertrail.llm.columns import salted_join, unique_column_name
from offertrail.llm.components import find_min_reachable_nodes
from offertrail.llm.ragged import RaggedArray, lengths_to_offsets
from offertrail.llm.signature_tree import DualTraversal, build_tree, build_leaves
from offertrail.llm.words import WordSpans, window_hashes
from offertrail.operators.joins import hot_key_join, lookup_join
from offertrail.storage import materialize, materialize_with_metrics

# Fixed per-set cost added to the shingle count when sizing tiles; also limits the sets per tile.
_SET_WEIGHT = 2000

_EDGE_COLUMNS = ("left_id", "right_id", "n_shared", "n_union")


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings. ``tile_sets`` limits tile size and does not affect results."""

    shingle_words: int = 5
    threshold: float = 0.8
    tile_sets: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1 or self.tile_sets < 1:
            raise ValueError(f"Settings out of range: {self}")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_near_duplicate_groups(
    docs_df: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected ID) per row."""
    blocks = Blocks.of(docs_df)
    sets_df = _build_shingle_sets(blocks, settings)
    components_df = _components(sets_df, settings)
    labelled_df = sets_df.select("doc_id", "n_shingles", "copies").join(
        components_df, "doc_id", "left"
    )
    labelled_df = labelled_df.withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )
    return blocks.restore_copies(labelled_df)


def drop_near_duplicates(
    docs_df: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the rows with the smallest ID in each near-duplicate group, preserving all columns."""
    join_key = unique_column_name(docs_df, "own_id")
    sets_df = _build_shingle_sets(Blocks.of(docs_df), settings)
    duplicate_ids_df = _components(sets_df, settings).select("doc_id").toDF(join_key)
    keyed_df = docs_df.withColumn(join_key, col("doc_id").cast("long"))
    return lookup_join(keyed_df, duplicate_ids_df, [join_key], "anti").drop(join_key)


def find_similar_pairs(
    docs_df: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all edges between distinct sets, and a mapping from representatives to duplicates.

    Edges have ``left_id < right_id``, ``n_shared`` and ``n_union``. The mapping has the smallest ID
    among identical sets as ``left_id`` and each duplicate as ``right_id``. The edge count is
    quadratic in group size; :func:`find_near_duplicate_groups` avoids this cost.
    """
    representatives_df, duplicates_df = _deduplicate_sets(
        _build_shingle_sets(Blocks.of(docs_df), settings)
    )
    members_df = _assign_prefix_buckets(representatives_df, settings)
    members_df = members_df.withColumns(
        {"component_id": col("doc_id"), "in_main": lit(False)}
    )
    edges_df = _find_edges_in_tiles(
        _build_candidate_tile_pairs(members_df, settings),
        representatives_df,
        settings,
        spanning=False,
    )
    return edges_df.where("left_id != right_id").distinct(), duplicates_df


def _components(sets_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Find connected components within tiles, then compare only disconnected sets across tiles.

    Every tile includes its bucket's hub, so the first pass connects a large near-duplicate group
    in linear time, and the second only has to compare the remaining sets against it.
    """
    representatives_df, duplicates_df = _deduplicate_sets(sets_df)
    members_df, multi_tile_metrics = materialize_with_metrics(
        _with_tiles(
            _assign_prefix_buckets(representatives_df, settings), ["hub"], settings
        ),
        rows=count_if(col("n_tiles") > 1),
    )
    intra_tile_tasks_df = members_df.selectExpr(
        "*",
        "explode(IF(doc_id = hub, sequence(0, n_tiles - 1), array(tile))) AS own_tile",
    ).selectExpr(
        "concat_ws(' ', hub, own_tile) AS task",
        "0 AS side",
        "doc_id",
        "doc_id AS component_id",
    )
    components_df = _merge_components(
        duplicates_df,
        _find_edges_in_tiles(intra_tile_tasks_df, representatives_df, settings),
    )
    if not multi_tile_metrics["rows"]:
        return components_df

    unresolved_df, unresolved_metrics = materialize_with_metrics(
        _filter_multi_component_buckets(
            members_df.where("n_tiles > 1").drop("n_tiles", "tile"), components_df
        ),
        rows=count("*"),
    )
    if not unresolved_metrics["rows"]:
        return components_df
    known_edges_df = components_df.selectExpr(
        "component_id AS left_id", "doc_id AS right_id"
    )
    return _merge_components(
        known_edges_df,
        _find_edges_in_tiles(
            _build_candidate_tile_pairs(unresolved_df, settings),
            representatives_df,
            settings,
        ),
    )


def _merge_components(known_edges_df: DataFrame, new_edges_df: DataFrame) -> DataFrame:
    return find_min_reachable_nodes(
        known_edges_df.unionByName(new_edges_df.select("left_id", "right_id"))
    )


def _build_shingle_sets(blocks: Blocks, settings: JoinSettings) -> DataFrame:
    """Compute each row's set size, plus a digest and the repeated shingles for match candidates."""
    n_shards = blocks.n_shards
    estimates_df = count_min.build_merged_estimates(
        blocks,
        lambda block: _hash_shingles(block["text"], settings.shingle_words).values,
    )
    sets_df = blocks.apply_with(
        estimates_df,
        lambda block, estimates: _summarize_shingle_sets(
            block, estimates, n_shards, settings
        ),
        "doc_id bigint, n_shingles bigint, digest binary, repeated array<bigint>, copies bigint",
    )
    return materialize(sets_df.withColumn("n_repeated", size("repeated")))


def _hash_shingles(texts: pa.ChunkedArray, width: int) -> RaggedArray:
    """Return the sorted, distinct shingle hashes of each text."""
    words = WordSpans.of(pc.ascii_lower(texts)).hashes()
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    shingles = window_hashes(
        RaggedArray(padded, lengths_to_offsets(words.lengths + pad_lengths)), width
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first_occurrence = np.ones(len(shingles.values) + 1, bool)
    is_first_occurrence[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.offsets] = True
    return shingles.where(is_first_occurrence[:-1])


def _summarize_shingle_sets(
    block: pa.Table, estimates: pa.Table, n_shards: int, settings: JoinSettings
) -> pa.Table:
    sets = _hash_shingles(block["text"], settings.shingle_words)
    levels = sets.holding(count_min.lookup_levels(sets.values, estimates, n_shards))
    is_repeated = levels.values > 0
    threshold = settings.ratio
    is_candidate = (
        sets.totals(is_repeated) * threshold.denominator
        >= sets.lengths * threshold.numerator
    )
    is_candidate &= (sets.lengths > 0) & block["doc_id"].is_valid().to_numpy()

    shingle_mask = is_repeated & sets.spread(is_candidate)
    repeated = sets.where(shingle_mask)
    levels = levels.where(shingle_mask)
    digests = [None] * len(sets)
    for row in np.flatnonzero(is_candidate):
        digests[row] = hashlib.blake2b(sets[row].tobytes(), digest_size=16).digest()
        repeated[row][:] = repeated[row][np.argsort(levels[row], kind="stable")]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": sets.lengths,
            "digest": pa.array(digests, pa.binary()),
            "repeated": repeated.holding(repeated.values.view(np.int64)).to_lists(),
            "copies": block["copies"],
        }
    )


def _deduplicate_sets(sets_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the candidate set with the smallest ID per digest, and edges to its duplicates."""
    candidates_df = sets_df.where("digest IS NOT NULL")
    min_ids_df = candidates_df.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    duplicates_df = salted_join(
        candidates_df.selectExpr("digest", "doc_id AS right_id"),
        min_ids_df.withColumnRenamed("doc_id", "left_id"),
        ["digest"],
        "right_id",
    )
    representatives_df = lookup_join(
        candidates_df, min_ids_df, ["digest", "doc_id"], "semi"
    )
    return representatives_df, duplicates_df.where("left_id != right_id").select(
        "left_id", "right_id"
    )


def _assign_prefix_buckets(
    representatives_df: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Assign sets to buckets, returning one row per set and ``hub`` with the set's ID and sizes.

    A similar pair overlaps by at least ``2t / (1 + t)`` of the smaller set, so their first common
    shingle lies in an even shorter prefix of that set. Only such shingles create a bucket.
    """
    threshold = settings.ratio
    prefix = F.slice("repeated", 1, _prefix_length(threshold))
    postings_df = representatives_df.select(
        "doc_id",
        "n_shingles",
        "n_repeated",
        posexplode(prefix).alias("place", "shingle"),
    )
    hubs_df = postings_df.groupBy("shingle").agg(
        F.min("doc_id").alias("hub"),
        count("*").alias("count"),
        bool_or(col("place") < _prefix_length(2 * threshold / (1 + threshold))).alias(
            "is_early"
        ),
    )
    hubs_df = materialize(hubs_df.where("count > 1 AND is_early").drop("is_early"))
    members_df = hot_key_join(
        postings_df, hubs_df.drop("count"), ["shingle"], frequencies=hubs_df
    )
    return materialize(
        members_df.select("hub", "doc_id", "n_shingles", "n_repeated").distinct()
    )


def _prefix_length(min_overlap: Fraction) -> Column:
    """Return the prefix filter length, in repeated shingles, for a minimum overlap fraction."""
    min_shared_sql = f"(n_shingles * {min_overlap.numerator} + {min_overlap.denominator - 1}) DIV {min_overlap.denominator}"
    return expr(f"int(n_repeated - {min_shared_sql} + 1)")


def _with_tiles(
    members_df: DataFrame, keys: list[str], settings: JoinSettings
) -> DataFrame:
    """Hash-partition each ``keys`` group into ``n_tiles`` tiles without moving it to one task."""
    weight = F.sum(col("n_repeated") + _SET_WEIGHT)
    n_tiles = ceil(weight / (settings.tile_sets * _SET_WEIGHT))
    tile_counts_df = members_df.groupBy(*keys).agg(n_tiles.alias("n_tiles"))
    joined_df = salted_join(members_df, tile_counts_df, keys, "doc_id")
    return joined_df.withColumn("tile", pmod(xxhash64("hub", "doc_id"), "n_tiles"))


def _filter_multi_component_buckets(
    members_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Keep buckets spanning multiple components, flagging members of the largest as ``in_main``."""
    labelled_df = members_df.join(components_df, "doc_id", "left")
    labelled_df = labelled_df.withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )
    component_sizes_df = labelled_df.groupBy("hub", "component_id").count()
    buckets_df = component_sizes_df.groupBy("hub").agg(
        count("*").alias("n_components"),
        F.max(struct("count", "component_id"))["component_id"].alias("main"),
    )
    buckets_df = buckets_df.where("n_components > 1").drop("n_components")
    unresolved_df = salted_join(labelled_df, buckets_df, ["hub"], "doc_id")
    return unresolved_df.withColumn("in_main", col("component_id") == col("main")).drop(
        "main"
    )


def _build_candidate_tile_pairs(
    members_df: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the members of each tile pair that could contain an edge (the traversal's top level).

    Each tile covers one size band, and similar sets fall in the same or adjacent bands.
    Tiles of a bucket's largest component are never paired with each other.
    """
    band_width = math.log(1.01 / settings.ratio)
    banded_df = members_df.withColumn("band", floor(log("n_shingles") / band_width))
    tiled_df = _with_tiles(banded_df, ["hub", "in_main", "band"], settings)
    tiled_df = materialize(
        tiled_df.withColumn("tile", concat_ws(" ", "in_main", "band", "tile"))
    )
    tile_stats_df = tiled_df.groupBy("hub", "in_main", "band", "tile").agg(
        F.min("n_shingles").alias("min_size"),
        F.max("n_repeated").cast("long").alias("max_size"),
        expr(
            "IF(min(component_id) = max(component_id), min(component_id), NULL) AS component"
        ),
    )
    left_df = tile_stats_df.where("NOT in_main").selectExpr(
        "hub", "explode(sequence(band - 1, band + 1)) AS reach", "struct(*) AS one"
    )
    right_df = tile_stats_df.selectExpr("hub", "band AS reach", "struct(*) AS other")
    numerator, denominator = settings.ratio.as_integer_ratio()
    pairs_df = (
        left_df.join(right_df, ["hub", "reach"])
        .where("other.in_main OR one.tile <= other.tile")
        .where("coalesce(one.component != other.component, true)")
        .where(
            f"least(one.max_size, other.max_size) * {numerator + denominator}"
            f" >= (one.min_size + other.min_size) * {numerator}"
        )
    )
    task_tiles_df = pairs_df.selectExpr(
        "hub",
        "concat_ws(' ', hub, one.tile, other.tile) AS task",
        "posexplode(array_distinct(array(one.tile, other.tile))) AS (side, tile)",
    )
    return task_tiles_df.join(tiled_df, ["hub", "tile"]).select(
        "task", "side", "doc_id", "component_id"
    )


def _find_edges_in_tiles(
    tasks_df: DataFrame,
    representatives_df: DataFrame,
    settings: JoinSettings,
    spanning: bool = True,
) -> DataFrame:
    """Find edges between each task's two tiles, or within the tile if it has only one."""

    def find_task_edges(task: pa.Table) -> pa.Table:
        ids, sizes, sides = (
            task[name].to_numpy() for name in ("doc_id", "n_shingles", "side")
        )
        leaves = build_leaves(RaggedArray.from_lists(task["repeated"]), sizes.tolist())
        trees = [
            build_tree([leaf for leaf in leaves if sides[leaf.member] == side])
            for side in set(sides)
        ]
        components = task["component_id"].to_pylist() if spanning else None
        edges = list(
            DualTraversal(settings.ratio, components).links(trees[0], trees[-1])
        )
        src, dst, overlap = np.array(edges, np.int64).reshape(-1, 3).T
        left_ids = np.minimum(ids[src], ids[dst])
        right_ids = np.maximum(ids[src], ids[dst])
        return pa.table(
            [left_ids, right_ids, overlap, sizes[src] + sizes[dst] - overlap],
            _EDGE_COLUMNS,
        )

    task_sets_df = tasks_df.join(
        representatives_df.select("doc_id", "n_shingles", "repeated"), "doc_id"
    )
    schema = ", ".join(f"{name} bigint" for name in _EDGE_COLUMNS)
    return task_sets_df.groupBy("task").applyInArrow(find_task_edges, schema)
