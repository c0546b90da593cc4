"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from offertrail.llm.columns import salted_join
from offertrail.storage import materialize_with_metrics

# There are far fewer edges than documents, so repartition to avoid writing many small files.
EDGES_PER_FILE = 250_000


def find_min_reachable_nodes(pairs_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for each node connected to a node with a smaller id.

    ``pairs_df`` has ``left_id`` and ``right_id``. Edges point to the smaller node. Each iteration
    repoints a node from its smallest parent to that parent's smallest parent (pointer jumping) and
    attaches its other parents to its smallest one. Path lengths halve, the edge count never grows,
    and the loop converges when every component is a star.
    """
    directed_df = pairs_df.where("left_id != right_id").selectExpr(
        "greatest(left_id, right_id) AS node", "least(left_id, right_id) AS parent"
    )
    edges_df, edge_metrics = materialize_with_metrics(
        directed_df.distinct(), edges=count("*")
    )
    n_files = edge_metrics["edges"] // EDGES_PER_FILE + 1
    while True:
        min_parents_df = edges_df.groupBy("node").agg(F.min("parent").alias("parent"))
        probes_df = min_parents_df.selectExpr("parent AS via", "node").unionByName(
            edges_df.selectExpr("node AS via", "parent AS node")
        )
        parent_lookup_df = min_parents_df.selectExpr("node AS via", "parent AS further")
        updated_df = salted_join(
            probes_df, parent_lookup_df, ["via"], "node", "left"
        ).selectExpr(
            "node",
            "coalesce(further, via) AS parent",
            "further IS NOT NULL AS has_moved",
        )
        edges_df, iteration_metrics = materialize_with_metrics(
            updated_df.where("node != parent").repartition(n_files),
            moves=count_if("has_moved"),
        )
        if not iteration_metrics["moves"]:
            return edges_df.selectExpr("node AS doc_id", "parent AS component_id")
