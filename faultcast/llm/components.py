"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.operators.joins import Lookup
from faultcast.runtime import materialize_with_metrics, task_rows


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to the minimum id in its component, omitting the minimum ids themselves.

    ``edge_list`` has two id columns. Edges are directed from the larger id to the smaller. In each
    iteration, a vertex with several parents attaches the others to the smallest one and is itself
    repointed to its grandparent (pointer jumping). The edge count never grows, and only vertices
    that are not yet part of a star graph take part in the joins.
    """
    left, right = edge_list.columns
    edges = edge_list.select(F.greatest(left, right), F.least(left, right)).toDF(
        "child", "parent"
    )
    while True:
        edges, metrics = materialize_with_metrics(
            edges.where("child != parent").distinct(), n_rows=F.count("*")
        )
        edges = edges.coalesce(
            1 + metrics["n_rows"] // task_rows(edge_list.sparkSession)
        )
        neighbors = edges.selectExpr(
            "stack(2, child, parent, parent, child) as (id, other)"
        )
        neighbor_bounds = neighbors.groupBy("id").agg(
            F.min("other").alias("low"), F.max("other").alias("high")
        )
        unconverged = Lookup(
            neighbor_bounds.where("low < id and low < high").drop("high"), ["id"]
        )
        if unconverged.is_empty:
            return edges.toDF("doc_id", "component_id")
        for endpoint in ("child", "parent"):
            joined = unconverged.join(edges.withColumn("id", F.col(endpoint)), "left")
            edges = joined.withColumn(
                f"{endpoint}_low", F.coalesce("low", "parent")
            ).drop("id", "low")
        edges = edges.selectExpr(
            "if(child_low = parent, child, parent) as child",
            "if(child_low = parent, parent_low, child_low) as parent",
        )
