"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020), with two-hop lookahead."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillframe.operators.joins import lookup
from tillframe.sources.scratch import stage, temporary_staging


def _distinct_edges(pairs: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, normalised to `a` < `b`. Self-loops and pairs containing a null are dropped."""
    edges = pairs.select(
        least(*pairs.columns).alias("a"), greatest(*pairs.columns).alias("b")
    )
    return edges.where(col("a") != col("b")).distinct()


def _with_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return lookup(
        edges, {"a": labels.toDF("a", "label_a"), "b": labels.toDF("b", "label_b")}
    )


def _propagate_labels(labelled_edges: DataFrame, iteration: int) -> DataFrame:
    """Assign each node the label with the lowest hash among its own and those of its neighbours.

    The hash changes with every iteration, so that worst-case id orders, such as a sorted chain, don't slow convergence.
    """

    def hash_label(label_col: str) -> Column:
        return xxhash64(label_col, lit(iteration))

    best_label = when(
        hash_label("label_a") < hash_label("label_b"), col("label_a")
    ).otherwise(col("label_b"))
    candidate_labels = labelled_edges.select(
        explode(array("a", "b")).alias("node"), best_label.alias("label")
    )
    return candidate_labels.groupBy("node").agg(
        min_by("label", hash_label("label")).alias("component")
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each `node` and its `component` (a representative node's id), given an edge list of two id columns.

    Nodes without an edge to another node are omitted. Each iteration propagates labels over two hops and contracts the
    nodes that share a label. This collapses a star at once and shrinks any graph by a constant fraction, so the number
    of iterations is logarithmic regardless of diameter. A node's adjacency list is never collected in one place.
    """
    with temporary_staging(pairs.sparkSession, "contraction") as stage_temp:
        edges = stage_temp(_distinct_edges(pairs))
        contractions = []
        while not contractions or not edges.isEmpty():
            iteration = len(contractions)
            one_hop = stage_temp(
                _propagate_labels(
                    edges.withColumns({"label_a": col("a"), "label_b": col("b")}),
                    iteration,
                )
            )
            contractions.append(
                stage_temp(_propagate_labels(_with_labels(edges, one_hop), iteration))
            )
            edges = stage_temp(
                _distinct_edges(
                    _with_labels(edges, contractions[-1]).select("label_a", "label_b")
                )
            )

        # Compose the label mappings in reverse order, from the last and smallest back to the first.
        labels = contractions.pop()
        while contractions:
            joined = lookup(
                contractions.pop(),
                {"component": labels.toDF("component", "later")},
                "left",
            )
            labels = joined.select(
                "node", coalesce("later", "component").alias("component")
            )
            if contractions:
                labels = stage_temp(labels)
        return stage(labels, "components")
