"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillscore.operators.joins import skew_safe_join
from tillscore.storage.workspace import materialise


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with a `component`, identified by a member node.

    Each iteration contracts every node into the lowest-hash node among itself and its neighbours.
    The hash seed changes between iterations, so even a long path shrinks by a constant fraction
    each time and the iteration count is logarithmic (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    edges_df = materialise(edges_df, "links")
    contractions = []
    while not edges_df.isEmpty():
        contractions.append(
            materialise(
                _choose_representatives(edges_df, seed=len(contractions)), "leaders"
            )
        )
        edges_df = materialise(_contract_edges(edges_df, contractions[-1]), "links")

    labels_df = edges_df.select(
        col("a").alias("node"), col("b").alias("component")
    ).limit(0)
    for representatives_df in reversed(contractions):
        parent_labels_df = labels_df.withColumnRenamed("node", "leader")
        labels_df = skew_safe_join(
            representatives_df, parent_labels_df, ["leader"]
        ).select("node", coalesce("component", "leader").alias("component"))
    return labels_df


def _choose_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    a, b = (
        struct(xxhash64(endpoint, lit(seed)), col(endpoint).alias("node"))
        for endpoint in "ab"
    )
    return (
        edges_df.select(
            explode(array("a", "b")).alias("node"), least(a, b).alias("best")
        )
        .groupBy("node")
        .agg(F.min("best")["node"].alias("leader"))
    )


def _contract_edges(edges_df: DataFrame, representatives_df: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges_df = skew_safe_join(
            edges_df.withColumnRenamed(endpoint, "node"),
            representatives_df,
            ["node"],
            "inner",
        )
        edges_df = edges_df.drop("node").withColumnRenamed("leader", endpoint)
    return (
        edges_df.filter(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
