"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each edge points from a `node` to a smaller `parent`. Every step rewrites the edges while preserving
connectivity, until each component is a star rooted at its smallest node.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from liftwise.llm.batches import Batches, column_to_numpy
from liftwise.llm.corpus import materialise
from liftwise.llm.lanes import SALT, with_salt
from liftwise.sources.scratch import temporary_folder

LINK_SCHEMA = "node long, parent long"


def contract_to_stars(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Contract a batch of edges to one edge per non-root node, to its smallest reachable node."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, len(src))
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
    parents = nodes[roots]
    return pa.record_batch(
        {"node": nodes[parents < nodes], "parent": parents[parents < nodes]}
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Repartition edges by node and contract the components within each batch.

    Contracting before the shuffle as well limits each node to one outgoing edge per batch.
    """

    def contract(batches: Batches) -> Batches:
        return (
            contract_to_stars(
                column_to_numpy(batch, "node"), column_to_numpy(batch, "parent")
            )
            for batch in batches
        )

    partitioned = edges.mapInArrow(contract, LINK_SCHEMA).repartition("node")
    return partitioned.sortWithinPartitions("node", "parent").mapInArrow(
        contract, LINK_SCHEMA
    )


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's smallest parent using a salted join."""
    salted = with_salt(edges, "node")
    grandparents = edges.select(
        col("node").alias("parent"), col("parent").alias("above")
    )
    min_grandparents = (
        salted.unionByName(grandparents, allowMissingColumns=True)
        .groupBy("parent", SALT)
        .agg(F.min("above").alias("above"))
        .withColumn("above", F.min("above").over(Window.partitionBy("parent")))
        .dropna()
    )
    return salted.join(min_grandparents, ["parent", SALT], "left").select(
        "node", coalesce("above", "parent").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("links")
    )
    return degrees.filter((col("end") == 0) & (col("links") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in a (`node`, `parent`) edge list to the smallest node in its component.

    The smallest node of each component has no output row of its own.
    """
    with temporary_folder(edges.sparkSession) as temp_dir:
        edges = materialise(_small_star_step(edges), "links", temp_dir)
        while not _is_star_forest(edges):
            edges = materialise(
                _small_star_step(_large_star_step(edges)), "links", temp_dir
            )
        return materialise(edges, "components")
