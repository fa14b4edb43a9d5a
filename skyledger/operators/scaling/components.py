"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.scaling.joins import join_lookup
from skyledger.workspace import materialize, new_scratch_path, write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (``a``, ``b``) with a representative of its ``component``.

    Each iteration merges every node into its neighbour with the smallest hash. The hash is reseeded
    every time, so even a long chain shrinks by a constant factor, and the iteration count is logarithmic
    in the size of the largest component. An isolated node needs a self-loop to be included.
    """
    both_directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    remaining_edges = edges
    labels = None
    scratch_path = new_scratch_path(edges.sparkSession, "components")
    for seed in count():
        neighbours = remaining_edges.select(F.inline(both_directions))
        candidates = (
            F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("node"))
            for endpoint in ("a", "b")
        )
        node_mapping = materialize(
            neighbours.groupBy(F.col("a").alias("node")).agg(
                F.min(F.least(*candidates))["node"].alias("component")
            )
        )
        # Write a table instead of checkpointing. A checkpoint retains the plan's size estimate, whose digit count
        # multiplies with each iteration until query planning stalls.
        labels = (
            write_table(
                _relabel(labels, "component", node_mapping),
                f"{scratch_path}/labels-{seed}",
            )
            if seed
            else node_mapping
        )
        contracted_edges = _relabel(
            _relabel(remaining_edges, "a", node_mapping), "b", node_mapping
        ).filter(F.col("a") != F.col("b"))
        remaining_edges = write_table(
            contracted_edges.select("a", "b").distinct(), f"{scratch_path}/edges-{seed}"
        )
        if remaining_edges.isEmpty():
            return labels.select("node", "component")


def _relabel(df: DataFrame, column: str, node_mapping: DataFrame) -> DataFrame:
    joined_df = join_lookup(df, node_mapping.toDF(column, "_merged"), [column])
    return joined_df.withColumn(column, F.coalesce("_merged", column)).drop("_merged")
