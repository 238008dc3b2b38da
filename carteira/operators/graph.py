"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.operators.skew import hashed_slice, spread_lookup
from carteira.sources.tables import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``links`` (a, b); component is the smallest node reachable.

    Each round a node takes the smallest label among its neighbours and then
    the label of that label, so long chains shorten by more than half a
    round.  A node may have any share of all links.  Labels are written to the checkpoint folder after every round;
    only the number of changed labels reaches the driver.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("component")).checkpoint()
    while True:
        near = spread_lookup(both, labels.withColumnRenamed("node", "b"), ["b"], hashed_slice(both, "a"), "inner").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        stepped = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("step"))
        jumps = labels.select(F.col("node").alias("step"), F.col("component").alias("jump"))
        moved = spread_lookup(stepped, jumps, ["step"], hashed_slice(stepped, "node")).select("node", "old", F.least("step", "jump").alias("component")).checkpoint()
        labels = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            return labels
