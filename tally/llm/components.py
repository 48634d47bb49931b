"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import run_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared folder and read back, so that they are made only once and
    outlive the executors that made them."""
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _to_least(edges: DataFrame, wanted: str) -> DataFrame:
    """Links the neighbours ``b`` of each ``a`` that fulfil ``wanted`` to the least of them all."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (
        edges.join(least, "a")
        .select(F.explode(F.expr(wanted)).alias("a"), F.col("least").alias("b"))
        .filter("a <> b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the least node that each node of the links (a, b) can reach.

    Two steps alternate: every node links its larger neighbours to the least node around it, then
    its smaller ones and itself. Trees flatten to stars in a few rounds, the number of links never
    grows, and no node's neighbours are gathered in one place.
    """
    edges = stored(edges.select("a", "b").filter("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_least(both, "if(b > a, array(b), array())")
        downward = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = stored(_to_least(downward, "array(a, b)"), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select("b", "b").distinct()
    return edges.union(roots).toDF("node", "component")
