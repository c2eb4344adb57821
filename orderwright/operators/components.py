"""Connected components of a link table, as repeated joins on the links themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwright.session import scratch_path


def _to_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Re-hang every link on the smallest node next to its larger end.

    ``links`` are (node, parent) with parent < node. A node's parents are joined to
    its smallest one, and each node to the smallest neighbour of its neighbours. Both
    steps keep components whole and shorten paths."""
    both = links.unionByName(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    least = both.groupBy("node").agg(F.min("parent").alias("least")).withColumn("least", F.least("node", "least"))
    large = (
        both.where("parent > node").join(least, "node").select(F.col("parent").alias("node"), F.col("least").alias("parent"))
    )
    large = large.where("parent < node").distinct()
    low = large.groupBy("node").agg(F.min("parent").alias("least"))
    small = large.join(low, "node").select(
        F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(F.col("parent")).alias("node"),
        F.col("least").alias("parent"),
    )
    return small.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node with a link; the component is its smallest node.

    ``links`` has two long columns ``a`` and ``b``, in any order and repeated at will.
    Rows with a null or with ``a = b`` link nothing. Each pass is stored, and passes end
    when the links no longer change, which takes about log(longest path) of them."""
    spark = links.sparkSession
    links = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct()
    before = None
    while True:
        path = scratch_path(spark, "links")
        links.write.parquet(path)
        links = spark.read.schema(links.schema).parquet(path)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = _to_smallest_neighbour(links)
    tops = links.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return links.select("node", F.col("parent").alias("component")).unionByName(tops)
