"""Connected components where one node has most of the links."""

from pyspark.sql import functions as F

from salesmart.operators.components import connected_components
from salesmart.storage import Workspace


def test_a_hub_of_many_links(spark):
    hub = spark.range(1, 100_001).select(F.lit(50_000).cast("long").alias("a"), F.col("id").alias("b"))
    tail = spark.createDataFrame([(100_000, 200_000), (200_000, 0), (300_000, 300_001)], "a long, b long")
    found = connected_components(hub.unionByName(tail), Workspace(spark, "test"))
    assert {tuple(r) for r in found.groupBy("component").count().collect()} == {(0, 100_002), (300_000, 2)}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), Workspace(spark, "test")).count() == 0
