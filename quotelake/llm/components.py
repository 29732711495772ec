"""Connected components of a graph whose links never leave the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two integer columns).

    ``component`` is the smallest node reachable. Large-star and small-star
    steps alternate until nothing changes, which takes about log(nodes) turns
    even for long chains. Each step is a minimum per node joined back to the
    links, so a node with very many links is reduced before the shuffle and
    its join can be split. An empty input gives an empty result; links of a
    node to itself and repeated links are ignored, nulls too.
    """
    shared_dir(links.sparkSession)
    a, b = (F.col(f"`{name}`") for name in links.columns[:2])
    stars = (
        links.select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v"))
        .where("u > v and u is not null and v is not null")
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _digest(stars)) != before:
        before = now
        stars = _small_star(_large_star(stars)).checkpoint()
    roots = stars.select(F.col("v").alias("node")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
