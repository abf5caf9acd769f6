"""Connected components of a link table, by alternating star contractions.

Every pass replaces each node's links by links to the smallest node it knows,
until each component is a star around its smallest node.  Only links move
between tasks; nothing is gathered per component or on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.shared import store


def _contract(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links (u > v)."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    lowest = large.groupBy("u").agg(F.min("v").alias("m"))
    small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return small.unionByName(lowest.withColumnRenamed("m", "v")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node but each component's smallest one.

    ``links`` has two long columns ``u`` and ``v``; direction, repeats, self
    links and links with a null end do not matter.  ``component`` is the
    smallest node that can be reached.
    """
    links = store(
        links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
        "components",
    )
    digest = F.struct(F.count("*"), F.bit_xor(F.xxhash64("u", "v")))
    seen = links.agg(digest).first()[0]
    while True:
        links = store(_contract(links), "components")
        now = links.agg(digest).first()[0]
        if now == seen:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = now
