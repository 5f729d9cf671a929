"""Connected components of a link table by repeated grouping, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cognilake.session import cut_lineage


def _lowest(links: DataFrame) -> DataFrame:
    """Each node's links beside the smallest node among them and itself."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of the links ``(a, b)`` with the smallest node it can reach: ``(node, component)``.

    Larger neighbours are attached to the smallest one, then smaller neighbours likewise, until nothing
    changes; the number of passes grows with the logarithm of the longest chain.  Each pass is written to
    the shared checkpoint folder.  Links with a null end and links of a node to itself are ignored.
    """
    links = cut_lineage(links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct())
    seen = None
    while True:
        both = links.unionAll(links.selectExpr("b AS a", "a AS b"))
        large = _lowest(both).where("b > a AND b <> low").selectExpr("b AS a", "low AS b").distinct()
        near = _lowest(large).selectExpr("explode(array(a, b)) AS a", "low AS b")
        links = cut_lineage(near.where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return links.selectExpr("a AS node", "b AS component").unionAll(
        links.selectExpr("b AS node", "b AS component").distinct())
