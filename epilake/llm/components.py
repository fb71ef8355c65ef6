"""Connected components of links between ids, in rounds of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.llm.common import stored


def _hang(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang neighbours on the smallest id next to them.

    With ``both_ways`` every id passes its smallest neighbour to its larger ones;
    otherwise an id and its smaller neighbours hang on the smallest of them.
    """
    down = links.select(F.col("low").alias("near"), F.col("high").alias("node"))
    if both_ways:
        sides = down.unionByName(links.select(F.col("high").alias("near"), F.col("low").alias("node")))
        least = sides.groupBy("node").agg(F.min("near").alias("m"))
        least = least.select("node", F.least("node", "m").alias("m"))
        new = sides.where("near > node").join(least, "node").select(F.col("m").alias("low"), F.col("near").alias("high"))
    else:
        least = down.groupBy("node").agg(F.min("near").alias("m"))
        new = (down.join(least, "node").select(F.col("m").alias("low"), F.col("near").alias("high"))
               .unionByName(least.select(F.col("m").alias("low"), F.col("node").alias("high"))))
    return new.where("low < high").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node``, ``component`` (smallest id reachable) for every linked id but that one.

    ``links`` has the columns low < high.  Each round shortens the paths to the smallest
    id, so the number of rounds grows with the logarithm of the longest path.  Every
    round is stored in the shared folder; no link is collected.
    """
    links, before = stored(links.select("low", "high").distinct(), "links"), None
    while True:
        size = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if tuple(size) == before or size[0] == 0:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = tuple(size)
        links = stored(_hang(_hang(links, True), False), "links")
