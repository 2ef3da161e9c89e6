"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privlake.session import checkpointed


def _fingerprint(links: DataFrame) -> tuple[int, int]:
    """Count and order-free sum of the rows, to see whether a step changed them."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node that
    is not itself the smallest of its component.

    ``links`` has two long columns, ``high`` and ``low``.  Each round hangs
    every node's neighbours on its smallest neighbour, first the larger ones,
    then all; it ends when nothing moves, after a number of rounds that grows
    with the logarithm of the longest chain.  Neighbour lists are never
    gathered: a node needs only the smallest one, an aggregate.  Each round is
    checkpointed, so a lost executor costs one round at most.  Self-links are
    ignored; an empty table gives an empty result."""
    links = checkpointed(links.where("high != low")
                         .select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"))
                         .distinct())
    state = _fingerprint(links)
    while state[0]:
        both = links.unionAll(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
        stars = (both.where("low > high").join(smallest, "high")
                 .select(F.col("low").alias("high"), F.col("root").alias("low")).distinct())
        smallest = stars.groupBy("high").agg(F.min("low").alias("root"))
        links = checkpointed(stars.join(smallest, "high").where("low != root")
                             .select(F.col("low").alias("high"), F.col("root").alias("low"))
                             .unionAll(smallest.select("high", F.col("root").alias("low"))).distinct())
        before, state = state, _fingerprint(links)
        if state == before:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
