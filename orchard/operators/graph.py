"""Graphs given as rows: connected components of links, and influence in teams."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.session import checkpoint


def components(links: DataFrame) -> DataFrame:
    """Labels every node of `links` (columns a, b) with the smallest node that
    it reaches: columns node, root.

    Links are rewired in turns: nodes send their larger neighbours, then their
    smaller ones, to the smallest node they know (Kiveris et al., 2014). Long
    chains shrink by half each time, and no step needs the rows of one node in
    one task beyond a minimum. A link of a node to itself adds the node alone.
    """
    links = edges = checkpoint(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        # larger neighbours (and the node itself) go to the smallest neighbour
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        # smaller neighbours go to the smallest of them
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
                                              .alias("a"), F.col("m").alias("b"))
        edges = checkpoint(small.distinct())
        new = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.count_if(F.col("a") == F.col("b"))).first()
        if new == state:
            break
        state = new
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    roots = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    return nodes.join(roots, "node", "left").select("node", F.least("node", "root").alias("root"))


def team_influence(teams: DataFrame, damping: float = 0.85, tolerance: float = 1e-13, most_steps: int = 200) -> DataFrame:
    """Ranks members by how they are connected through the teams they share.

    ``teams`` holds a row for each team, with its distinct ``members`` (array)
    and how often it ``times`` met.  Two members are linked by the number of
    times that a team had both.  A score is passed on along these links in
    proportion, all but a share of 1 - ``damping``, which everyone gets alike, as
    is what members without a partner would pass on.

    Returns member, its number of teams ``n`` and its ``score``; all scores add
    up to 1.  Pairs of members are never made: what a member receives from a
    team is the team's sum less its own part.  The links are symmetric, so that
    conjugate gradients find the scores in a few dozen steps."""
    size = F.size("members")
    links = checkpoint(teams.select(F.xxhash64("members").alias("team"), F.explode("members").alias("member"), "times",
                                    (F.col("times") * (size - 1)).alias("partners")))
    people = links.groupBy("member").agg(F.sum("times").alias("n"), F.sum("partners").alias("w"))
    everyone, alone = people.agg(F.count("*"), F.count_if(F.col("w") == 0)).first()
    if not everyone:
        return people.select("member", "n", F.lit(0.0).alias("score"))
    base = (1 - damping) / (everyone - damping * alone)
    root = F.sqrt("w")
    # solves (1 - damping * S) z = base / root for z = score / root, S being the scaled links
    state = checkpoint(people.filter("w > 0").select("member", "n", "w", F.lit(0.0).alias("z"), (base / root).alias("rest"),
                                                     (base / root).alias("way")))
    start = left = state.agg(F.sum(F.col("rest") * F.col("rest"))).first()[0] or 0.0
    for _ in range(most_steps):
        if left <= tolerance * tolerance * start:
            break
        sent = links.join(state.select("member", (F.col("way") / root).alias("sent")), "member")
        sums = sent.groupBy("team").agg(F.sum("sent").alias("sum"))
        got = links.join(sums, "team").groupBy("member").agg(F.sum(F.col("times") * F.col("sum")).alias("got"))
        received = (F.col("got") - F.col("n") * F.col("way") / root) / root
        state = checkpoint(state.join(got, "member").select("member", "n", "w", "z", "rest", "way",
                                                            (F.col("way") - damping * received).alias("image")))
        curve, along, square, left = state.agg(
            *(F.sum(F.col(a) * F.col(b)) for a, b in (("way", "image"), ("rest", "image"), ("image", "image"), ("rest", "rest")))).first()
        step = left / curve
        after = max(left - 2 * step * along + step * step * square, 0.0)
        rest = F.col("rest") - step * F.col("image")
        state = state.select("member", "n", "w", (F.col("z") + step * F.col("way")).alias("z"), rest.alias("rest"),
                             (rest + after / left * F.col("way")).alias("way"))
        left = after
    linked = state.select("member", "n", (F.col("z") * root).alias("score"))
    return linked.union(people.filter("w = 0").select("member", "n", F.lit(base).alias("score")))
