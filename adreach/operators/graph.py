"""Connected components, and those of the identity link graph.

``star_components`` finds components by alternating two star steps.  The
large step hangs every neighbour above a node from the node's smallest
neighbour, the small step does the same for the neighbours below it.  Both
keep the components and the rounds needed grow with the square of the
logarithm of the component size, not with the length of a chain.

In the identity graph, cookie links join a cookie to a person and membership
links join a household to a person, so two people are in one component
exactly when a chain of shared cookies and households connects them.  Each
group is a star around its smallest person: never are pairs of members formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreach.session import save


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    """``(node, low)`` with a table of its own, so a hub's rows can be split in the join that follows."""
    return save(edges.groupBy("node").agg(F.least("node", F.min("near")).alias("low")), "components")


def star_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``edges (a, b)``: the smallest node of each component.

    Rows with a NULL end and loops link nothing and are left out; repeated
    edges count once.  A node without a link to another has no row.
    """
    stars = save(edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
                 .distinct(), "components")
    mark = None
    while True:
        seen = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near"))).first()
        if seen == mark:
            return stars.select("node", F.col("near").alias("component")).unionByName(
                stars.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct())
        mark = seen
        both = stars.unionByName(stars.select(F.col("near").alias("node"), F.col("node").alias("near")))
        hung = (both.join(_smallest_neighbours(both), "node").where("near > node")
                .select(F.col("near").alias("node"), F.col("low").alias("near")).distinct())
        hung = save(hung, "components")
        lows = _smallest_neighbours(hung)
        moved = hung.join(lows, "node").where("near != low").select(F.col("near").alias("node"), F.col("low").alias("near"))
        stars = save(moved.unionByName(lows.select("node", F.col("low").alias("near"))).distinct(), "components")


def _group_stars(links: DataFrame, group: str) -> DataFrame:
    """Links from every member of a group (household or cookie) to the group's smallest member."""
    centres = save(links.groupBy(group).agg(F.min("individual_id").alias("b")), "components")
    return links.join(centres, group).select(F.col("individual_id").alias("a"), "b")


def person_components(hh_ind: DataFrame, cookie_ind: DataFrame) -> DataFrame:
    """``(individual_id, cluster_id)``: the smallest person id of each person's component."""
    households, cookies = hh_ind.select("hhid", "individual_id"), cookie_ind.select("cookie_id", "individual_id")
    people = households.select("individual_id").unionByName(cookies.select("individual_id")).distinct()
    found = star_components(_group_stars(households, "hhid").unionByName(_group_stars(cookies, "cookie_id")))
    return save(people.join(found, people.individual_id == found.node, "left")
                .select("individual_id", F.coalesce("component", "individual_id").alias("cluster_id")), "components")


def identity_clusters(hh_ind: DataFrame, cookie_ind: DataFrame) -> DataFrame:
    """Each person's component with its size in people, households and cookies."""
    members = person_components(hh_ind, cookie_ind)
    sizes_people = members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_individuals"))
    sizes_households = (
        hh_ind.select("individual_id", "hhid").join(members, "individual_id")
        .groupBy("cluster_id").agg(F.count_distinct("hhid").alias("cluster_households"))
    )
    sizes_cookies = (
        cookie_ind.select("individual_id", "cookie_id").join(members, "individual_id")
        .groupBy("cluster_id").agg(F.count_distinct("cookie_id").alias("cluster_cookies"))
    )
    zero = F.lit(0)
    return (
        members.join(sizes_people, "cluster_id")
        .join(sizes_households, "cluster_id", "left")
        .join(sizes_cookies, "cluster_id", "left")
        .select(
            "individual_id", "cluster_id",
            F.col("cluster_individuals").cast("long"),
            F.coalesce("cluster_households", zero).cast("long").alias("cluster_households"),
            F.coalesce("cluster_cookies", zero).cast("long").alias("cluster_cookies"),
        )
    )
