"""Connected components of members that share links.

Each round contracts members into a neighbour chosen by hash. The number of rounds is logarithmic in the
component size, regardless of its diameter. Each link is aggregated to a single representative member and is never
expanded into pairwise edges.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.skew import join_lookup, with_group_totals
from tallyworks.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return each member's component as `group_id` (its smallest member) and `group_size`.

    The input has `member` and `link` columns. Null links do not connect members.
    """
    links = materialize(links.select("member", "link").distinct(), "links")
    members = links.select("member").distinct()

    root_mappings = []
    active_links = links.where(F.col("link").isNotNull())
    for seed in count():
        contracted = materialize(_contract_edges(active_links, seed), "contraction")
        if contracted.isEmpty():
            break
        root_mappings.append(contracted.select("member", "root").distinct())
        active_links = contracted.select(
            F.col("root").alias("member"), "link"
        ).distinct()

    if not root_mappings:
        return members.withColumns(
            {"group_id": F.col("member"), "group_size": F.lit(1).cast("bigint")}
        )
    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        final_roots = roots.select(
            F.col("member").alias("root"), F.col("root").alias("final_root")
        )
        joined = join_lookup(
            mapping, final_roots, ["root"], spread="member", how="left"
        )
        roots = joined.select("member", F.coalesce("final_root", "root").alias("root"))

    roots = materialize(roots, "roots").withColumn("one", F.lit(1))
    components = with_group_totals(
        roots, ["root"], "member", group_id=(F.min, "member"), group_size=(F.sum, "one")
    )
    return members.join(components, "member", "left").select(
        "member",
        F.coalesce("group_id", "member").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _contract_edges(links: DataFrame, seed: int) -> DataFrame:
    """Return links that still connect distinct members, relabelled by representative, with each member's new `root`."""
    ranked = links.withColumn(
        "rank", F.struct(F.xxhash64("member", F.lit(seed)).alias("lot"), "member")
    )
    with_leaders = with_group_totals(
        ranked, ["link"], "member", leader=(F.min, "rank"), last=(F.max, "rank")
    )
    shared_links = (
        with_leaders.where(F.col("leader") != F.col("last"))
        .select("member", "leader")
        .distinct()
    )
    with_roots = with_group_totals(
        shared_links, ["member"], "leader", root=(F.min, "leader")
    )
    return with_roots.select(
        "member",
        F.col("leader.member").alias("link"),
        F.col("root.member").alias("root"),
    )
