"""Connected components of ids that are linked directly or transitively by link rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.operators.skew import find_hot_keys, lookup_join, skew_join
from tableaudit.sources.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with the lowest node in its component, given a two-column edge list without self-loops.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and a path of length n takes about log2(n) iterations.
    """
    ordered_df = edges_df.select(
        F.greatest(*edges_df.columns).alias("high"),
        F.least(*edges_df.columns).alias("low"),
    )
    stars_df = materialize(ordered_df.distinct(), "component-edges")
    while not _has_converged(stars_df):
        stars_df = materialize(_contract_edges(stars_df), "component-edges")
    leaves_df = stars_df.toDF("node", "component")
    return leaves_df.union(leaves_df.select("component", "component").distinct())


def _unpivot_endpoints(edges_df: DataFrame) -> DataFrame:
    return edges_df.unpivot([], ["high", "low"], "end", "node")


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every component is a star centred on its lowest node, i.e. every high endpoint has degree 1."""
    grouped_by_node = _unpivot_endpoints(edges_df).groupBy("node")
    is_unconverged = F.bool_or(F.col("end") == "high") & (F.count("*") > 1)
    return (
        grouped_by_node.agg(is_unconverged.alias("tangled")).filter("tangled").isEmpty()
    )


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    hot_keys = find_hot_keys(_unpivot_endpoints(edges_df), "node")
    # Large-star: connect each node's higher neighbours to the minimum of its neighbourhood.
    lower_neighbour_df = edges_df.groupBy("high").agg(F.min("low")).toDF("low", "lower")
    large_star_df = skew_join(
        edges_df, lower_neighbour_df, "low", "left", hot_keys
    ).select("high", F.coalesce("lower", "low").alias("low"))
    # Small-star: connect each node and its lower neighbours to the lowest of them.
    min_neighbour_df = large_star_df.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = skew_join(large_star_df, min_neighbour_df, "high", left_hot=hot_keys)
    return joined_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def find_ambiguous_link_groups(links_df: DataFrame) -> DataFrame:
    """Find connected groups of linked live and archive ids that contain more than two ids.

    Each live id is mapped to its lowest archive id (``anchor``). Only live ids with multiple archive ids then
    produce edges, so valid one-to-one pairs, which are the vast majority, skip the iterative step.
    """
    non_null_df = links_df.dropna(subset=["set_id", "exp_set_id"])
    live_ids_df = materialize(
        non_null_df.groupBy("set_id").agg(
            F.min("exp_set_id").alias("anchor"),
            (F.min("exp_set_id") < F.max("exp_set_id")).alias("is_fork"),
            F.count("*").alias("n_links"),
        ),
        "link-anchors",
    )
    one_to_many_ids_df = live_ids_df.filter("is_fork").select("set_id", "anchor")
    one_to_many_links_df = lookup_join(
        non_null_df.select("set_id", "exp_set_id"), one_to_many_ids_df, "set_id"
    )
    edges_df = one_to_many_links_df.select("anchor", "exp_set_id").filter(
        F.col("anchor") != F.col("exp_set_id")
    )

    anchors_df = live_ids_df.groupBy(F.col("anchor").alias("node")).agg(
        F.min("set_id").alias("min_set_id"),
        F.count("*").alias("n_live_ids"),
        F.sum("n_links").alias("n_links"),
    )
    return (
        anchors_df.join(connected_components(edges_df), "node", "full")
        .filter(F.col("component").isNotNull() | (F.col("n_live_ids") > 1))
        .groupBy(F.coalesce("component", "node").alias("min_exp_set_id"))
        .agg(
            F.min("min_set_id").alias("min_set_id"),
            F.sum("n_live_ids").alias("n_live_ids"),
            F.count("*").alias("n_archive_ids"),
            F.sum("n_links").alias("n_links"),
        )
    )
