"""Detect duplicate restaurant listings by menu or name similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.aggregates import weighted_mode
from orderstar.functions.text import folded
from orderstar.operators.components import connected_components
from orderstar.operators.edit_blocks import one_edit_blocks
from orderstar.operators.joins import Lookup, join_lookups
from orderstar.operators.ranking import sort_by_score_desc
from orderstar.operators.set_similarity import find_similar_sets
from orderstar.schema import RESTAURANT
from orderstar.sources.scratch import materialize
from orderstar.star.model import Star
from orderstar.star.totals import count_orders_by


def menu_overlap_pairs(
    star: Star, min_overlap: float = 0.7, min_dishes: int = 5
) -> DataFrame:
    """Return all pairs of restaurant ids with near-identical menus, such as sister brands.

    A menu is the set of dish ids ever ordered; menus smaller than `min_dishes` are excluded.
    `overlap` is the Jaccard similarity of the two menus.
    """
    menus = (
        star.facts.select("restaurant_id", "dish_id").dropna().toDF("set_id", "item")
    )
    pairs = find_similar_sets(menus, min_overlap, min_dishes)
    return pairs.toDF("restaurant_a", "restaurant_b", "shared_dishes", "overlap")


def name_clusters(star: Star, min_length: int = 8) -> DataFrame:
    """Cluster restaurants by fuzzy name matching, using the smallest id as the cluster id.

    Normalized names of at least `min_length` characters are linked if their edit distance is at
    most 1, and each connected component is a cluster. Shorter names are not linked because they
    are too likely to match a different restaurant.
    """
    restaurants = star.members(RESTAURANT)
    names = restaurants.select("restaurant_id", folded("restaurant_name").alias("name"))
    name_blocks = one_edit_blocks(names.filter(F.length("name") >= min_length), "name")
    # Linking each name to one hub per block yields the same components as linking all pairs.
    hubs = (
        name_blocks.groupBy("block")
        .agg(F.min("restaurant_id").alias("hub"), F.count("*").alias("names"))
        .filter("names > 1")
    )
    links = join_lookups(name_blocks, Lookup(materialize(hubs), ["block"]))
    edges = links.select("restaurant_id", "hub").toDF("a", "b")
    clusters = connected_components(edges).withColumnRenamed("node", "restaurant_id")
    return restaurants.join(clusters, "restaurant_id", "left").select(
        "restaurant_id",
        "restaurant_name",
        F.coalesce("component", "restaurant_id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def top_merged_restaurants(star: Star, n: int = 10) -> DataFrame:
    """Return the top `n` restaurants by order count after merging misspelt listings.

    The name with the most orders is the canonical name. `misfiled_orders` counts orders under the
    other names, which a ranking by exact name would miss.
    """
    listings = name_clusters(star).join(
        count_orders_by(star, "restaurant_id"), "restaurant_id"
    )
    orders_by_name = listings.groupBy("cluster_id", "restaurant_name").agg(
        F.sum("total_orders").alias("orders")
    )
    merged = orders_by_name.groupBy("cluster_id").agg(
        weighted_mode("restaurant_name", "orders").alias("restaurant_name"),
        F.sum("orders").alias("total_orders"),
        (F.sum("orders") - F.max("orders")).alias("misfiled_orders"),
    )
    return sort_by_score_desc(merged, "total_orders", "cluster_id").limit(n)
