"""Tests for grouping dish name variants. The names are synthetic, and some are deliberately misspelt."""

from itertools import combinations

import pytest

from orderstar.analysis import queries
from orderstar.analysis.dish_variants import group_variants, match_dish_variants
from orderstar.schema import DISH
from orderstar.sources.datasets import menu_listings, read_stored_star
from tests.builders import fact, make_dataframe, make_star
from tests.comparison import collect_rows, collect_sorted_rows

# Each line lists the name variants of one dish. The matching rules were designed for these cases.
KNOWN_CASES = """
Paneer Biryani | Nawabi PANEER BIRYANI (Half) | Paneer Biriyani [Serves 2, Boxed] | Biryani, Paneer
Paneer Biryani 500 g with Raita, with Salan | Paneer Biryani with Salan, with Raita
Biryani (Chicken) | Chicken Biryani | Zaika Chicken Biryani 🌶 | Chicken Biryni Full
Biryani (Veg)
Corn Crêpe 9" | Corn Crêpe | Large Corn Crepe
Paneer Butter Masala | Udupi Paneer Butter Masala
Chicken Butter Masala
Chicken 65 | Chicken 65 - 6 pcs
Poha | poha (mini)
Chocolate Ice Cream
Vanilla Ice Cream
Rice with Dal
Dal with Rice
Rice with Chicken Curry
Masala Dosa | Masala Dosa Family Pack
Veg Fried Rice
Veg Fries
"""
# Holdout set in the same format, not used to choose the rules or tune their thresholds.
UNSEEN_MENU = """
Mutton Rogan Josh | Mutton Rogan Josh (Full) | Kashmira Mutton Rogan Josh | Muton Rogan Josh
Dal Makhani | DAL MAKHANI 300 ml | Dal Makhni | Makhani Dal | Punjabia Dal Makhani
Dal Tadka | Dal Tadka - Half Plate | Tadka (Dal)
Aloo Paratha | Aloo Paratha (2 pcs) | Alu Paratha | Sharmaji Aloo Paratha | Aloo Parantha
Aloo Paratha with Butter | Aloo Paratha (2 Pieces) with Butter
Chole Bhature | Chole Bhature Regular | Sitaram Chole Bhature | Chhole Bhature
Rava Idli | Idli (Rava) | Rava Idli [4 pcs]
Mysore Bonda | mysore bonda
Mysore Pak | Mysore Pak 250 g
Gulab Jamun | Gulab Jamun - Pack of 6 | Gulab Jamoon
Kala Jamun | Kala Jamun 1 kg
Cold Coffee | Cold Coffee (Large) | Coffee - Cold
Filter Coffee | Filter Cofee
Egg Bhurji | Egg Burji | Anandas Egg Bhurji
Paneer Bhurji | Paner Bhurji | Bhurji (Paneer) Half
Margherita Pizza | Margherita Pizza 12 inch | Pizza Margherita (Medium) | Margarita Pizza
Farmhouse Pizza | Farmhouse Pizza 7"
Fish Moilee | Malabaris Fish Moilee | Fish Moilée
Sweet Lassi | Lassi (Sweet) 500 ml
Salted Lassi | Lassi - Salted
"""


def get_pairs_within_groups(groups) -> set[frozenset]:
    return {frozenset(pair) for names in groups for pair in combinations(names, 2)}


@pytest.fixture(scope="module")
def found_and_true_pairs(spark, sample_dir):
    """Return a function that gives the predicted and true matching pairs for a labelled menu.

    The labelled names are grouped together with the sample dataset's listings.
    """
    menus = {
        menu: [line.split(" | ") for line in menu.strip().splitlines()]
        for menu in (KNOWN_CASES, UNSEEN_MENU)
    }
    names = [
        name for dishes in menus.values() for variants in dishes for name in variants
    ]
    labelled_df = make_dataframe(
        spark, "listing_id bigint, dish_name string", enumerate(names, -len(names))
    )
    grouped_df = group_variants(
        menu_listings(spark, sample_dir).union(labelled_df), "listing_id"
    )
    group_by_name = dict(
        collect_rows(
            grouped_df.filter("listing_id < 0").select("dish_name", "group_name")
        )
    )

    def get_predicted_and_true_pairs(menu: str) -> tuple[set, set]:
        all_pairs = get_pairs_within_groups([sum(menus[menu], [])])
        predicted_pairs = {
            pair
            for pair in all_pairs
            if len({group_by_name[name] for name in pair}) == 1
        }
        return predicted_pairs, get_pairs_within_groups(menus[menu])

    assert group_by_name["Veg Fried Rice"] == "veg fried rice"
    return get_predicted_and_true_pairs


def test_groups_variants_and_separates_distinct_dishes(found_and_true_pairs):
    predicted_pairs, true_pairs = found_and_true_pairs(KNOWN_CASES)
    assert predicted_pairs == true_pairs


def test_precision_and_recall_on_unseen_menu(found_and_true_pairs):
    predicted_pairs, true_pairs = found_and_true_pairs(UNSEEN_MENU)
    assert len(predicted_pairs & true_pairs) / len(predicted_pairs) >= 0.95
    assert len(predicted_pairs & true_pairs) / len(true_pairs) >= 0.7


def test_every_listing_is_in_exactly_one_group(spark, data_dir):
    listings_df = menu_listings(spark, data_dir)
    result = queries.match_menu_listings(spark, data_dir).toArrow()
    assert collect_sorted_rows(
        result.select(listings_df.columns)
    ) == collect_sorted_rows(listings_df)
    group_sizes = set(collect_rows(result.select(["group_id", "group_size"])))
    assert sum(size for _, size in group_sizes) == result.num_rows


def test_sums_orders_per_group_and_does_not_group_unnamed_dishes(spark):
    dishes = list(enumerate(["Poha (Half)", "POHA", "Poha", None, "", "🌶"], 1))
    facts = [
        fact(order_id, dish_id=dish_id)
        for order_id, dish_id in enumerate([1, 2, 2, 4, None, 99])
    ]
    result_df = match_dish_variants(make_star(spark, facts, dim_dish=dishes)).drop(
        "dish_name"
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 1, "poha", 3, 3),
        (2, 2, 1, "poha", 3, 3),
        (3, 0, 1, "poha", 3, 3),
        (4, 1, 4, None, 1, 1),
        (5, 0, 5, None, 1, 0),
        (6, 0, 6, None, 1, 0),
    ]


def test_every_dish_and_order_is_in_exactly_one_group(spark, data_dir):
    star = read_stored_star(spark, data_dir)
    dishes_df = star.members(DISH)
    result_df = queries.match_dish_variants(spark, data_dir)
    assert collect_sorted_rows(
        result_df.select(dishes_df.columns)
    ) == collect_sorted_rows(dishes_df)
    groups = set(
        collect_rows(result_df.select("group_id", "group_size", "group_orders"))
    )
    assert sum(size for _, size, _ in groups) == dishes_df.count()
    assert (
        sum(order_count for _, _, order_count in groups)
        == star.facts.join(dishes_df, "dish_id").count()
    )
