"""Predict a menu category from the dish name to impute missing order categories.

The model is a decision list (Yarowsky, ACL 1994): each word maps to its most frequent category,
and a name is classified by its most reliable word. The model is stored as a table with one row per
word, so neither the vocabulary nor the set of categories has to fit on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.aggregates import weighted_mode
from orderstar.functions.text import folded, is_blank, without_accents, words
from orderstar.operators.joins import Lookup, join_lookups
from orderstar.operators.numbering import add_sequential_ids
from orderstar.quality.spellings import select_canonical_spellings
from orderstar.sources.scratch import materialize

HOLDOUT_FOLDS = 5
# Smoothing term added to each word's dish count, so a word seen once does not get full confidence.
PRIOR_DISHES = 3


def suggest_categories(orders: DataFrame) -> DataFrame:
    """(`dish_name`, `known_category`, `held_out`, `suggested_category`) per folded dish name.

    `known_category` is the dish's commonest non-blank one. A random fifth of the dishes that have
    one is held out of training, so comparing the two columns there measures the accuracy.
    """
    dishes = _known_categories(orders)
    labeled = F.isnotnull("known_category")
    shuffled = add_sequential_ids(
        dishes, "draw", [~labeled, F.xxhash64("dish_name"), "dish_name"]
    )
    held_out = labeled & (F.col("draw") % HOLDOUT_FOLDS == 0)
    dishes = materialize(
        shuffled.select("dish_name", "known_category", held_out.alias("held_out"))
    )

    training = dishes.filter(labeled & ~F.col("held_out"))
    rules = Lookup(materialize(_fit_word_rules(training)), ["word"])
    category_counts = training.groupBy("known_category").count()
    mode_category = category_counts.agg(weighted_mode("known_category", "count"))
    best_rule = weighted_mode("category", "reliability")
    return (
        join_lookups(_explode_words(dishes), rules, how="left")
        .groupBy(*dishes.columns)
        .agg(best_rule.alias("suggested_category"))
        .withColumn(
            "suggested_category",
            F.coalesce("suggested_category", mode_category.scalar()),
        )
    )


def repair_categories(orders: DataFrame) -> DataFrame:
    """Impute null or blank categories for orders that have a dish name.

    `repaired_from` is "same_dish" if the category came from other orders of the dish, "dish_name"
    if the model predicted it, and null for unchanged rows. Rebuilding from the result keeps orders
    that would otherwise be rejected. Imputed categories use their canonical spelling, so imputation
    does not change which spelling is canonical.
    """
    counts = orders.groupBy("category").agg(F.count("*").alias("row_count"))
    spellings = Lookup(
        materialize(select_canonical_spellings(counts, "category")), ["family"]
    )
    dishes = suggest_categories(orders).withColumnRenamed("dish_name", "dish")
    dishes = dishes.withColumn(
        "family", F.coalesce("known_category", "suggested_category")
    )
    dishes = join_lookups(dishes, spellings, how="left")
    is_missing = F.isnull("category") | is_blank("category")
    uncategorized = orders.filter(is_missing).withColumn("dish", folded("dish_name"))
    source = F.when(F.isnotnull("known_category"), "same_dish").when(
        F.isnotnull("suggested_category"), "dish_name"
    )
    repaired = (
        join_lookups(uncategorized, Lookup(materialize(dishes), ["dish"]), how="left")
        .withColumn("category", F.coalesce("canonical", "category"))
        .select(*orders.columns, source.alias("repaired_from"))
    )
    return repaired.unionByName(orders.filter(~is_missing), allowMissingColumns=True)


def _known_categories(orders: DataFrame) -> DataFrame:
    pair_counts = orders.groupBy(
        folded("dish_name").alias("dish_name"),
        F.nullif(folded("category"), F.lit("")).alias("category"),
    ).count()
    named = pair_counts.filter("dish_name != ''")
    return named.groupBy("dish_name").agg(
        weighted_mode("category", "count").alias("known_category")
    )


def _fit_word_rules(training: DataFrame) -> DataFrame:
    pair_counts = _explode_words(training).groupBy("word", "known_category").count()
    return pair_counts.groupBy("word").agg(
        weighted_mode("known_category", "count").alias("category"),
        (F.max("count") / (F.sum("count") + PRIOR_DISHES)).alias("reliability"),
    )


def _explode_words(dishes: DataFrame) -> DataFrame:
    distinct_words = F.array_distinct(words(without_accents("dish_name")))
    return dishes.withColumn("word", F.explode_outer(distinct_words))
