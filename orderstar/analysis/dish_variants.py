"""Entity resolution for dish name variants.

Two names match if they have the same words, in any order, before "with" and the same words after
it. Case, accents, brackets and punctuation are ignored. A word is removed or corrected only under
these rules:

- Portion descriptions, such as "(Half)" or "500 g", are matched by regex.
- A brand prefix is a word that almost always appears first and precedes a word that also follows
  many other such prefixes, like "Udupi" and "Zaika" before "Masala".
- A misspelling is a rare word one edit from a frequent word, provided the corrected name exists.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions.aggregates import weighted_mode
from orderstar.functions.text import without_accents, words
from orderstar.operators.edit_blocks import one_edit_blocks
from orderstar.operators.joins import Lookup, join_lookups
from orderstar.operators.partitioning import repartition_by_hash
from orderstar.operators.ranking import top_n_per_group
from orderstar.schema import DISH
from orderstar.sources.scratch import materialize
from orderstar.star.model import Star
from orderstar.star.totals import count_orders_by

# Patterns that match a quantity, size or packaging description in a dish name.
PORTION_PATTERNS = (
    r"\b(serves|pack of)\s*\d+",
    r'\b\d+(\.\d+)?\s*("|(inch|pcs?|pieces?|gm?|kg|ml|l)\b)',
    r"\b(quarter|half|full|mini|small|regular|medium|large|jumbo)(\s+(plate|pack|size))?\b",
    r"\b(family|party|value)\s+pack\b",
    r"\bboxed\b",
)
# Common ingredients, flavours and styles. Never removed or corrected, even if rare in the data.
FOOD_WORDS = """
    almond aloo apple baked banana beef butter butterscotch caramel chana cheese chicken chilli
    chocolate coconut coffee cold corn crab curd dal egg fish fried fries garlic ghee ginger gobi
    grilled hot jeera kadai keema lamb lemon malai mango masala mushroom mutton onion orange palak
    paneer pineapple pista plain pork potato prawn rava roasted salted schezwan spicy steamed
    strawberry sweet tandoori tofu tomato vanilla veg
""".split()
# Minimum distinct prefixes and dishes needed to treat a word as the start of a dish name.
MIN_BRAND_PREFIXES = 10
MIN_DISHES = 5
# Maximum fraction of a brand prefix's occurrences that may be outside the first position.
MAX_NON_PREFIX_SHARE = 0.02
# Occurrences a correction needs for each occurrence of the original word beyond the first.
CORRECTION_FACTOR = 10
MIN_CORRECTION_LENGTH = 3


def match_dish_variants(star: Star) -> DataFrame:
    """Return each dish with its variant group and the order counts of both.

    Rank by `group_orders` to count all variants of a dish together. See `group_variants`.
    """
    dishes = group_variants(star.members(DISH), "dish_id")
    dish_orders = dishes.join(
        count_orders_by(star, "dish_id"), "dish_id", "left"
    ).fillna({"total_orders": 0})
    dish_orders = materialize(dish_orders)
    groups = dish_orders.groupBy("group_id").agg(
        F.sum("total_orders").alias("group_orders")
    )
    return join_lookups(dish_orders, Lookup(groups, ["group_id"], dish_orders)).select(
        "dish_id",
        "dish_name",
        "total_orders",
        "group_id",
        "group_name",
        "group_size",
        "group_orders",
    )


def group_variants(entries: DataFrame, id_column: str) -> DataFrame:
    """Return each entry's id and `dish_name` with its `group_id`, `group_name` and `group_size`.

    A group uses its smallest id and its most frequent normalized name. An entry whose name has no
    words forms a singleton group with a null name.
    """
    normalized_text = F.regexp_replace(
        without_accents(F.lower("dish_name")), r"[\s\p{Z}]+", " "
    )
    title = F.array_join(
        words(F.regexp_replace(normalized_text, "|".join(PORTION_PATTERNS), " ")), " "
    )
    entry_titles = materialize(
        repartition_by_hash(entries.select(id_column, "dish_name")).withColumn(
            "title", title
        )
    )
    title_counts = materialize(
        entry_titles.filter("title != ''").groupBy("title").count()
    )

    dish_lookup = Lookup(
        _normalize_dish_titles(title_counts),
        ["title"],
        derived_from=entry_titles,
        key_counts=title_counts,
    )
    normalized_entries = materialize(
        join_lookups(entry_titles, dish_lookup, how="left")
    )
    variant_counts = normalized_entries.groupBy("dish", "name").agg(
        F.min(id_column).alias("first_id"), F.count("*").alias("count")
    )
    groups = variant_counts.groupBy("dish").agg(
        F.min("first_id").alias("group_id"),
        weighted_mode("name", "count").alias("group_name"),
        F.sum("count").alias("group_size"),
    )
    return join_lookups(
        normalized_entries, Lookup(groups, ["dish"], normalized_entries), how="left"
    ).select(
        id_column,
        "dish_name",
        F.coalesce("group_id", id_column).alias("group_id"),
        "group_name",
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _normalize_dish_titles(title_counts: DataFrame) -> DataFrame:
    """Map each `title` to its normalized `name` and `dish` key."""
    tokens = title_counts.select(
        "count", F.posexplode(F.split("title", " ")).alias("place", "word")
    )
    vocabulary = tokens.groupBy("word").agg(
        F.sum("count").alias("uses"),
        F.sum(F.expr("if(place > 0, count, 0)")).alias("inner_uses"),
    )
    vocabulary = materialize(vocabulary)
    correction_candidates = materialize(_find_correction_candidates(vocabulary))

    split_titles = title_counts.withColumns(
        {
            "word": F.substring_index("title", " ", 1),
            "rest": F.regexp_extract("title", " (.*)", 1),
        }
    )
    brand_lookup = Lookup(
        materialize(
            _find_brand_prefixes(split_titles, vocabulary, correction_candidates)
        ),
        ["word"],
    )
    has_brand_prefix = F.col("is_house") & _is_dish_name("rest", 1)
    name = F.when(has_brand_prefix, F.col("rest")).otherwise(F.col("title"))
    names = join_lookups(split_titles, brand_lookup, how="left").select(
        "title", "count", name.alias("name")
    )
    return _apply_spelling_corrections(materialize(names), correction_candidates)


def _find_brand_prefixes(
    split_titles: DataFrame, vocabulary: DataFrame, correction_candidates: DataFrame
) -> DataFrame:
    """Find brand prefixes, leaving possibly misspelt food words for spelling correction."""
    prefix_candidates = vocabulary.filter(
        _is_prefix_only() & ~F.col("word").isin(FOOD_WORDS)
    ).select("word")
    prefix_candidates = prefix_candidates.join(
        correction_candidates.filter("resembles_food"), "word", "left_anti"
    )
    prefixed_titles = split_titles.filter(_is_dish_name("rest", 2))
    prefixed_titles = join_lookups(
        prefixed_titles, Lookup(prefix_candidates, ["word"], derived_from=vocabulary)
    )
    prefixed_titles = materialize(
        prefixed_titles.withColumn("opener", F.substring_index("rest", " ", 1))
    )
    dish_start_words = prefixed_titles.groupBy("opener").agg(
        F.count_distinct("word").alias("houses"),
        F.count_distinct("rest").alias("dishes"),
    )
    dish_start_words = dish_start_words.filter(
        (F.col("houses") >= MIN_BRAND_PREFIXES) & (F.col("dishes") >= MIN_DISHES)
    )
    branded_titles = join_lookups(
        prefixed_titles,
        Lookup(dish_start_words, ["opener"], derived_from=prefixed_titles),
    )
    return branded_titles.select("word", F.lit(True).alias("is_house")).distinct()


def _find_correction_candidates(vocabulary: DataFrame) -> DataFrame:
    """Map each possibly misspelt `word` to `corrections`: far more frequent words one edit away."""
    word_blocks = one_edit_blocks(
        vocabulary.filter(~F.col("word").rlike(r"\d")), "word"
    )
    frequent_words = word_blocks.filter(
        (F.length("word") >= MIN_CORRECTION_LENGTH) & (F.col("uses") > 1)
    )
    frequent_words = top_n_per_group(
        frequent_words, ["block"], "uses", "word", 3
    ).select(
        "block",
        F.col("word").alias("correction"),
        F.col("uses").alias("correct_uses"),
        (~_is_prefix_only() | F.col("word").isin(FOOD_WORDS)).alias("is_food"),
    )
    # Force a sort-merge join to avoid a broadcast: Spark's size estimate ignores the exploded rows.
    return (
        word_blocks.filter(~F.col("word").isin(FOOD_WORDS))
        .join(frequent_words.hint("merge"), "block")
        .filter(F.col("correct_uses") >= (F.col("uses") - 1) * CORRECTION_FACTOR + 2)
        .groupBy("word")
        .agg(
            F.collect_set("correction").alias("corrections"),
            F.bool_or("is_food").alias("resembles_food"),
        )
    )


def _apply_spelling_corrections(
    names: DataFrame, correction_candidates: DataFrame
) -> DataFrame:
    """Apply the single-word correction that yields the most frequent existing dish, if any."""
    name_words = F.split("name", " ")
    tokens = names.select(
        "title", "name", F.posexplode(name_words).alias("place", "word")
    )
    correctable_tokens = join_lookups(tokens, Lookup(correction_candidates, ["word"]))
    corrected_words = F.transform(
        name_words,
        lambda word, i: F.when(i == F.col("place"), F.col("correction")).otherwise(
            word
        ),
    )
    candidate_names = (
        correctable_tokens.withColumn("correction", F.explode("corrections"))
        .select("title", F.array_join(corrected_words, " ").alias("mended"))
        .withColumn("dish", _dish_key("mended"))
    )
    dish_counts = names.groupBy(_dish_key("name").alias("dish")).agg(
        F.sum("count").alias("uses")
    )
    matches = join_lookups(
        materialize(candidate_names), Lookup(dish_counts, ["dish"], derived_from=names)
    )
    best_matches = matches.groupBy("title").agg(
        weighted_mode("mended", "uses").alias("mended")
    )
    corrected_names = names.join(best_matches, "title", "left").withColumn(
        "name", F.coalesce("mended", "name")
    )
    return corrected_names.select("title", "name", _dish_key("name").alias("dish"))


def _dish_key(name_column: str) -> Column:
    """Build a match key by sorting the words on each side of the first "with"."""
    parts = F.split(name_column, " with ", 2)
    sorted_parts = F.transform(
        parts, lambda part: F.array_join(F.sort_array(F.split(part, " ")), " ")
    )
    return F.array_join(sorted_parts, " + ")


def _is_dish_name(name_column: str, min_words: int) -> Column:
    return F.col(name_column).rlike(rf"^((?!with\b)\S+( |$)){{{min_words}}}")


def _is_prefix_only() -> Column:
    return F.col("inner_uses") <= MAX_NON_PREFIX_SHARE * F.col("uses")
