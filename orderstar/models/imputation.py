"""Impute missing order prices and ratings.

Both models train on orders before a cutoff date. Orders with a null target are returned with `kind`
"missing", and orders on or after the cutoff with `kind` "test", as a holdout set for evaluation.
Orders without a date are excluded. The result is empty if there is no training data.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.models.effects import EffectsModel, fit_effects
from orderstar.star.facts import join_dimension_labels
from orderstar.star.model import Star

MENU_ITEM = ("restaurant_id", "dish_id")
PRICE_FACTORS = (("city",), ("dish_id",), ("restaurant_id",), MENU_ITEM)
RATING_FACTORS = (("category_id",), ("restaurant_id",), ("dish_id",), MENU_ITEM)

# The range of positive prices that the star schema can store, and the valid rating range.
PRICE_RANGE = (0.01, 99_999_999.99)
RATING_RANGE = (1.0, 5.0)
# The rating model assumes this price for orders without a positive price.
TYPICAL_PRICE = 200


def predict_prices(star: Star, cutoff: date) -> DataFrame:
    """Predict order prices, returning (`order_id`, `kind`, `price_inr`, `predicted_price`).

    Price is modelled as the product of an inflation trend and factors for city, dish, restaurant
    and the restaurant-dish interaction. Only positive prices are valid labels.
    """
    star_with_dates = star.with_tables(
        fact_orders=join_dimension_labels(star, "full_date")
    )
    orders = join_dimension_labels(star_with_dates, "city", how="left").withColumns(
        {
            "kind": _assign_split("price_inr", F.col("price_inr") > 0, cutoff),
            "day": F.datediff("full_date", F.lit(cutoff)),
        }
    )
    model = fit_effects(
        orders.filter("kind = 'training'"), F.ln("price_inr"), "day", PRICE_FACTORS
    )
    price = _clip(F.exp("prediction"), *PRICE_RANGE).alias("predicted_price")
    return _predict_test_and_missing(orders, model).select(
        "order_id", "kind", "price_inr", price
    )


def predict_ratings(star: Star, cutoff: date) -> DataFrame:
    """Predict order ratings, returning (`order_id`, `kind`, `rating`, `predicted_rating`).

    Rating is modelled as the sum of effects for price, category, restaurant, dish and the
    restaurant-dish interaction. Only ratings from 1 to 5 are valid labels.
    """
    orders = join_dimension_labels(star, "full_date").withColumns(
        {
            "kind": _assign_split(
                "rating", F.col("rating").between(*RATING_RANGE), cutoff
            ),
            "price_level": F.zeroifnull(
                F.ln(F.col("price_inr").cast("double") / TYPICAL_PRICE)
            ),
        }
    )
    train_df = orders.filter("kind = 'training'")
    model = fit_effects(
        train_df, F.col("rating").cast("double"), "price_level", RATING_FACTORS
    )
    rating = _clip(F.col("prediction"), *RATING_RANGE).alias("predicted_rating")
    return _predict_test_and_missing(orders, model).select(
        "order_id", "kind", "rating", rating
    )


def _assign_split(target_col: str, is_valid: Column, cutoff: date) -> Column:
    split = F.when(F.col("full_date") < F.lit(cutoff), "training").otherwise("test")
    return F.when(F.isnull(target_col), "missing").when(is_valid, split)


def _predict_test_and_missing(
    orders: DataFrame, model: EffectsModel | None
) -> DataFrame:
    if model is None:
        return orders.filter(F.lit(False)).withColumn("prediction", F.lit(0.0))
    return model.predict(orders.filter("kind IN ('test', 'missing')"))


def _clip(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
