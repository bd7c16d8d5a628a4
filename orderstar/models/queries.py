"""Run the models on a dataset directory whose stored star schema runs through the end of 2023."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderstar.models import categories, forecast, imputation, segments
from orderstar.sources.datasets import raw_orders, read_stored_star

# Start dates of the holdout periods used to evaluate the models.
LAST_QUARTER = date(2023, 10, 1)
LAST_FOUR_WEEKS = date(2023, 12, 4)


def predict_order_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices for orders with a null price and for orders in the last quarter."""
    return imputation.predict_prices(read_stored_star(spark, data_dir), LAST_QUARTER)


def predict_order_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for orders with a null rating and for orders in the last quarter."""
    return imputation.predict_ratings(read_stored_star(spark, data_dir), LAST_QUARTER)


def suggest_dish_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each dish in the raw orders, based on its name."""
    return categories.suggest_categories(raw_orders(spark, data_dir))


def repair_order_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null or blank categories in the raw orders and return only the repaired rows."""
    repaired = categories.repair_categories(raw_orders(spark, data_dir))
    return repaired.filter("repaired_from IS NOT NULL")


def forecast_city_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily order counts per city for the last four weeks."""
    return forecast.forecast_city_orders(
        read_stored_star(spark, data_dir), LAST_FOUR_WEEKS
    )


def restaurant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster restaurants into five segments by order volume, price level and rating."""
    return segments.restaurant_segments(read_stored_star(spark, data_dir))
