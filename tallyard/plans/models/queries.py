"""Queries that train and apply models on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.plans.analytics.queries import client_spend
from tallyard.plans.models import forecast, prices, segments
from tallyard.sources.tables import read_table
from tallyard.workspace import new_output_folder


def estimate_repair_prices(
    spark: SparkSession, data_dir: str, train_before: str = "2024-07-01"
) -> DataFrame:
    """Train on priced tasks dated before ``train_before`` and predict prices for all others."""
    tasks = prices.with_price(read_table(spark, data_dir, "task_rows"))
    is_training = prices.is_priced_before(train_before)
    model = prices.train(
        tasks.filter(is_training), new_output_folder(spark, "price-model")
    )
    return prices.predict_prices(tasks.filter(~is_training), model).select(
        "row_no", "price", "estimate"
    )


def forecast_indicators(
    spark: SparkSession, data_dir: str, year: int = 2005
) -> DataFrame:
    """Return a year of forecasts and actuals for every series with sufficient history."""
    return forecast.forecast_year(read_table(spark, data_dir, "indicator_facts"), year)


def segment_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients that have tasks into five segments."""
    return segments.segment_clients(client_spend(spark, data_dir))
