"""Approximate aggregates from fixed-size sketches, mergeable across tasks at any group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.dates import sheet_month
from tallyard.functions.numbers import all_digits_price

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# A KLL sketch of this size has a rank error of about 0.15%.
_KLL_SIZE = 2_000

PRICE_QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}


def monthly_car_sketches(tasks: DataFrame) -> DataFrame:
    """Compute the task count and a HyperLogLog sketch of VINs per manufacturer and month."""
    return (
        tasks.dropna(subset=["manufacturer", "vin"])
        .groupBy("manufacturer", sheet_month("sheet_name").alias("month"))
        .agg(
            F.count("*").alias("task_count"),
            # Hash the VIN first, because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("vin"), _HLL_BITS).alias("cars"),
        )
    )


def estimate_cars_per_month(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct car count from each monthly sketch."""
    return sketches.select(
        "manufacturer",
        "month",
        "task_count",
        F.hll_sketch_estimate("cars").alias("approx_cars"),
    )


def estimate_cars_in_period(sketches: DataFrame, label: str) -> DataFrame:
    """Estimate distinct cars per manufacturer over all ``sketches``; filter them to set the period."""
    merged = sketches.groupBy("manufacturer").agg(
        F.sum("task_count").alias("task_count"), F.hll_union_agg("cars").alias("cars")
    )
    return estimate_cars_per_month(merged.withColumn("month", F.lit(label)))


def price_quantiles(tasks: DataFrame) -> DataFrame:
    """Estimate ``PRICE_QUANTILES`` per operation. Each is an observed price, not interpolated."""
    price = all_digits_price("price_of_repair")
    price_sketches = (
        tasks.filter("operation IS NOT NULL")
        .select("operation", price.alias("price"))
        .groupBy("operation")
        .agg(
            F.count("price").alias("price_count"),
            F.kll_sketch_agg_bigint("price", _KLL_SIZE).alias("prices"),
        )
    )
    quantiles = (
        F.kll_sketch_get_quantile_bigint("prices", F.lit(rank)).alias(name)
        for name, rank in PRICE_QUANTILES.items()
    )
    return price_sketches.filter("price_count > 0").select(
        "operation", "price_count", *quantiles
    )
