"""Estimate repair prices from historical tasks.

The model is multiplicative: operation, hours, make, model and year each scale a base price.
The factors are fitted by median polish on the log price: for each feature in turn, a category's
effect is set to the median residual after removing the other features' effects. Medians are
robust to misparsed prices, such as '900.50' read as 90050.

Effects are computed and applied with ordinary aggregations and joins, so every category gets its
own factor regardless of the feature's cardinality.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.dates import parse_day
from tallyard.functions.numbers import all_digits_price
from tallyard.operators.salting import salted_join_for
from tallyard.sinks.store import TableStore
from tallyard.workspace import materialize, own_scratch

FEATURES = ("operation", "hours", "manufacturer", "model", "year")

_FEATURE_KEYS = [f"{feature}_key" for feature in FEATURES]


def with_price(tasks: DataFrame) -> DataFrame:
    """Add the numeric ``price`` column."""
    return tasks.withColumn("price", all_digits_price("price_of_repair"))


def is_priced_before(cutoff_date: str) -> Column:
    """Check whether a ``with_price`` row has a positive price and a valid date before the cutoff."""
    is_before_cutoff = parse_day("sheet_name") < F.lit(cutoff_date).cast("date")
    return ((F.col("price") > 0) & is_before_cutoff).eqNullSafe(True)


def train(
    priced_tasks: DataFrame, path: str, num_iterations: int = 2
) -> TableStore | None:
    """Fit the model to tasks with a positive ``price`` and save it; return None for empty input.

    The model is a ``TableStore`` with one effects table per feature.
    """
    model = TableStore(priced_tasks.sparkSession, path)
    with own_scratch(model.spark):
        examples = materialize(
            priced_tasks.select(
                *_build_feature_keys(), F.log("price").alias("rest")
            ).withColumn("example", F.monotonically_increasing_id())
        )
        intercept, row_count = examples.agg(
            _approx_median("rest"), F.count("*")
        ).first()
        if not row_count:
            return None
        join = salted_join_for(
            examples, _FEATURE_KEYS, deal_by=["example"], rows_at_most=row_count
        )
        initial_effects = dict.fromkeys(FEATURES, F.lit(0))
        examples, effects = (
            examples.withColumns(
                {"rest": F.col("rest") - intercept, **initial_effects}
            ),
            {},
        )
        for feature, key in list(zip(FEATURES, _FEATURE_KEYS)) * num_iterations:
            residuals = examples.withColumn("rest", F.expr(f"rest + {feature}")).drop(
                feature
            )
            residuals = materialize(residuals) if effects else residuals
            effects[feature] = materialize(
                residuals.groupBy(key).agg(_approx_median("rest").alias(feature))
            )
            joined = join(residuals, effects[feature], [key])
            examples = joined.withColumn("rest", F.expr(f"rest - {feature}"))
        with model.transaction() as txn:
            txn.replace_all(effects)
            txn.set_note("base", intercept)
    return model


def load(path: str) -> TableStore:
    """Load a model saved by ``train``."""
    return TableStore(SparkSession.active(), path)


def predict_prices(tasks: DataFrame, model: TableStore | None) -> DataFrame:
    """Add a positive ``estimate``, even for missing or unseen values; null if ``model`` is None."""
    if model is None:
        return tasks.withColumn("estimate", F.lit(None).cast("double"))
    keyed_tasks = tasks.select(F.struct("*").alias("task"), *_build_feature_keys())
    join = salted_join_for(keyed_tasks, _FEATURE_KEYS, deal_by=["task"])
    for feature, key in zip(FEATURES, _FEATURE_KEYS):
        keyed_tasks = join(keyed_tasks, model.read(feature), [key])
    log_price = sum(
        (F.coalesce(feature, F.lit(0)) for feature in FEATURES), model.note("base")
    )
    return keyed_tasks.select("task.*", F.exp(log_price).alias("estimate"))


def _approx_median(column: str) -> Column:
    return F.percentile_approx(column, 0.5, 1_000)


def _build_feature_keys() -> list[Column]:
    """Normalize case, padding and remarks so equivalent values share a key; nulls become ''."""
    values = (
        F.lower(F.substring_index("operation", ":", 1)),
        F.regexp_substr(F.translate("number_of_hours", ",", "."), F.lit("[0-9.]+")),
        F.lower("manufacturer"),
        F.lower("model"),
        F.col("manufacture_year"),
    )
    return [
        F.coalesce(F.trim(value), F.lit("")).alias(key)
        for value, key in zip(values, _FEATURE_KEYS)
    ]
