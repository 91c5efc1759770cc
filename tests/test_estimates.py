"""Test sketches against exact results and models against held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyard.plans.analytics import queries as analytics
from tallyard.plans.analytics import sketches
from tallyard.plans.analytics.sql import CLIENT_SPEND, DATED_TASKS
from tallyard.plans.indicators.sql import UNIT_SERIES_FACTS
from tallyard.plans.models import forecast, prices, segments
from tallyard.plans.models import queries as models
from tallyard.plans.quality import queries as quality
from tests.support.tables import (
    assert_same_rows,
    create_database,
    create_dataframe,
    collect_tuples,
)


def test_distinct_cars(spark, data_dir):
    exact = create_database(data_dir).execute(f"""
        SELECT manufacturer, coalesce(month, 'all'), count(*), count(DISTINCT vin)
        FROM ({DATED_TASKS}) WHERE manufacturer IS NOT NULL AND vin IS NOT NULL
        GROUP BY manufacturer, ROLLUP (month)""")
    estimates = sorted(collect_tuples(analytics.approx_distinct_cars(spark, data_dir)))
    for estimate, expected in zip(estimates, sorted(exact.fetchall()), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3] == pytest.approx(expected[3], rel=0.03)


def test_car_sketches_merge_across_months(spark):
    tasks_df = spark.range(300_000).selectExpr(
        "'A' AS manufacturer",
        "string(id div 2) AS vin",
        "format_string('01.%02d.2024', pmod(id, 3) + 1) AS sheet_name",
    )
    sketches_df = sketches.monthly_car_sketches(tasks_df).filter("month < '2024-03'")
    ((*exact_fields, car_count),) = collect_tuples(
        sketches.estimate_cars_in_period(sketches_df, "winter")
    )
    assert exact_fields == ["A", "winter", 200_000]
    assert car_count == pytest.approx(150_000, rel=0.03)


def test_price_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = create_database(data_dir).execute(f"""
        SELECT operation, list(price ORDER BY price) FROM ({DATED_TASKS})
        WHERE operation IS NOT NULL AND price IS NOT NULL GROUP BY operation""")
    estimates = sorted(
        collect_tuples(analytics.approx_price_quantiles(spark, data_dir))
    )
    for estimate, (operation, observed) in zip(
        estimates, sorted(exact.fetchall()), strict=True
    ):
        assert estimate[:2] == (operation, len(observed))
        for price, probability in zip(estimate[2:], sketches.PRICE_QUANTILES.values()):
            ranks = range(
                bisect_left(observed, price) + 1, bisect_right(observed, price) + 1
            )
            rank_error = min(abs(rank - probability * len(observed)) for rank in ranks)
            assert rank_error <= 0.01 * len(observed) + 1


def test_price_quantiles_for_group_exceeding_sketch_size(spark):
    tasks_df = spark.range(500_000).selectExpr(
        "'oil' AS operation", "string(id) AS price_of_repair"
    )
    ((_, count, *quantiles),) = collect_tuples(sketches.price_quantiles(tasks_df))
    assert [q / count for q in quantiles] == pytest.approx(
        [0.1, 0.5, 0.9, 0.99], abs=0.01
    )


def test_frequent_keys(spark, data_dir):
    estimates = {
        row[:2]: row[2:]
        for row in collect_tuples(quality.approx_frequent_keys(spark, data_dir))
    }
    for column in ("vin", "master", "operation", "model"):
        values = (
            create_database(data_dir)
            .execute(f"SELECT {column} FROM task_rows")
            .fetchall()
        )
        counts = Counter(value for (value,) in values if value is not None)
        total = counts.total()
        frequent_keys = {value for name, value in estimates if name == column}
        assert frequent_keys >= {
            value for value, count in counts.items() if count >= 0.01 * total
        }
        for value in frequent_keys:
            assert counts[value] >= 0.005 * total
            assert estimates[column, value] == (
                pytest.approx(counts[value], abs=0.005 * total),
                total,
            )


def test_price_model_outperforms_median_baseline_on_holdout(spark, sample_dir):
    tasks_sql = f"""
        SELECT *, coalesce(price > 0 AND day < '2024-07-01', false) AS known FROM ({DATED_TASKS})"""
    connection = create_database(sample_dir)
    (median_price,) = connection.execute(
        f"SELECT median(price) FROM ({tasks_sql}) WHERE known"
    ).fetchone()
    held_out = connection.execute(
        f"SELECT row_no, price FROM ({tasks_sql}) WHERE NOT known"
    ).fetchall()
    predictions = collect_tuples(models.estimate_repair_prices(spark, sample_dir))
    assert_same_rows([row[:2] for row in predictions], held_out)
    assert all(0 < estimate < float("inf") for *_, estimate in predictions)
    actual, predicted = np.array([row[1:] for row in predictions if row[1]]).T
    assert np.median(abs(actual - predicted)) < 0.4 * np.median(
        abs(actual - median_price)
    )


def test_price_model_handles_high_cardinality_operations(spark, tmp_path):
    tasks_df = spark.range(20_000).selectExpr(
        "'operation ' || id % 5000 AS operation",
        *(
            f"string(id % 7) AS {name}"
            for name in ("number_of_hours", "manufacturer", "model")
        ),
        "'2020' AS manufacture_year",
        "100 + pmod(hash(id % 5000), 50000) AS price",
    )
    predictions_df = prices.predict_prices(
        tasks_df, prices.train(tasks_df, str(tmp_path))
    )
    assert predictions_df.filter("abs(estimate / price - 1) < 0.01").count() == 20_000


@pytest.mark.parametrize("oil, brakes", [(1000, 4000), (1000, 1000), (1, 1)])
def test_saved_price_model_scores_unseen_tasks(spark, tmp_path, oil, brakes):
    columns = "operation, number_of_hours, manufacturer, model, manufacture_year, price_of_repair"
    schema = columns.replace(",", " STRING,") + " STRING"
    examples = [
        (n, "2", "A", None, "2015", str(p))
        for n, p in (("oil", oil), ("brakes", brakes))
    ]
    prices.train(
        prices.with_price(create_dataframe(spark, examples * 30, schema)),
        str(tmp_path / "model"),
    )
    test_rows = [
        ("OIL : remark", "2 ч", "A", None, "2015", None),
        examples[1],
        ("new", *[None] * 5),
    ]
    predictions_df = prices.predict_prices(
        create_dataframe(spark, test_rows, schema), prices.load(str(tmp_path / "model"))
    )
    oil_estimate, brakes_estimate, unseen_estimate = (
        estimate for *_, estimate in collect_tuples(predictions_df)
    )
    assert (oil_estimate, brakes_estimate) == pytest.approx((oil, brakes), rel=0.02)
    assert 0.9 * oil < unseen_estimate < 1.1 * brakes


def test_forecast_outperforms_naive_baseline(spark, sample_dir):
    monthly_sql = f"""
        SELECT unit_id, var_id, operiod, month, arg_max(fact, row_no)
        FROM ({UNIT_SERIES_FACTS}) WHERE isfinite(fact) AND month IS NOT NULL GROUP BY ALL"""
    values = {
        row[:4]: row[4]
        for row in create_database(sample_dir).execute(monthly_sql).fetchall()
    }
    month_counts = Counter(key[:3] for key in values if key[3] < "2005")
    eligible_series = [
        s for s, n in month_counts.items() if n >= 24 and (*s, "2004-12") in values
    ]
    forecast_keys = [
        (*series, f"2005-{m:02d}") for series in eligible_series for m in range(1, 13)
    ]
    rows = collect_tuples(models.forecast_indicators(spark, sample_dir))
    assert_same_rows(
        [row[:5] for row in rows], [(*key, values.get(key)) for key in forecast_keys]
    )
    assert np.isfinite([row[5] for row in rows]).all()
    scored = [
        (*row[4:], values[*row[:3], "2004-12"]) for row in rows if row[4] is not None
    ]
    actual, predicted, naive = np.array(scored).T
    assert np.median(abs(actual - predicted)) < 0.5 * np.median(abs(actual - naive))


def test_forecast_ignores_outliers_and_target_year_data(spark):
    def true_value(t: int) -> float:
        return 100.0 + 2 * t + (30 if t % 12 == 6 else 0)

    def observed_value(t: int) -> float:
        return 0.0 if t >= 60 else true_value(t) * (100 if t == 17 else 1)

    rows = [
        (
            t,
            datetime(2000 + t // 12, t % 12 + 1, 1),
            1,
            "7",
            "H",
            observed_value(t),
            1,
            None,
        )
        for t in range(80)
    ]
    forecast_df = forecast.forecast_year(
        create_dataframe(spark, rows, "indicator_facts"), 2005
    )
    assert_same_rows(
        forecast_df,
        [
            (1, "7", "H", f"2005-{m + 1:02d}", 0.0, true_value(60 + m))
            for m in range(12)
        ],
    )


def test_clients_are_assigned_to_nearest_centroid(spark, sample_dir):
    rows = collect_tuples(models.segment_clients(spark, sample_dir))
    active_clients_sql = f"""
        SELECT passport, car_count, visit_count, spend FROM ({CLIENT_SPEND}) WHERE task_count > 0"""
    assert_same_rows(
        [row[:4] for row in rows],
        create_database(sample_dir).execute(active_clients_sql).fetchall(),
    )
    features = np.log1p(np.array([row[1:4] for row in rows], dtype=float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assigned = np.array([row[4] for row in rows])
    assert set(assigned) == set(range(5))
    centroids = np.array(
        [features[assigned == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == assigned).mean() > 0.98


@pytest.mark.parametrize(
    "spends, expected", [([5, 5], [0, 0]), ([900, 0, 900], [1, 0, 1])]
)
def test_fewer_distinct_clients_than_segments(spark, spends, expected):
    schema = (
        "passport STRING, car_count LONG, visit_count LONG, task_count LONG, spend LONG"
    )
    spend_df = create_dataframe(
        spark, [(str(n), 1, 1, 1, spend) for n, spend in enumerate(spends)], schema
    )
    segmented_df = segments.segment_clients(spend_df).orderBy(F.col("passport"))
    assert [segment for *_, segment in collect_tuples(segmented_df)] == expected
