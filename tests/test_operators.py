"""Check operators against brute-force results, mainly on their code paths for large groups."""

from collections import Counter, defaultdict
from random import Random
from statistics import median

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyard.functions.numbers import exact_sum
from tallyard.operators import columns, ordered
from tallyard.operators.aggregates import group_sum
from tallyard.operators.components import connected_components, link_by_shared_key
from tallyard.operators.constraints import ForeignKey, require_keys
from tallyard.operators.dimensions import assign_surrogate_keys
from tallyard.operators.joins import build_record_lookup, join_on, probe_join
from tallyard.operators.medians import group_median
from tallyard.operators.pivots import pivot_sum, unpivot
from tallyard.operators.salting import SkewAwareLookup, salted_join_for
from tallyard.operators.skew import apply_by_group_size
from tallyard.workspace import materialize
from tests.support.plans import operators, explain_plan
from tests.support.tables import (
    assert_same_rows,
    create_dataframe,
    settings,
    collect_tuples,
)

POSITIONS = {
    "dense": list(range(-30, 70)),
    "scattered": sorted(
        {-(2**63), 2**63 - 1, *(Random(n).getrandbits(63) for n in range(98))}
    ),
    "clustered": [
        start + step for start in (-(2**50), 0, 2**26 - 9, 2**62) for step in range(25)
    ],
}


@pytest.mark.parametrize("spread", POSITIONS)
def test_ordered_operators_match_sequential_reference(spark, as_if_huge, spread):
    rng = Random(1)
    rows = [
        (p, rng.choice("aab"), rng.choice([None, 1.5, -2.0, 7.0]))
        for p in POSITIONS[spread]
    ]
    expected, history = [], defaultdict(list)
    for row_number, (position, key, value) in enumerate(rows, start=1):
        total = value and sum(filter(None, history[key])) + value
        expected.append(
            (position, row_number, total, history[key][-1] if history[key] else None)
        )
        history[key].append(value)

    df = create_dataframe(
        spark, rows, "position BIGINT, key STRING, value DOUBLE"
    ).repartition(5)
    results = [
        ordered.with_row_number(df, "result", "position"),
        ordered.with_running_total(df, "result", "value", "position", ["key"]),
        ordered.with_lag(df, "result", "value", "position", ["key"]),
    ]
    for index, result in enumerate(results, start=1):
        assert_same_rows(
            result.select("position", "result"), [(r[0], r[index]) for r in expected]
        )


@pytest.mark.parametrize("spread", POSITIONS)
def test_position_slices_cover_every_row_once_and_in_order(spark, spread):
    df = create_dataframe(spark, [(p,) for p in POSITIONS[spread]], "position BIGINT")
    slices = ordered.position_slices(df, "position", 3)
    assert len(slices) == 3
    assert [
        p for slice_df in slices for (p,) in sorted(collect_tuples(slice_df))
    ] == POSITIONS[spread]


def test_surrogate_keys_continue_from_existing_ids(spark):
    existing_df = create_dataframe(
        spark, [("old", 1), (None, 2)], "name STRING, id BIGINT"
    )
    df = create_dataframe(
        spark, enumerate(["z", None, "old", "a", "z"]), "position BIGINT, name STRING"
    )
    new_members_df = assign_surrogate_keys(df, ["name"], "position", existing_df)
    assert_same_rows(new_members_df.select("name", "id"), [("z", 3), ("a", 4)])


@pytest.mark.parametrize("match_nulls", [False, True])
def test_salting_skewed_lookup_preserves_join_result(spark, as_if_huge, match_nulls):
    rows = list(enumerate(["crowded", "copied", "crowded", None, "plain", "unknown"]))
    lookup_rows = [(key, n) for key in ("crowded", None) for n in range(23)]
    lookup_rows += (
        [("copied", 1)] * 8 + [("copied", 2)] * 13 + [("plain", None), ("unused", 1)]
    )
    expected = []
    for number, key in rows:
        matches = [
            value
            for k, value in lookup_rows
            if k == key and (match_nulls or key is not None)
        ]
        expected += [(number, key, value) for value in matches or [None]]
    lookup = SkewAwareLookup(
        create_dataframe(spark, lookup_rows, "key STRING, value INT"),
        "key",
        match_nulls,
    )
    assert_same_rows(
        lookup.join_to(create_dataframe(spark, rows, "number INT, key STRING")),
        expected,
    )


@pytest.mark.parametrize(
    "how, match_nulls", [("left", False), ("left", True), ("inner", False)]
)
def test_salted_join_distributes_hot_keys_and_preserves_result(
    spark, as_if_huge, how, match_nulls
):
    key_expr = "CASE WHEN id < 8000 THEN 7 WHEN id >= 16000 THEN id END AS key"
    left_df = spark.range(0, 24_000, 1, 4).selectExpr("id", key_expr)
    right_df = create_dataframe(
        spark,
        [(7, "a"), (7, "b"), (None, "c"), (20_000, "d")],
        "key LONG, value STRING",
    )
    salted_join = salted_join_for(left_df, ["key"], deal_by=["id"])
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        salted_rows = collect_tuples(
            salted_join(left_df, right_df, ["key"], how, match_nulls).select(
                "*", F.spark_partition_id()
            )
        )
    assert_same_rows(
        join_on(left_df, right_df, ["key"], how, match_nulls),
        [row[:3] for row in salted_rows],
    )
    assert max(Counter(row[3] for row in salted_rows).values()) < 0.3 * len(salted_rows)


def test_aqe_splits_skewed_partition_when_joining_to_unmaterialized_aggregate(
    spark, as_if_huge
):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id < 50000, -1, id) AS key", "md5(string(id))"
    )
    lookup_df = spark.range(60_000).groupBy(F.expr("id - 1 AS key")).count()
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, small_partition_conf):
        joined_df = join_on(skewed_df, lookup_df, ["key"])
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_record_lookup_raises_on_duplicate_key_even_for_count(spark):
    df = create_dataframe(
        spark, [("H", 1), ("P", 2), ("H", 3)], "name STRING, value INT"
    )
    with pytest.raises(PySparkException, match='not unique: {"name":"H"}'):
        build_record_lookup(df, ["name"]).count()


def test_medians_of_small_and_large_groups(spark, as_if_huge):
    rng = Random(2)
    edge_values = [
        0.0,
        -0.0,
        5e-324,
        -5e-324,
        1e308,
        -1e308,
        1.0,
        1.0000000000000002,
        -1.0,
    ]
    groups = {
        size: [rng.choice([*edge_values, 2.0, 2.0, rng.gauss()]) for _ in range(size)]
        for size in range(1, 30)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    result = apply_by_group_size(
        create_dataframe(spark, rows, "key INT, value DOUBLE"),
        ["key"],
        lambda df, is_small: group_median(
            df, "median", F.col("value"), ["key"], is_small
        ).withColumn("small", F.lit(is_small)),
    )
    assert_same_rows(
        result, [(key, median(values), key < 4) for key, values in groups.items()]
    )


def test_connected_components_of_long_chain_star_and_disjoint_pairs(spark):
    nodes = iter(Random(3).sample(range(10**6), 1000))
    chain, star, *pairs = (
        [next(nodes) for _ in range(size)] for size in (600, 200, 2, 2, 2)
    )
    node_keys = [
        (node, f"chain{i + offset}")
        for i, node in enumerate(chain)
        for offset in (0, 1)
    ]
    node_keys += [(node, str(group[0])) for group in (star, *pairs) for node in group]
    node_keys += [(next(nodes), "alone"), (chain[0], None), (star[0], None)]
    edges_df = link_by_shared_key(
        create_dataframe(spark, node_keys, "node BIGINT, key STRING"), "node", ["key"]
    )
    nodes_by_component = defaultdict(list)
    for node, component in sorted(collect_tuples(connected_components(edges_df))):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, (chain, star, *pairs))
    )


def test_connected_components_salts_high_degree_nodes(spark, as_if_huge, caplog):
    edges_df = spark.range(1, 20_000, 1, 4).selectExpr("id AS a", "id % 2 AS b")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}), caplog.at_level(
        "INFO"
    ):
        sizes_df = connected_components(edges_df).groupBy("component").count()
        assert [size for _, size in collect_tuples(sizes_df)] == [10_000, 10_000]
    assert "hot values of node" in caplog.text


def test_pivot_disambiguates_labels_and_round_trips_through_parquet(spark, tmp_path):
    rows = [
        ("x", "b", 1.0),
        ("x", "b", 2.0),
        ("y", "a", None),
        ("y", "c", 4.0),
        ("y", "d", 5.0),
    ]
    df = create_dataframe(
        spark,
        [*rows, (None, "e", 9.0), ("x", None, 9.0)],
        "k STRING, code STRING, v DOUBLE",
    )
    labels_df = create_dataframe(
        spark,
        [("a", "Шт."), ("b", "шт."), ("c", "K"), ("d", None)],
        "code STRING, l STRING",
    )
    wide_df = pivot_sum(df, ["k"], "code", "v", labels=labels_df)
    assert wide_df.columns == ["k", "Шт. (a)", "шт. (b)", "K (c)", "d"]
    assert_same_rows(wide_df, [("x", 0.0, 3.0, 0.0, 0.0), ("y", 0.0, 0.0, 4.0, 5.0)])

    wide_df.write.parquet(str(tmp_path / "wide"))
    stored_df = spark.read.parquet(str(tmp_path / "wide"))
    assert_same_rows(
        unpivot(stored_df, "code STRING, label STRING", "v", "DOUBLE").where("v > 0"),
        [("x", "b", "шт.", 3.0), ("y", "c", "K", 4.0), ("y", "d", "d", 5.0)],
    )
    assert pivot_sum(df, ["k"], "code", "v", codes=["z", "b"]).columns == [
        "k",
        "z",
        "b",
    ]


def test_pivot_rejects_too_many_columns(spark):
    df = spark.range(4).selectExpr("1 AS k", "id AS code", "1D AS v")
    with settings(spark, {"spark.sql.pivotMaxValues": "3"}), pytest.raises(
        ValueError, match="over 3"
    ):
        pivot_sum(df, ["k"], "code", "v")


def test_require_keys_reports_all_constraint_violations(spark):
    tables = {
        "parents": create_dataframe(spark, [(1,), (1,), (None,)], "id INT"),
        "children": create_dataframe(
            spark, [(1, 1), (2, 7), (3, None)], "id INT, parent INT"
        ),
    }
    primary_keys = {"parents": ["id"], "children": ["id"]}
    with pytest.raises(ValueError) as exc_info:
        require_keys(
            tables, primary_keys, [ForeignKey("children", "parent", "parents", "id")]
        )
    assert str(exc_info.value) == (
        "Key check failed: 1 rows break 'children.parent is in parents'; "
        "2 rows break 'parents(id) is a key'"
    )


def test_cast_to_string_avoids_scientific_notation(spark):
    df = create_dataframe(
        spark, [(0.0001,), (-1.25e-12,), (1e21,), (0.0,), (0.5,)], "value DOUBLE"
    )
    expected = ["0.0001", "-0.00000000000125", "1000000000000000000000.0", "0.0", "0.5"]
    assert [text for (text,) in collect_tuples(columns.cast_to_string(df))] == expected


def test_exact_sum_is_order_independent(spark):
    for values in ([1e15, 0.01, -1e15], [1e15, -1e15, 0.01]):
        df = create_dataframe(
            spark, [*((1, x) for x in values), (2, 1e300)], "key INT, value DOUBLE"
        )
        totals_df = group_sum(df.coalesce(1), ["key"], "value", exact_sum)
        assert sorted(collect_tuples(totals_df)) == [(1, 0.01), (2, 1e300)]


def test_column_helpers_handle_special_characters_in_names(spark):
    @F.pandas_udf("string")
    def to_upper(values: pd.Series) -> pd.Series:
        return values.str.upper()

    df = create_dataframe(
        spark, [("да", 12345678.0, None)], "a STRING, b DOUBLE, c INT"
    )
    trimmed_df = columns.trim_headers(df.toDF(" ед. `изм`\t", "Цена ", "цена"))
    assert trimmed_df.columns == ["ед. `изм`", "Цена", "цена~2"]
    mapped_df = columns.transform_if_present(trimmed_df, "ед. `изм`", to_upper)
    assert columns.transform_if_present(mapped_df, "absent", to_upper) is mapped_df
    assert collect_tuples(columns.cast_to_string(mapped_df, null_as="nan")) == [
        ("ДА", "12345678.0", "nan")
    ]
    assert collect_tuples(
        columns.project(columns.cast_to_string(mapped_df), ["цена~2"])
    ) == [(None,)]


@pytest.mark.parametrize(
    "broadcast_limit, narrowed", [("64k", True), ("16", False), ("-1", False)]
)
def test_probe_join_prefilters_table_only_when_keys_are_broadcast(
    spark, broadcast_limit, narrowed
):
    batch_df = materialize(
        create_dataframe(spark, [(None,), (1,), (-1,)], "key BIGINT").coalesce(1)
    )
    stored_df = spark.range(100_000).selectExpr("nullif(id, 0) AS key", "id AS known")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        joined_df = probe_join(batch_df, stored_df, ["key"], "left")
        assert len(operators([explain_plan(joined_df)], "Scan")) == 1 + narrowed
        assert ("BroadcastHashJoin LeftSemi" in explain_plan(joined_df)) == narrowed
        assert_same_rows(joined_df, [(None, 0), (1, 1), (-1, None)])
        assert_same_rows(probe_join(batch_df, stored_df, ["key"], "left_anti"), [(-1,)])
