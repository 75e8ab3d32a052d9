"""Tests that compare skew-safe primitives with brute-force results on the large-table code paths."""

from __future__ import annotations

import math
import os
import random
from fractions import Fraction
from itertools import groupby
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from spendlens.plans import joins, ordering, scratch, sizing
from spendlens.plans.components import with_components
from spendlens.plans.proximity import sum_within_radius
from spendlens.plans.set_similarity import nearest_sets
from spendlens.session import size_shuffles
from tests.builders import rows_of


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_avoids_shuffling_hot_keys(large_scale_spark, how):
    keys = ["hot"] * 100 + [None] * 30 + ["unknown"] * 30 + [f"k{i}" for i in range(40)]
    facts_df = large_scale_spark.createDataFrame(
        [(key, 1) for key in keys], "key string, fact int"
    )
    lookup_df = large_scale_spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("k3", 3), (None, 4)], "key string, detail int"
    )
    joined_df = joins.lookup_join(facts_df, lookup_df, ["key"], how)
    assert "BroadcastHashJoin" in get_physical_plan(
        joined_df
    ) and "Union" in get_physical_plan(joined_df)
    assert rows_of(joined_df) == rows_of(facts_df.join(lookup_df, "key", how))


def test_lookup_join_matches_hot_keys_across_integer_types(large_scale_spark):
    facts_df = large_scale_spark.range(100).select(
        (F.col("id") % 2).cast("int").alias("id")
    )
    assert (
        joins.lookup_join(facts_df, large_scale_spark.range(5), ["id"]).count() == 100
    )


def test_lookup_join_many_avoids_plan_explosion(large_scale_spark):
    facts_df = large_scale_spark.range(90).selectExpr(
        *(f"if(id % 3 = 0, 0, id) AS {key}" for key in "abc")
    )
    lookup_dfs = {
        key: large_scale_spark.range(50).selectExpr(
            f"id AS {key}", f"-id AS minus_{key}"
        )
        for key in "abc"
    }
    joined_df = joins.lookup_join_many(facts_df, lookup_dfs, "left")
    assert get_physical_plan(joined_df).count("Join") == 2
    assert rows_of(joined_df, "a", "minus_b") == rows_of(
        facts_df.selectExpr("a", "if(b < 50, -b, null)")
    )


def test_lookup_join_broadcasts_only_when_measured_size_is_below_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    session.conf.set(sizing.BROADCAST_BYTES_SETTING, "2000")
    facts_df = session.range(1000)
    assert "Broadcast" in get_physical_plan(
        joins.lookup_join(facts_df, session.range(10), ["id"])
    )
    assert "Broadcast" not in get_physical_plan(
        joins.lookup_join(facts_df, session.range(500), ["id"])
    )


def test_shuffle_partitions_scale_with_input_size_unless_configured(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "BYTES_PER_PARTITION", 10)
    (tmp_path / "export.csv").write_text("x" * 50_000)
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    size_shuffles(session, str(tmp_path))
    assert session.conf.get(conf_key) == "8"
    session.conf.unset(conf_key)
    size_shuffles(session, str(tmp_path))
    assert session.conf.get(conf_key) == "5000"


def test_row_numbers_are_consecutive_across_partitions(large_scale_spark):
    df = large_scale_spark.range(500).select(F.xxhash64("id").alias("key"))
    numbered_df = ordering.add_row_numbers(df, [F.desc("key")], "position", start=3)
    assert numbered_df.rdd.getNumPartitions() > 1
    rows = numbered_df.collect()
    assert [row.position for row in rows] == list(range(3, 503))
    assert [row.key for row in rows] == sorted((row.key for row in rows), reverse=True)


@pytest.mark.parametrize("probed", [False, True])
def test_running_aggregates_carry_across_partitions(large_scale_spark, probed):
    rng = random.Random(2)
    groups = ["hot"] * 200 + [None] * 60 + [f"g{i % 9}" for i in range(40)]
    data = [
        (group, step, rng.randint(-5, 5) if rng.random() < 0.04 else None)
        for step, group in enumerate(groups)
    ]
    df = large_scale_spark.createDataFrame(data, "name string, step int, value int")
    window_args = (["name"], ["step"], F.col("value"))
    probe_df = df if probed else None
    result_df = ordering.add_last_preceding_value(
        ordering.add_preceding_sum(df, *window_args, "sum", probe_df),
        *window_args,
        "last",
        probe_df,
    )

    expected = []
    for group, step, _ in data:
        preceding = [
            value
            for other_group, _, value in data[:step]
            if other_group == group and value is not None
        ]
        expected.append((step, sum(preceding), preceding[-1] if preceding else None))
    assert rows_of(result_df, "step", "sum", "last") == expected


def test_median_bounds_are_exact(large_scale_spark):
    values = {"odd": [5, 1, 9], "even": [1, 2, 3, 4], "tied": [7] * 50 + [8], None: [6]}
    df = large_scale_spark.createDataFrame(
        [(k, v) for k in values for v in values[k]], "name string, value int"
    )
    median_bounds_df = ordering.get_median_bounds(
        ordering.compute_distribution(df, ["name"], "value"), ["name"], "value"
    )
    assert rows_of(median_bounds_df) == [
        (None, 6, 6),
        ("even", 2, 3),
        ("odd", 5, 5),
        ("tied", 7, 7),
    ]


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).withColumn("name", F.col("id") % 2)
    top_df = ordering.top_n_per_group(df, ["name"], [F.desc("id")], 2, "place")
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert rows_of(top_df, "id", "place") == [(96, 2), (97, 2), (98, 1), (99, 1)]


def test_connected_components_span_long_chains_and_stars(spark):
    chain_edges = [(node, node + 1) for node in range(150)]
    star_edges = [(999, node) for node in range(500, 600)]
    edges_df = spark.createDataFrame(
        [*chain_edges, *star_edges, (-7, -8), (-8, -7), (2000, 2000)],
        "a bigint, b bigint",
    )
    expected = [[-8, -7], list(range(151)), [*range(500, 600), 999], [2000], [3000]]
    nodes_df = spark.createDataFrame(
        [(node,) for members in expected for node in members], "node bigint"
    )
    labelled_rows = rows_of(
        with_components(nodes_df, "node", edges_df), "component", "node"
    )
    assert (
        sorted(
            [node for _, node in members]
            for _, members in groupby(labelled_rows, lambda row: row[0])
        )
        == expected
    )


def test_connected_components_do_not_broadcast_labels_near_size_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    session.conf.set(sizing.BROADCAST_BYTES_SETTING, "50000")
    nodes_df = session.range(500).toDF("node")
    labelled_df = with_components(
        nodes_df, "node", nodes_df.selectExpr("0L AS a", "node AS b")
    )
    assert "Broadcast" not in get_physical_plan(labelled_df)
    assert rows_of(labelled_df, "node", "component") == [
        (node, 0) for node in range(500)
    ]


def test_sum_within_radius_is_exact_in_dense_areas_and_near_antimeridian_and_pole(
    spark,
):
    rng = random.Random(3)
    points = [(40 + rng.gauss(0, 0.01), -100 + rng.gauss(0, 0.01)) for _ in range(500)]
    points += [
        (40.01 + rng.gauss(0, 0.0003), -100 + rng.gauss(0, 0.0003)) for _ in range(150)
    ]
    points += [
        (10 + rng.uniform(0, 0.02), rng.choice([-1, 1]) * rng.uniform(179.98, 180))
        for _ in range(40)
    ]
    points += [(rng.uniform(89.98, 90), rng.uniform(-180, 180)) for _ in range(40)]
    weighted_points = [
        (*point, rng.randint(1, 99)) for point in points + [points[0]] * 100
    ]

    def haversine_km(point1, point2):
        lat1, lon1, lat2, lon2 = map(math.radians, (*point1[:2], *point2[:2]))
        lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
        return (
            2 * 6371 * math.asin(math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term))
        )

    expected = sorted(
        (
            *point,
            sum(
                other[2] for other in weighted_points if haversine_km(point, other) <= 2
            ),
        )
        for point in points
    )
    df = spark.createDataFrame(
        weighted_points, "latitude double, longitude double, weight int"
    )
    assert rows_of(sum_within_radius(df, 2.0, ["weight"])) == expected


@pytest.mark.parametrize("limit", [3, 500])
@pytest.mark.parametrize("threshold", [Fraction(2, 5), Fraction(1, 4), Fraction(1)])
def test_nearest_sets_is_exact_for_varied_sizes_and_many_near_duplicates(
    spark, threshold, limit
):
    rng = random.Random(4)

    def generate_sets():
        sizes = [
            rng.choice([0, 1, 2, 3, 5, 8, 12, 26, 40, 64, 65, 90]) for _ in range(70)
        ]
        near_duplicates = [
            [*range(500, 508), *rng.sample(range(1000, 1400), rng.randint(1, 3))]
            for _ in range(100)
        ]
        return [
            sorted(members)
            for members in [
                *(rng.sample(range(size * 2), size) for size in sizes),
                *near_duplicates,
            ]
        ]

    queries = generate_sets()
    targets = generate_sets()
    expected = []
    for query in {tuple(query) for query in queries if query}:
        scores = [
            (Fraction(len({*query} & {*target}), len({*query, *target})), -n)
            for n, target in enumerate(targets)
        ]
        top_matches = enumerate(sorted(scores, reverse=True)[:limit], 1)
        expected += [
            (list(query), rank, -n, float(score))
            for rank, (score, n) in top_matches
            if score >= threshold
        ]

    schema = "id bigint, members array<int>"
    queries_df, targets_df = (
        spark.createDataFrame(list(enumerate(sets)), schema)
        for sets in (queries, targets)
    )
    matches_df = nearest_sets(queries_df, targets_df, threshold, limit)
    assert rows_of(matches_df, "members", "place", "id", "similarity") == sorted(
        expected
    )


def test_scratch_tables_use_shared_dir_and_cleanup_removes_only_new_tables(spark):
    def get_local_path(df):
        return urlparse(df.inputFiles()[0]).path

    existing_path = get_local_path(scratch.materialize(spark.range(3)))
    with scratch.tidied(spark):
        scoped_path = get_local_path(scratch.materialize(spark.range(3)))
        assert scoped_path.startswith(
            spark.conf.get(scratch.SCRATCH_DIR_SETTING)
        ) and os.path.exists(scoped_path)
    assert os.path.exists(existing_path) and not os.path.exists(scoped_path)


def test_reliable_checkpoints_are_written_and_cleaned_up(spark):
    checkpoint_dir = urlparse(spark.sparkContext.getCheckpointDir()).path
    existing_entries = set(os.listdir(checkpoint_dir))
    with scratch.tidied(spark):
        scratch.checkpoint_reliably(spark.range(3))
        assert len(set(os.listdir(checkpoint_dir)) - existing_entries) == 1
    assert set(os.listdir(checkpoint_dir)) <= existing_entries


def test_cleanup_decorator_keeps_only_scratch_tables_referenced_by_result(spark):
    scratch_dir = spark.conf.get(scratch.SCRATCH_DIR_SETTING)
    input_df = scratch.materialize(spark.range(3))

    @scratch.self_tidying
    def build():
        intermediate_df = scratch.materialize(input_df)
        max_id = scratch.materialize(intermediate_df.agg(F.max("id"))).scalar()
        return (
            scratch.materialize(intermediate_df)
            .union(scratch.checkpoint_reliably(intermediate_df))
            .where(F.col("id") < max_id)
        )

    existing_entries = set(os.listdir(scratch_dir))
    assert (
        rows_of(build()) == [(0,), (0,), (1,), (1,)]
        and len(set(os.listdir(scratch_dir)) - existing_entries) == 2
    )
    scratch.release(spark.read.parquet(*input_df.inputFiles()))
    assert input_df.count() == 3


def test_get_scratch_dir_raises_on_cluster_without_shared_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SCRATCH_DIR_SETTING):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
