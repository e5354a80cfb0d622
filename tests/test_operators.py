import itertools
import random
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id, udf

from orrery.model import EXPORT_HISTORY
from orrery.operators import changes, constraints, graphs, groups, ordering
from orrery.operators.lookup import BROADCAST_BYTES_SETTING, Lookup
from tests.support import NOW, executed_plan, values


def test_upsert_changes_only_assigned_columns_and_can_assign_null(spark):
    schema = "key int, note string, tries int, kept string"
    target_df = spark.createDataFrame([(1, "old", 1, "a"), (2, "old", 1, "b")], schema)
    updates_df = spark.createDataFrame(
        [(2, None, 0, "ignored"), (3, None, 0, None)], schema
    )
    on_match = {"note": changes.incoming_col("note"), "tries": col("tries") + 1}
    assert values(changes.upsert(target_df, updates_df, ["key"], on_match)) == [
        (1, "old", 1, "a"),
        (2, None, 2, "b"),
        (3, None, 0, None),
    ]


def test_update_and_delete_skip_rows_with_null_condition(spark):
    df = spark.createDataFrame([(1, 2), (5, 6), (None, 9)], "a int, b int")
    swapped_df = changes.update_where(df, col("a") > 1, {"a": col("b"), "b": col("a")})
    assert values(swapped_df) == [(None, 9), (1, 2), (6, 5)]
    assert values(changes.delete_where(df, col("a") > 1)) == [(None, 9), (1, 2)]


def test_replace_by_key_overwrites_all_rows_for_matching_keys(spark):
    target_df = spark.createDataFrame(
        [("a", 1), ("b", 1), ("c", 2)], "value string, key int"
    )
    updates_df = spark.createDataFrame([(1, "x"), (3, "y")], "key int, value string")
    assert values(changes.replace_by_key(target_df, updates_df, ["key"])) == [
        ("c", 2),
        ("x", 1),
        ("y", 3),
    ]


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark):
    omitted_df = spark.range(1).toDF("num_simulacao")
    null_df = omitted_df.withColumn("qtd_corpos_exportados", lit(None))
    columns = "data_tentativa", "qtd_corpos_exportados"
    assert values(
        constraints.conform_to_schema(omitted_df, EXPORT_HISTORY, NOW), *columns
    ) == [(NOW, 0)]
    assert values(
        constraints.conform_to_schema(null_df, EXPORT_HISTORY, NOW), *columns
    ) == [(NOW, None)]


@pytest.mark.parametrize(
    "limit, join", [(1000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_threshold(
    spark, settings, capsys, limit, join
):
    settings(
        {BROADCAST_BYTES_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    lookup = Lookup(spark.range(0, 7, 2).selectExpr("nullif(id, 0) AS id"), ["id"])
    df = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "id bigint")
    assert join in executed_plan(lookup.matching(df), capsys)
    assert values(lookup.matching(df)) == [(2,), (2,)]
    assert values(lookup.others(df)) == [(None,), (1,), (3,)]
    assert [is_match for _, is_match in values(lookup.flag(df, "found"))] == [
        0,
        0,
        1,
        1,
        0,
    ]


@pytest.mark.parametrize(
    "keys, pushed",
    [(3, "In(id, [-7,0,7])"), (900, "GreaterThanOrEqual(id,-7), LessThanOrEqual")],
)
def test_lookup_keys_are_pushed_down_to_scan(spark, tmp_path, capsys, keys, pushed):
    spark.range(-10, 10).write.parquet(str(tmp_path / "table"))
    lookup = Lookup(spark.range(keys).selectExpr("7 * id - 7 AS id"), ["id"])
    matched_df = lookup.matching(spark.read.parquet(str(tmp_path / "table")))
    assert pushed in executed_plan(matched_df, capsys)
    assert (lookup.size, values(matched_df)) == (keys, [(-7,), (0,), (7,)])


def test_large_lookup_fetch_prunes_files_without_matching_keys(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.openCostInBytes": "1g"})
    spark.range(0, 6000, 1, 30).withColumn("wide", lit("x")).write.parquet(
        f"{tmp_path}/table"
    )
    df = spark.read.parquet(f"{tmp_path}/table")
    with mock.patch("orrery.operators.lookup.LISTED_KEYS", 1):
        lookup = Lookup(spark.range(0, 6000, 2999), ["id"])
        matched_df = lookup.fetch(df)
        matched_union_df = lookup.fetch(df.union(df))
    assert values(matched_df) == [(0, "x"), (2999, "x"), (5998, "x")]
    assert (df.rdd.getNumPartitions(), matched_df.rdd.getNumPartitions()) == (30, 3)
    assert matched_union_df.count() == 6


@pytest.mark.parametrize("size", [3, 1000, 5000])
def test_lookup_matches_all_keys_regardless_of_size(spark, size):
    lookup = Lookup(spark.range(0, 2 * size, 2), ["id"])
    assert lookup.size == lookup.matching(spark.range(-9, 20_000)).count() == size


def test_measured_strings_count_towards_broadcast_threshold(spark, settings):
    settings({BROADCAST_BYTES_SETTING: 1000})
    for length, should_broadcast in ((10, True), (1000, False)):
        df = spark.range(2).withColumn("note", lit("x" * length))
        assert Lookup(df, ["id"], measure_text=True).is_broadcast == should_broadcast


def test_lookup_with_unmeasured_strings_is_not_broadcast(spark, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    lookup = Lookup(spark.range(2).withColumn("note", lit("of any length")), ["id"])
    assert "Broadcast" not in executed_plan(lookup.left_join(spark.range(5)), capsys)


def test_non_broadcast_lookup_uses_skew_join_for_hot_key(spark, settings, capsys):
    settings(
        {
            BROADCAST_BYTES_SETTING: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 7, id % 500) key", "hash(id)"
    )
    lookup = Lookup(df.groupBy("key").count(), ["key"])
    assert "skew=true" in executed_plan(lookup.left_join(df), capsys)


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(0, 3000, 3).repartition(5)
    numbered_df = ordering.add_row_numbers(df, [desc("id")], "number", start=2**40)
    assert numbered_df.select(spark_partition_id()).distinct().count() == 8
    assert values(numbered_df, "number", "id") == list(
        enumerate(range(2997, -1, -3), start=2**40)
    )


def test_row_numbers_are_stable_with_nondeterministic_input(spark):
    random_udf = udf(lambda: random.getrandbits(60), "bigint").asNondeterministic()
    numbered_df = ordering.add_row_numbers(
        spark.range(50).withColumn("draw", random_udf()), ["id"], "number"
    )
    assert values(numbered_df) == values(numbered_df.repartition(3))


@pytest.mark.parametrize("bits, span", [(3, 500), (14, 500), (8, 2**63 - 1)])
def test_preceding_values_carry_across_blocks(spark, monkeypatch, bits, span):
    monkeypatch.setattr(ordering, "BLOCK_BITS", bits)
    rng = random.Random(1)
    positions = sorted({-span, span, *(rng.randint(-span, span) for _ in range(600))})
    rows = [
        (rng.choice("aaab"), position, rng.randint(1, 9), position)
        for position in positions
    ]
    expected, total_by_key, last_by_key = [], {}, {}
    for key, position, amount, _ in rows:
        expected.append((position, total_by_key.get(key), last_by_key.get(key)))
        total_by_key[key], last_by_key[key] = (
            total_by_key.get(key, 0) + amount,
            position,
        )
    df = spark.createDataFrame(
        rows, "key string, place bigint, amount int, mark bigint"
    )
    result_df = ordering.with_preceding(
        df, ["key"], "place", sums=["amount"], lasts=["mark"]
    )
    assert values(result_df, "place", "preceding_amount", "preceding_mark") == expected


def test_block_size_is_bounded_at_every_hierarchy_level(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_BITS", 4)
    df = spark.range(2000).selectExpr("if(id < 1000, id, id * id * id) - 500 AS place")
    block_rows = df.select("place", *ordering.block_ladder(df, [], "place")).collect()
    assert {row[-1] for row in block_rows} == {0}
    for level in range(len(block_rows[0]) - 1):
        edges = sorted({(row[level + 1], row[level]) for row in block_rows})
        assert (
            max(
                len(list(children))
                for _, children in itertools.groupby(edges, lambda r: r[0])
            )
            <= 16
        )


def test_first_per_group_applies_group_limit_before_shuffle(spark, capsys):
    duplicates_df = spark.range(0, 9000, 1, 4).selectExpr("id % 2 AS key", "id")
    latest_df = groups.get_first_per_group(duplicates_df, ["key"], desc("id"))
    _, pre_shuffle_plan = executed_plan(latest_df, capsys).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert values(latest_df) == [(0, 8998), (1, 8999)]


def test_block_pairs_generate_each_pair_once_with_bounded_block_size(spark):
    members_df = spark.range(103).selectExpr("greatest(id div 2, 49) AS team", "id")
    block_pairs_df = groups.build_block_pairs(members_df, ["team"], "id", size=10)
    assert block_pairs_df.agg(F.max(F.size("left"))).first()[0] < 25
    pairs = groups.member_pairs(block_pairs_df, "id").select("a.id", "b.id").collect()
    actual = sorted(tuple(sorted(pair)) for pair in pairs)
    assert actual == [*itertools.combinations(range(100), 2), (100, 101)]


def test_connected_components_of_long_chains(spark, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_FOR_ONE_TASK", 50)
    edges_df = (
        spark.range(2000)
        .filter("id % 1000 != 999")
        .selectExpr("id AS a", "id + 1 AS b")
    )
    components = graphs.connected_components(edges_df).groupBy("component")
    spans_df = components.agg(
        F.min("node").alias("low"), F.max("node").alias("high"), count("*")
    )
    assert values(spans_df.drop("component")) == [(0, 999, 1000), (1000, 1999, 1000)]


def test_roots_of_a_long_chain(spark):
    edges_df = spark.range(1, 300).selectExpr("id AS node", "id - 1 AS parent")
    assert values(graphs.follow_to_roots(edges_df)) == [
        (node, 0, node) for node in range(1, 300)
    ]


def test_find_roots_handles_small_and_large_groups(spark, settings, monkeypatch):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    monkeypatch.setattr(graphs, "EDGES_FOR_ONE_TASK", 40)
    sizes = enumerate([1, 2, 33, 40, 41])
    depths = [(tree, depth) for tree, size in sizes for depth in range(1, size + 1)]
    rows = [
        (tree, 100 * tree - depth, 100 * tree - depth + 1) for tree, depth in depths
    ]
    edges_df = spark.createDataFrame(
        rows, "tree bigint, node bigint, parent bigint"
    ).coalesce(1)
    expected = sorted((100 * tree - depth, 100 * tree, depth) for tree, depth in depths)
    assert values(graphs.find_roots_by_group(edges_df, ["tree"])) == expected
