"""Generic relational operations on skewed inputs, where one key or location accounts for most rows."""

import random
from fractions import Fraction
from itertools import pairwise
from types import SimpleNamespace

import pytest

from placeflow.operators import place_matching, school_audits
from placeflow.relational import graph, joins, membership
from placeflow.relational.joins import (
    hot_keys,
    lookup_join,
    materialize_with_hot_keys,
    skew_join,
)
from placeflow.relational.sequences import (
    Ordering,
    as_of_join,
    with_next,
    with_previous,
    with_running_total,
)
from placeflow.relational.similarity import find_similar_sets
from placeflow.session import get_shuffle_partitions
from tests.plain import pages as plain_pages
from tests.plain import places as plain_places
from tests.plain.base import group_by_key
from tests.support import assert_same_rows, at, find_plan_nodes, collect_tuples

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_regular_join(spark, how):
    left_df = spark.range(300).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    right_df = spark.range(200).selectExpr("id div 2 AS key", "id AS value")
    assert_same_rows(
        skew_join(left_df, right_df, ["key"], how), left_df.join(right_df, "key", how)
    )


def test_skew_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(9000).selectExpr("id", "IF(id % 10 = 0, id, 7) AS key")
    joined_df = skew_join(df, spark.range(9000).toDF("key"), ["key"])
    partition_counts = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 6000


def test_skew_join_distributes_identical_rows_across_partitions(spark):
    joined_df = skew_join(
        spark.range(9000).selectExpr("id div 9000 AS key"),
        spark.range(9).toDF("key"),
        ["key"],
    )
    assert joined_df.selectExpr("spark_partition_id()").distinct().count() > 1


@pytest.mark.parametrize(
    ("size", "broadcast"), [(1000, [["key", "value"]]), (5000, [])]
)
def test_lookup_join_never_broadcasts_underestimated_left_side(spark, size, broadcast):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    df = spark.range(3).selectExpr("id", "explode(sequence(1, 2000)) AS number")
    df = df.selectExpr(
        "id", "CASE number % 3 WHEN 0 THEN 7L WHEN 1 THEN number END AS key"
    )
    lookup_df = spark.range(size).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(df, lookup_df, ["key"])
    assert [
        list(node.schema().fieldNames())
        for node in find_plan_nodes(joined_df, "BroadcastExchange")
    ] == broadcast
    assert_same_rows(joined_df, df.join(lookup_df, "key"))


def test_hot_keys_are_detected_relative_to_partition_size(spark):
    num_partitions = get_shuffle_partitions(spark)
    counts_df = spark.range(1000).selectExpr(
        "id AS key", "IF(id = 7, 999, 1) * 1000000L AS rows"
    )
    assert list(hot_keys(counts_df, ["key"], "rows").values()) == [num_partitions]
    assert hot_keys(counts_df.where("key <> 7"), ["key"], "rows") == {}


@pytest.mark.parametrize("max_tracked", [0, joins.MAX_TRACKED_KEYS])
def test_materialize_detects_hot_keys_for_multiple_joins(
    spark, monkeypatch, max_tracked
):
    monkeypatch.setattr(joins, "MAX_TRACKED_KEYS", max_tracked)
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS a", "IF(id < 17000, NULL, id) AS b"
    )
    materialized_df, get_hot_keys = materialize_with_hot_keys(df, ["a"], ["b"])
    expected = hot_keys(df, ["a"], also=[["b"]])
    assert (
        materialized_df.count() == 30_000
        and len(expected) == 2
        and get_hot_keys().keys() == expected.keys()
    )
    assert all(
        0 <= get_hot_keys()[key] - num_splits <= 1
        for key, num_splits in expected.items()
    )
    assert materialize_with_hot_keys(df.where("false"), ["a"])[1]() == {}


@pytest.mark.parametrize("words", [2, membership.FILTER_WORDS])
def test_bloom_filter_stays_selective_and_correct_when_keys_exceed_capacity(
    spark, monkeypatch, words
):
    monkeypatch.setattr(membership, "FILTER_WORDS", words)
    df = spark.range(3000).selectExpr(
        "CAST(nullif(id, 5) AS int) AS key", "id AS word", "id AS bits"
    )
    keys_df = spark.range(0, 4000, 10).toDF("key")
    candidates_df = membership.bloom_filter(df, keys_df, ["key"])
    assert candidates_df.join(keys_df, "key").count() == 300
    assert candidates_df.count() < 310
    assert_same_rows(
        membership.anti_join(df, keys_df, ["key"]), df.join(keys_df, "key", "anti")
    )


@pytest.mark.parametrize("key_count", [100, 10_000, 290_000, 600_000])
def test_false_positive_rate_stays_low_as_key_count_grows(
    spark, as_on_a_cluster, monkeypatch, key_count
):
    monkeypatch.setattr(membership, "FILTER_WORDS", 100_000)
    candidates_df = membership.bloom_filter(
        spark.range(-50_000, 50_000), spark.range(key_count), ["id"]
    )
    false_positives, true_positives = candidates_df.selectExpr(
        "count_if(id < 0)", f"count_if(id BETWEEN 0 AND {key_count - 1})"
    ).first()
    assert false_positives < 0.01 * 50_000 and true_positives == min(key_count, 50_000)


def test_sliced_windows_match_native_window_functions(spark):
    df = spark.range(500).selectExpr(
        "id", "greatest(id % 5, 3) AS key", "IF(hash(id) % 9 = 0, id, NULL) AS value"
    )
    ordering = Ordering(["key"], ["id"], "id div 7")
    result_df = with_next(
        with_previous(df, ordering, "value", "earlier"), ordering, "value", "later"
    )
    expected_df = df.selectExpr(
        "id",
        "lag(value) IGNORE NULLS OVER (PARTITION BY key ORDER BY id) AS earlier",
        "lead(value) IGNORE NULLS OVER (PARTITION BY key ORDER BY id) AS later",
        "sum(id) OVER (PARTITION BY key ORDER BY id) AS running",
        "sum(id) OVER (PARTITION BY key) AS total",
    )
    assert_same_rows(
        with_running_total(result_df, ordering, "id", "running", "total").select(
            *expected_df.columns
        ),
        expected_df,
    )


def test_as_of_join_returns_latest_state_at_or_before_timestamp(spark, rng):
    history = [
        (rng.choice("aaab"), at(rng.randrange(5, 40) * 450), state)
        for state in range(60)
    ]
    lookups = [
        (rng.choice(["a", "a", "b", "c", None]), at(rng.randrange(45) * 450), row_id)
        for row_id in range(200)
    ]
    df = spark.createDataFrame(lookups, "key string, moment timestamp, row int")
    joined_df = as_of_join(
        df,
        spark.createDataFrame(history, "key string, moment timestamp, state int"),
        "key",
        "moment",
        "state",
    )
    expected = [
        (
            key,
            timestamp,
            row_id,
            max(
                (
                    entry
                    for entry in history
                    if entry[0] == key and entry[1] <= timestamp
                ),
                default=[None],
            )[-1],
        )
        for key, timestamp, row_id in lookups
    ]
    assert_same_rows(joined_df, expected)


def create_edge_df(spark, edges):
    return spark.createDataFrame(edges, "source string, target string")


def test_connected_components_of_long_chain_star_and_cycle(spark, rng):
    chain = [f"chain {i}" for i in rng.sample(range(1500), 1500)]
    spokes = [f"spoke {i}" for i in range(1500)]
    cycle = ["x", "y", "z"]
    edges = [
        *pairwise(chain),
        *(("hub", spoke) for spoke in spokes),
        *pairwise(cycle * 2),
        ("self", "self"),
    ]
    actual = collect_tuples(
        graph.connected_components(create_edge_df(spark, edges), block_size=400)
    )
    components = [
        sorted(node for node, _ in rows)
        for rows in group_by_key(actual, lambda row: row[1]).values()
    ]
    assert sorted(components) == sorted(
        map(sorted, [chain, ["hub", *spokes], cycle, ["self"]])
    )
    assert {component for _, component in actual} == {nodes[0] for nodes in components}


def test_nearest_goals_across_blocks(spark):
    chain = [f"{'ab'[i // 100]}{i:03}" for i in range(200)]
    edges = [
        *pairwise(chain),
        ("b199", "goal 2"),
        ("b199", "goal 1"),
        ("goal 1", "a000"),
        ("c", "a050"),
        ("d", "e"),
        ("e", "d"),
    ]
    goals_df = spark.createDataFrame([("goal 1",), ("goal 2",)], "node string")
    expected = [(node, 200 - i, "goal 1") for i, node in enumerate(chain)]
    expected += [("c", 151, "goal 1"), ("goal 1", 0, "goal 1"), ("goal 2", 0, "goal 2")]
    assert_same_rows(
        graph.nearest_goals(
            create_edge_df(spark, edges), goals_df, "left(source, 1)", block_size=70
        ),
        expected,
    )


def test_chain_ends_distinguishes_long_chains_from_cycles(spark):
    edges = [
        *pairwise(map(str, range(71))),
        ("tail", "x"),
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
    ]
    expected = [(str(i), "70", 70 - i) for i in range(70)] + [
        (node, None, None) for node in ("tail", *"xyz")
    ]
    assert_same_rows(graph.chain_ends(create_edge_df(spark, edges)), expected)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(2, 5)])
def test_find_similar_sets_returns_all_matching_pairs(spark, rng, threshold):
    base_sets = [
        rng.sample(range(60), size) for size in (1, 2, 3, 5, 8, 10, 11, 13, 30)
    ]
    sets = {
        f"{base_id}-{variant}": {
            "staple",
            *(str(token) for token in tokens if rng.random() < 0.85),
        }
        for base_id, tokens in enumerate(base_sets)
        for variant in range(12)
    }
    df = spark.createDataFrame(
        [(name, list(tokens)) for name, tokens in sets.items()],
        "id string, tokens array<string>",
    )
    assert_same_rows(
        find_similar_sets(df, threshold, paired_size=10),
        plain_pages.similar_sets(sets, float(threshold)),
    )


def generate_coordinates(rng, count, stddev_degrees):
    """Yield (index, latitude, longitude) around a town, the date line and the pole. Every fifth has no jitter."""
    for i in range(count):
        latitude, longitude = rng.choice(
            [(41.2, -96.5)] * 4 + [(-17.0, 180.0), (90.0, rng.uniform(-180, 180))]
        )
        stddev = stddev_degrees * (i % 5 > 0)
        yield i, min(rng.gauss(latitude, stddev), 90.0), (
            rng.gauss(longitude, stddev) + 180
        ) % 360 - 180


def create_df_and_records(spark, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return df, [SimpleNamespace(**dict(zip(df.columns, row))) for row in rows]


PLACE_SCHEMA = "place_id string, shop_name string, latitude double, longitude double"
SCHOOL_SCHEMA = (
    "location_name string, el_pos int, school string, latitude double, longitude double"
)


def test_near_duplicates_in_dense_cells(spark, rng):
    rows = [
        (f"p{i}", "".join(rng.choices("abÉ😀", k=rng.randint(1, 10))), *coords)
        for i, *coords in generate_coordinates(rng, 400, 0.001)
    ]
    places_df, places = create_df_and_records(spark, rows, PLACE_SCHEMA)
    actual = collect_tuples(
        place_matching.find_near_duplicates(places_df, cell_capacity=20)
    )
    assert_same_rows(actual, plain_places.near_duplicates(places))


def test_place_counts_and_nearest_place_in_dense_cells(spark, rng):
    places_df, places = create_df_and_records(
        spark,
        [
            (f"p{i}", "", *coords)
            for i, *coords in generate_coordinates(rng, 1500, 0.005)
        ],
        PLACE_SCHEMA,
    )
    rows = [
        ("town", i, "", *coords)
        for i, *coords in generate_coordinates(rng, 150, 0.01)
        if coords[0] < 90
    ]
    schools_df, schools = create_df_and_records(spark, rows, SCHOOL_SCHEMA)
    result_df = place_matching.count_places_near_schools(
        schools_df, places_df.where("latitude < 90"), cell_capacity=30
    )
    assert_same_rows(
        result_df,
        plain_places.find_places_near_schools(
            schools, [place for place in places if place.latitude < 90]
        ),
    )


def test_campus_clustering_in_dense_cells(spark, rng):
    rows = [
        ("town", i, rng.choice(["Elm", "ELM ", "Oak"]), *coords)
        for i, *coords in generate_coordinates(rng, 600, 0.003)
    ]
    schools_df, schools = create_df_and_records(
        spark, [row for row in rows if row[3] < 90], SCHOOL_SCHEMA
    )
    assert_same_rows(
        school_audits.cluster_campuses(schools_df, cell_capacity=3),
        plain_places.campuses(schools),
    )
