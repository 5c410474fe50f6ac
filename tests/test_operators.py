"""Test generic operators against brute-force references, including skewed keys, nulls and long graph paths."""

from fractions import Fraction
from itertools import pairwise
from random import Random

import pytest

from landloom.functions import wkt
from landloom.operators import features, overlay
from landloom.operators.box_join import BoxLayer, box_join, box_self_join
from landloom.operators.comparison import diff_by_key, profile_columns, reconcile
from landloom.operators.components import with_component_id
from landloom.operators.density import cluster_by_density
from landloom.operators.dissolve import dissolve
from landloom.operators.fuzzy_join import FuzzyIndex
from landloom.operators.lookup import BROADCAST_SETTING, Lookup
from landloom.operators.nearest import find_nearest_on_sphere
from landloom.operators.ordered import OrderedGroups
from landloom.operators.pattern_join import PatternIndex
from landloom.operators.phrase_join import find_mentions
from tests.support import geometry, lattice, matching
from tests.support.compare import assert_rows, connected_components, group_by_key
from tests.support.plans import sum_shuffle_metric


def random_texts(rng, alphabet, count, max_length):
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
            for _ in range(count)
        }
    )


def column(spark, name, values):
    return spark.createDataFrame([(value,) for value in values], f"{name} string")


@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_join_matches_native_join(spark, either_size, null_safe):
    facts_df = spark.range(600, numPartitions=6).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN int(id) END AS key"
    )
    dim_df = spark.createDataFrame(
        [(7, "a"), (7, "b"), (4, "c"), (None, "d"), (5, "e")],
        "key bigint, label string",
    )
    lookup = Lookup.of(dim_df)
    for how in ("inner", "left", "semi", "anti"):
        expected_df = facts_df.join(
            dim_df,
            (
                facts_df.key.eqNullSafe(dim_df.key)
                if null_safe
                else facts_df.key == dim_df.key
            ),
            how,
        ).drop(dim_df.key)
        assert_rows(
            lookup.join(facts_df, "key", how, null_safe=null_safe),
            expected_df.collect(),
        )


def test_lookup_join_spreads_duplicate_hot_key_rows_across_partitions(
    spark, as_if_large
):
    facts_df = spark.range(32_000, numPartitions=32).selectExpr("7L AS key")
    joined_df = Lookup.of(spark.range(100).selectExpr("id AS key", "id AS label")).join(
        facts_df, "key"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 32_000 and max(partition_sizes) <= 32_000 / 3


@pytest.mark.parametrize("hot_side", ["facts", "table"])
def test_lookup_join_spreads_single_partition_hot_key_on_either_side(
    spark, as_if_large, hot_side
):
    skewed_df = spark.range(32_000, numPartitions=1).selectExpr(
        "7L AS key", "id AS row"
    )
    small_df = spark.range(100).selectExpr("id AS key", "id AS _key0")
    facts_df, dim_df = (
        (skewed_df, small_df) if hot_side == "facts" else (small_df, skewed_df)
    )
    rows = (
        Lookup.of(dim_df)
        .join(facts_df, "key", "left")
        .selectExpr("row", "_key0", "spark_partition_id()")
        .collect()
    )
    assert sorted(row[0] for row in rows if row[1] == 7) == list(range(32_000))
    assert len(rows) == 32_000 + 99 * (hot_side == "table")
    assert max(map(len, group_by_key(rows, lambda row: row[2]).values())) <= 32_000 / 3


def test_lookup_is_broadcast_only_within_size_threshold(spark, configure):
    lookup = Lookup.of(
        spark.range(100).selectExpr(
            "id", "array(named_struct('text', repeat('x', 1000))) AS payload"
        )
    )
    assert 100_000 < lookup.size_bytes < 120_000
    for threshold, strategy in (
        (lookup.size_bytes, "BroadcastHashJoin"),
        (lookup.size_bytes - 1, "SortMergeJoin"),
    ):
        configure(BROADCAST_SETTING, str(threshold))
        assert (
            strategy
            in lookup.join(spark.range(10), "id")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )


def test_ordered_groups_match_native_window_functions(spark, as_if_large):
    df = spark.range(900).selectExpr(
        "CASE WHEN id % 3 = 0 THEN id % 20 WHEN id % 3 = 1 THEN 5 END AS key",
        "id",
        "nullif(id % 7, 0) AS value",
    )
    groups = OrderedGroups.of(df, ["key"], ["id"])
    assert groups.chunked.where("key = 5").select("_chunk").distinct().count() > 2
    result = (
        groups.with_row_number("n")
        .with_neighbour("before", "value")
        .with_neighbour("after", "value", following=True)
        .with_running("peak", "max", "value")
    )
    window = "PARTITION BY key ORDER BY id"
    expected_df = df.selectExpr(
        "*",
        *[
            f"{function} OVER ({window})"
            for function in ("row_number()", "lag(value)", "lead(value)")
        ],
        f"max(value) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    )
    assert_rows(result.result(), expected_df.collect())


def test_pattern_join_matches_regex_reference(spark):
    rng = Random(1)
    names = random_texts(rng, "aAb%_\\\né", 400, 6)
    texts = random_texts(rng, "aAbb%_\\\nÉ🌲", 1500, 7)
    expected = [
        (text, name)
        for name in names
        for text in texts
        if matching.as_regex(name).fullmatch(text.lower())
    ]
    index = PatternIndex(column(spark, "name", [*names, None]), "name")
    assert_rows(
        index.join(column(spark, "text", [*texts, None]), "text", "inner"), expected
    )


@pytest.mark.parametrize("wildcard_names", [0, 8, 400])
def test_left_pattern_join_preserves_duplicate_null_and_unmatched_texts(
    spark, wildcard_names
):
    rng = Random(2)
    names = random_texts(rng, "aAb\\é", 40, 4) + random_texts(
        rng, "aAb%_\\\né", wildcard_names, 6
    )
    names = sorted(
        {*names, "aab", "AAB", "ΟΔΟΣ", "İa"}
        | ({"aab%", "%aab", "a_b"} if wildcard_names else set())
    )
    texts = [
        *random_texts(rng, "aAbb%_\\\nÉ🌲", 1500, 7),
        *names,
        "aabaab",
        "οδος",
        "",
        "",
        None,
        None,
    ]
    patterns = {name: matching.as_regex(name) for name in names}

    def find_matching_names(text):
        return [
            name
            for name in names
            if text is not None and patterns[name].fullmatch(text.lower())
        ]

    expected = [
        (text, name) for text in texts for name in find_matching_names(text) or [None]
    ]
    index = PatternIndex(column(spark, "name", [*names, None]), "name")
    assert_rows(index.join(column(spark, "text", texts), "text"), expected)


@pytest.mark.parametrize("limit", ["0", "0.05", "0.2"])
def test_fuzzy_join_matches_brute_force_scoring(spark, limit):
    rng = Random(2)
    names = random_texts(rng, "aabcdEİ🌲", 150, 24)
    names += [
        "".join(rng.choices("abcdefghijklmnop", k=length))
        for length in (*range(36, 46), 120)
    ]
    texts = {
        name[:position] + replacement + name[position + 1 :]
        for name in names
        for position in [rng.randint(0, len(name))]
        for replacement in ("", "b", "ze", name[position : position + 1])
    }
    scored = [
        (text, name, matching.jaro(text.lower(), name.lower()))
        for text in texts
        for name in names
    ]
    expected = [
        (text, name, float(distance))
        for text, name, distance in scored
        if distance <= Fraction(limit)
    ]
    index = FuzzyIndex(
        column(spark, "name", [*names, *names, None]), "name", float(limit)
    )
    assert_rows(
        index.match(column(spark, "text", [*texts, *texts, None]), "text"),
        expected,
        tolerance=0,
    )


def test_find_mentions_drops_nested_matches_and_keeps_partial_overlaps(spark):
    names_df = spark.createDataFrame(
        list(
            enumerate(
                ["Big Lake", "Lake", "Lake Road", "BIG-LAKE", "Café 2", "?!", None]
            )
        ),
        "number int, name string",
    )
    texts_df = spark.createDataFrame(
        [
            (1, "big lake road, then the LAKE"),
            (2, "x " * 3000 + "café 2"),
            (3, None),
            (4, "..."),
        ],
        "id int, text string",
    )
    expected = [
        (1, 1, 2, 0, "Big Lake"),
        (1, 2, 2, 2, "Lake Road"),
        (1, 6, 1, 1, "Lake"),
        (2, 3001, 2, 4, "Café 2"),
    ]
    assert_rows(
        find_mentions(texts_df, "id", "text", names_df, "name", "number"), expected
    )


def test_box_join_returns_each_intersecting_pair_once_for_any_box_size(
    spark, either_size
):
    rng = Random(3)

    def generate_boxes():
        squares = [
            (
                rng.randint(-600, 600),
                rng.randint(-600, 600),
                rng.choice([0, 1, 16, 64, 300, 10**9]),
            )
            for _ in range(250)
        ]
        return [
            (box_id, tuple(map(float, (x, y, x + side, y + side))))
            for box_id, (x, y, side) in enumerate(squares)
        ]

    left, right = generate_boxes(), generate_boxes()
    schema = (
        "id int, box struct<min_x: double, min_y: double, max_x: double, max_y: double>"
    )
    joined_df = box_join(
        *(BoxLayer(spark.createDataFrame(rows, schema)) for rows in (left, right))
    )
    expected = [
        (i, j)
        for i, a in left
        for j, b in right
        if all(a[k] <= b[k + 2] and b[k] <= a[k + 2] for k in (0, 1))
    ]
    assert_rows(joined_df.select("a.id", "b.id"), expected)


@pytest.mark.parametrize("crowd", [5, 1000])
def test_box_self_join_returns_each_pair_once_and_preserves_payload_columns(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr("landloom.operators.box_join.CROWD", crowd)
    rng, rows = Random(5), []
    for box_id in range(200):
        x = rng.randint(-600, 600)
        y = rng.randint(-600, 600)
        side = rng.choice([0, 1, 16, 64, 300, 10**9])
        box = tuple(map(float, (x, y, x + side, y + side)))
        rows.append((box_id, rng.choice([None, 1, 1, 2]), f"note {box_id:03}", box))
    schema = "id int, owner int, note string, box struct<min_x: double, min_y: double, max_x: double, max_y: double>"
    layer = BoxLayer(spark.createDataFrame(rows, schema))
    result = box_self_join(
        layer,
        "id",
        "(a.owner = b.owner) IS NOT TRUE",
        lambda a, b: f"{a}.owner = {b}.owner",
        bulky=("note",),
    )
    expected = [
        (a_note, b_note)
        for i, a_owner, a_note, a in rows
        for _, b_owner, b_note, b in rows[i:]
        if (a_owner is None or a_owner != b_owner)
        and all(a[k] <= b[k + 2] and b[k] <= a[k + 2] for k in (0, 1))
    ]
    assert_rows(
        result.pairs.selectExpr("least(a.note, b.note)", "greatest(a.note, b.note)"),
        expected,
    )


def test_overlap_join_shuffles_only_polygons_near_another_owner(spark, as_if_large):
    def make_square_wkt(x):
        return f"POLYGON (({x} 1, {x + 10} 1, {x + 10} 11, {x} 11, {x} 1))"

    rows = [(owner_id, make_square_wkt(1000 * owner_id)) for owner_id in range(300)] + [
        (300, make_square_wkt(6))
    ]
    layer = overlay.distinct_shapes(
        spark.createDataFrame(rows, "owner int, geometry string"), "min(owner) AS owner"
    )
    overlaps_df = overlay.contested_overlaps(
        features.filter_polygons(layer), "owner"
    ).select("overlap_m2")
    assert sum_shuffle_metric(overlaps_df, "shuffleRecordsWritten") == 2
    assert_rows(overlaps_df, [(40.0,)])


def test_near_duplicate_polygons_are_connected_with_linear_edge_count(spark):
    df = spark.range(3000).selectExpr(
        "concat('POLYGON ((0 0, 300 0, ', id / 100, ' 300, 0 0))') AS geometry"
    )
    polygons_df = features.filter_polygons(overlay.distinct_shapes(df))
    edges = [
        tuple(edge) for edge in overlay.build_intersection_edges(polygons_df).collect()
    ]
    components = connected_components({node for edge in edges for node in edge}, edges)
    assert len(edges) <= 9 * 3000
    assert len(components) == 3000 and all(
        len(component) == 3000 for component in components.values()
    )


def test_connected_components_converge_over_multiple_iterations(spark):
    rng = Random(4)
    edges = [
        *pairwise(range(1500)),
        *((2000, leaf) for leaf in range(2001, 2700)),
        (2900, 2900),
    ]
    edges += [
        (rng.randrange(3000, 4000), rng.randrange(3000, 4000)) for _ in range(600)
    ]
    rng.shuffle(edges)
    labelled_df = with_component_id(
        spark.range(4000),
        "id",
        spark.createDataFrame(edges, "a bigint, b bigint"),
        block_links=100,
    )
    actual = [
        sorted(row.id for row in rows)
        for rows in group_by_key(
            labelled_df.collect(), lambda row: row.component
        ).values()
    ]
    assert_rows(
        actual,
        {
            tuple(sorted(component))
            for component in connected_components(range(4000), edges).values()
        },
    )


def test_density_clustering_matches_dbscan_near_distance_threshold(spark):
    rng = Random(5)
    cluster_origins = [
        (1.22 * grid_x + rng.uniform(0, 0.2), 3.0 * grid_y + rng.uniform(0, 0.3))
        for grid_x in range(8)
        for grid_y in range(4)
    ]
    points = [
        (x + rng.uniform(0, 0.25), y + rng.uniform(0, 0.25))
        for x, y in cluster_origins
        for _ in range(25)
    ]
    points += (
        [(rng.uniform(-9, 0), rng.uniform(-9, 9)) for _ in range(150)]
        + [(50.0, 50.0)] * 400
        + [(51.0, 50.0)] * 4
    )
    points_df = spark.createDataFrame(
        [(point_id, *point) for point_id, point in enumerate(points)],
        "id bigint, x double, y double",
    )
    assert_rows(
        cluster_by_density(points_df, "id", 1.0, 3),
        geometry.dbscan(dict(enumerate(points)), 1.0, 3),
    )


def test_nearest_neighbour_search_handles_antimeridian_and_poles(spark):
    rng = Random(6)
    points, places = (
        [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(count)]
        for count in (300, 12)
    )
    expected = []
    for point_id, *position in points:
        distance, place = min(
            (float(geometry.great_circle_distance(*position, *coords)), place)
            for place, *coords in places
        )
        expected.append((point_id, place, distance))
    dfs = [
        spark.createDataFrame(rows, f"{key} int, latitude double, longitude double")
        for rows, key in ((points, "id"), (places, "place"))
    ]
    assert_rows(find_nearest_on_sphere(dfs[0], "id", dfs[1], "place"), expected)


def test_dissolve_merges_large_group_by_tree_reduction(spark, jts):
    rng = Random(7)
    candidates = (
        lattice.polygon(
            rng, scale=10, origin=(rng.randrange(0, 400, 10), rng.randrange(0, 400, 10))
        )
        for _ in range(300)
    )
    wkts = [text for text in candidates if jts.is_valid_polygon(text)]
    df = spark.createDataFrame(
        [(1, i, 1, text) for i, text in enumerate(wkts)],
        "key int, number int, copies int, geometry string",
    )
    dissolved_df = dissolve(
        features.filter_polygons(df), "key", "number", ["copies"], per_merge=5
    )
    ((copies, dissolved_wkt),) = dissolved_df.selectExpr(
        "copies", wkt.write("shape.kind", "shape.members")
    ).collect()
    assert copies == len(wkts)
    assert jts.is_valid_polygon(dissolved_wkt)
    assert jts.area_between(dissolved_wkt, jts.union(wkts)) < 1e-4


def test_dissolve_handles_disjoint_clusters_within_a_key(spark, jts):
    def make_ring(x, y, side=3):
        return (
            f"({x} {y}, {x + side} {y}, {x + side} {y + side}, {x} {y + side}, {x} {y})"
        )

    wkts = [
        f"POLYGON ({make_ring(10 * cluster + offset, offset)})"
        for cluster in range(20)
        for offset in (0, 2, 5)
    ]
    wkts += [
        f"POLYGON ({make_ring(0, 50, 20)}, {make_ring(5, 55, 10)})",
        f"POLYGON ({make_ring(8, 58)})",
    ]
    rows = [(1, i, 1, text) for i, text in enumerate(wkts)] + [(2, 0, 1, wkts[0])]
    df = features.filter_polygons(
        spark.createDataFrame(rows, "key int, number int, copies int, geometry string")
    )
    dissolved_df = dissolve(df, "key", "number", ["copies"], per_merge=4)
    multi, single = sorted(
        dissolved_df.selectExpr(
            "key", "copies", wkt.write("shape.kind", "shape.members")
        ).collect()
    )
    assert (multi.copies, single.copies) == (len(wkts), 1) and jts.is_valid_polygon(
        multi[2]
    )
    assert jts.area_between(multi[2], jts.union(wkts)) < 1e-4


def test_reconcile_counts_duplicates_and_distinguishes_null_from_empty_string(spark):
    source_df = spark.createDataFrame(
        [("g", "a", None)] * 3 + [("g", "", "b"), (None, "x", "y")],
        "kind string, one string, other string",
    )
    replica_df = spark.createDataFrame(
        [
            ("g", "a", None),
            ("g", None, "a"),
            ("g", None, "b"),
            (None, "x", "y"),
            (None, "x", "y"),
        ],
        source_df.schema,
    )
    assert_rows(
        reconcile(source_df, replica_df, {"kind": "kind"}),
        [("g", 4, 3, 3, 2), (None, 1, 2, 0, 1)],
    )


def test_diff_by_key_uses_null_safe_equality(spark):
    old_df = spark.createDataFrame(
        [(1, None, 1), (2, "a", None), (3, "a", 1)], "key int, text string, number int"
    )
    new_df = spark.createDataFrame(
        [(1, None, 1), (2, None, 2), (4, None, None)], old_df.schema
    )
    changes_df = diff_by_key(old_df, new_df, "key", ["text", "number"]).select(
        "key", "change_kind", "changed_columns"
    )
    assert_rows(
        changes_df,
        [(2, "changed", "text,number"), (3, "removed", None), (4, "added", None)],
    )


def test_profile_columns_reports_every_column_of_empty_table(spark):
    profile_df = profile_columns(spark.createDataFrame([], "`it's` string, day date"))
    assert_rows(
        profile_df,
        [("it's", 1, 0, 0, 0, None, None, None), ("day", 2, 0, 0, 0, None, None, None)],
    )
