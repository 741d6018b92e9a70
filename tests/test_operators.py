"""Tests for the generic operators against brute-force results, with a skewed key spanning many partitions."""

import random
from collections import defaultdict
from itertools import accumulate, combinations, pairwise
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from assayhouse.operators.constraints import NullViolation, require_not_null
from assayhouse.operators.dedup import (
    deduplicate_keep_first,
    deduplicate_keep_latest,
    top_per_key,
)
from assayhouse.operators.graph import (
    connected_components,
    compute_depths,
    shortest_hops,
    strong_components,
)
from assayhouse.operators.joins import (
    broadcast_if_small,
    prefilter_by_keys,
    salted_join,
)
from assayhouse.operators.ordering import (
    asof_join,
    number_rows_across_groups,
    number_rows,
    preceding,
    running,
)
from assayhouse.operators.similarity import find_one_edit_pairs
from assayhouse.storage.scratch import materialize
from tests.support import bag, make_df, collect_rows, spark_settings


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    """Disable partition coalescing and automatic broadcast joins, which would hide bugs on small inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with spark_settings(spark, settings):
        yield


@pytest.fixture
def events():
    """Return (key, id, value) rows sorted by id, with one hot key and some null keys and values."""
    rng = random.Random(3)
    keys = rng.choices(["hot", "a", "z", None], [12, 1, 1, 4], k=400)
    return [
        (key, 7 * index - 50, rng.choice([None, *range(-9, 9)]))
        for index, key in enumerate(keys)
    ]


@pytest.fixture
def shuffled(spark, events):
    return make_df(
        spark,
        "key string, id bigint, value bigint",
        random.Random(4).sample(events, len(events)),
    )


def group_by_key(events):
    groups = defaultdict(list)
    for event in events:
        groups[event[0]].append(event)
    return groups.values()


def test_keep_first_keeps_every_null_key_and_one_empty_key(spark):
    df = make_df(
        spark,
        "id int, key string",
        [(5, "a"), (1, "a"), (2, "A"), (3, None), (4, None), (7, ""), (6, "")],
    )
    assert sorted(collect_rows(deduplicate_keep_first(df, "key", ["id"]), "id")) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (6,),
    ]


def test_keep_latest_prefers_null_time_and_breaks_ties_by_lowest_id(spark):
    min_bigint = -(2**63)
    rows = [
        ("a", 9, 1),
        ("a", None, 2),
        ("b", 1, 3),
        ("b", 2, 4),
        ("b", 2, min_bigint),
        (None, 1, 6),
        (None, 2, 7),
    ]
    latest = deduplicate_keep_latest(
        make_df(spark, "key string, time int, id bigint", rows), ["key"], "time", "id"
    )
    assert sorted(collect_rows(latest, "id")) == [(min_bigint,), (2,), (7,)]


@pytest.mark.parametrize("spark_limit", ["1000", "2"])
def test_top_per_key(spark, events, shuffled, spark_limit):
    with spark_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": spark_limit}
    ):
        top = collect_rows(top_per_key(shuffled, ["key"], [F.desc("id")], 5, "place"))
    assert bag(top) == bag(
        (*row, rank)
        for group in group_by_key(events)
        for rank, row in enumerate(group[::-1][:5], 1)
    )


def test_number_rows(events, shuffled):
    numbered = number_rows(shuffled, ["id"], "number", after=2**40)
    assert bag(collect_rows(numbered)) == bag(
        (*event, row_number) for row_number, event in enumerate(events, 2**40 + 1)
    )


def test_number_rows_across_groups(spark):
    sizes = {
        (None, "z"): 2,
        (1, "b"): 300,
        (1, "c"): 1,
        **{(rank, f"a{rank}"): rank % 3 + 1 for rank in range(2, 40)},
    }
    rows = [
        (*group, position)
        for group, size in sizes.items()
        for position in range(1, size + 1)
    ]
    unordered = make_df(spark, "rank int, file string, position bigint", rows[::-1])
    numbered, total = number_rows_across_groups(
        unordered, "file", ["rank"], "position", "number", after=2**40
    )
    assert bag(collect_rows(numbered)) == bag(
        (*row, row_number) for row_number, row in enumerate(rows, 2**40 + 1)
    )
    assert total == len(rows)


@pytest.mark.parametrize("total, combine", [(F.sum, sum), (F.min, min), (F.max, max)])
def test_running_aggregate(events, shuffled, total, combine):
    def combine_non_null(acc, value):
        non_null = [x for x in (acc, value) if x is not None]
        return combine(non_null) if non_null else None

    assert bag(
        collect_rows(running(shuffled, ["key"], ["id"], total, F.col("value"), "total"))
    ) == bag(
        (*event, result)
        for group in group_by_key(events)
        for event, result in zip(
            group, accumulate((value for _, _, value in group), combine_non_null)
        )
    )


@pytest.mark.parametrize("count, block_rows", [(1, 1), (3, 10), (7, 2)])
def test_preceding(events, shuffled, count, block_rows):
    actual = collect_rows(
        preceding(shuffled, ["key"], ["id"], "id", count, "earlier", block_rows),
        "id",
        "earlier",
    )
    ids_by_key = [[row_id for _, row_id, _ in group] for group in group_by_key(events)]
    assert sorted(actual) == sorted(
        (row_id, ids[max(0, index - count) : index])
        for ids in ids_by_key
        for index, row_id in enumerate(ids)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, shuffled, how):
    lookup = make_df(
        spark,
        "key string, extra int",
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
    )
    salted = salted_join(shuffled, lookup, ["key"], how, spread_by=["id"])
    assert bag(collect_rows(salted)) == bag(
        collect_rows(shuffled.join(lookup, "key", how))
    )


def test_salted_join_rejects_join_types_that_duplicate_lookup_rows(shuffled):
    with pytest.raises(ValueError):
        salted_join(shuffled, shuffled, ["key"], "full", spread_by=["id"])


def test_asof_join(spark, events, shuffled):
    changes = [(key, since) for key, since, _ in events[::9]] + [("hot", None)]
    history = make_df(spark, "key string, since bigint", changes)
    matched = asof_join(
        shuffled,
        history,
        ["key"],
        at="id",
        since="since",
        value=F.col("since"),
        name="latest",
    )

    def get_latest_change(key, ts):
        change_times = [
            since
            for change_key, since in changes
            if key is not None and change_key == key and since is not None
        ]
        return max((since for since in change_times if since <= ts), default=None)

    assert bag(collect_rows(matched)) == bag(
        (key, ts, value, get_latest_change(key, ts)) for key, ts, value in events
    )


@pytest.mark.parametrize("max_rows, broadcast", [(400, True), (399, False)])
def test_broadcast_applies_only_within_max_rows(
    spark, events, shuffled, capsys, max_rows, broadcast
):
    summary = broadcast_if_small(shuffled, max_rows)
    spark.range(5).join(summary, "id").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast
    assert bag(collect_rows(summary)) == bag(events)


@pytest.mark.parametrize(
    "max_keys, kept", [(2, {"a", "z"}), (1, {"a", "z", "hot", None})]
)
def test_prefilter_applies_only_within_max_keys(
    spark, events, shuffled, max_keys, kept
):
    filtered = prefilter_by_keys(
        shuffled, make_df(spark, "key string", zip("aza")), ["key"], max_keys
    )
    assert bag(collect_rows(filtered)) == bag(
        event for event in events if event[0] in kept
    )


def bfs_distances(edges, origin):
    hops, frontier, distance = {}, {origin}, 0
    while frontier:
        distance += 1
        frontier = {dst for src, dst in edges if src in frontier and dst not in hops}
        hops.update(dict.fromkeys(frontier, distance))
    return hops


@pytest.mark.parametrize("shortcuts_per_link", [0, 16])
def test_shortest_hops_handles_cycles_with_and_without_path_doubling(
    spark, monkeypatch, shortcuts_per_link
):
    monkeypatch.setattr(
        "assayhouse.operators.graph._SHORTCUTS_PER_LINK", shortcuts_per_link
    )
    rng = random.Random(8)
    edges = [(rng.randrange(30), rng.randrange(30)) for _ in range(45)] + [
        (0, 0),
        (1, 2),
        (1, 2),
    ]
    origins = [0, 1, 5, 9, 99]
    paths = shortest_hops(
        make_df(spark, "origin int, node int", edges),
        make_df(spark, "origin int", zip(origins)),
    )
    expected = [
        (origin, *path)
        for origin in origins
        for path in bfs_distances(edges, origin).items()
    ]
    assert bag(collect_rows(paths)) == bag(expected)


def test_shortest_hops_traverses_long_chain(spark):
    chain = make_df(spark, "origin int, node int", pairwise(range(301)))
    paths = shortest_hops(chain, make_df(spark, "origin int", [(0,)]))
    assert sorted(collect_rows(paths)) == [(0, node, node) for node in range(1, 301)]


def test_shallow_search_materializes_only_edges_and_paths_from_origins(spark):
    chain = make_df(spark, "origin int, node int", pairwise(range(1001)))
    with patch(
        "assayhouse.operators.graph.materialize", side_effect=materialize
    ) as materialize_spy:
        shortest_hops(chain, make_df(spark, "origin int", [(998,)]))
    assert (
        sum(call.args[0].count() for call in materialize_spy.call_args_list) == 1000 + 2
    )


def test_strong_components_and_depths(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(30), rng.randrange(30)) for _ in range(40)] + [
        (41, 40),
        (40, 41),
    ]
    edges = [(origin, node) for origin, node in edges if origin != node]
    reachable = {node: bfs_distances(edges, node) for node in range(42)}
    cycle_nodes = [node for node in reachable if node in reachable[node]]
    expected = {
        node: min(other for other in reachable[node] if node in reachable[other])
        for node in cycle_nodes
    }
    assert (
        dict(
            collect_rows(
                strong_components(make_df(spark, "origin int, node int", edges))
            )
        )
        == expected
    )

    dag_edges = [
        (node, node + step)
        for node in range(40)
        for step in (1, 3)
        if node + step <= 40
    ]
    assert dict(
        collect_rows(compute_depths(make_df(spark, "origin int, node int", dag_edges)))
    ) == {node: node for node in range(1, 41)}


def test_connected_components_on_long_chain_star_and_ring(spark):
    nodes = random.Random(2).sample(range(1000), 700)
    chain = nodes[:400]
    star = nodes[400:650]
    ring = nodes[650:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise([*ring, ring[0]]),
        (2000, 2000),
    ]
    actual = connected_components(make_df(spark, "a int, b int", edges))
    assert bag(collect_rows(actual)) == bag(
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    previous[j + 1] + 1,
                    previous[j] + (left_char != right_char),
                )
            )
    return row[-1]


def test_one_edit_pairs(spark):
    rng = random.Random(6)
    rows = [
        (rng.choice("gh"), "".join(rng.choices("ab😀", k=rng.randint(0, 5))))
        for _ in range(250)
    ]
    pairs = find_one_edit_pairs(
        make_df(spark, "name string, text string", [*rows, (None, "a"), ("g", None)]),
        "name",
        "text",
    )
    assert bag(collect_rows(pairs)) == bag(
        (left_group, left, right)
        for (left_group, left), (right_group, right) in combinations(
            sorted(set(rows)), 2
        )
        if left_group == right_group and edit_distance(left, right) == 1
    )


def test_one_edit_pairs_finds_edits_at_every_position(spark):
    base = "abcdefghijklmnopq"
    variants = {
        base[:position] + inserted + base[position + delete_count :]
        for position in range(18)
        for delete_count in (0, 1)
        for inserted in ("", "X")
    }
    pairs = find_one_edit_pairs(
        make_df(spark, "name string, text string", [("g", text) for text in variants]),
        "name",
        "text",
    )
    expected = [
        pair for pair in combinations(sorted(variants), 2) if edit_distance(*pair) == 1
    ]
    assert bag(collect_rows(pairs, "a", "b")) == bag(expected)


def test_one_edit_pairs_compares_long_strings_without_truncation(spark):
    base = "ab" * 1500
    texts = [base, base + "c", base + "cd", base[:-2] + "ba", "x" + base[1:]]
    pairs = find_one_edit_pairs(
        make_df(spark, "name string, text string", [("g", text) for text in texts]),
        "name",
        "text",
    )
    assert bag(collect_rows(pairs, "a", "b")) == bag(
        [(texts[0], texts[1]), (texts[1], texts[2]), (texts[0], texts[4])]
    )


def test_require_not_null_reports_violating_columns(spark):
    df = make_df(
        spark, "a string, b string, c string", [("", None, None), ("x", None, "y")]
    )
    require_not_null(df, ["a"])
    with pytest.raises(NullViolation) as exc_info:
        require_not_null(df, ["a", "b", "c"])
    assert exc_info.value.null_counts == {"b": 2, "c": 1}
