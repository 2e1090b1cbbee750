"""Test graph algorithms against brute-force results and on edge-case topologies."""

from collections import defaultdict
from datetime import date
from itertools import combinations, pairwise
from random import Random

import pyarrow.parquet as pq
import pytest

from devpulse.networks.people import build_community_history, detect_monthly_communities
from devpulse.networks.queries import developer_communities
from devpulse.operators import graphs
from devpulse.operators.propagation import propagate_labels
from devpulse.operators.similarity import find_similar_sets
from devpulse.sources.workspace import MaterializedResult
from tests.builders import (
    get_data_file_mtimes,
    make_event,
    make_flattened_events_df,
    make_df,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

JANUARY, FEBRUARY, MARCH = (date(2020, month, 1) for month in (1, 2, 3))


def make_memberships_df(spark, pairs):
    return make_df(spark, pairs, "member long, item long")


def test_connected_components_on_long_path_star_and_ring(spark):
    path = Random(0).sample(range(400), 400)
    star = range(1000, 1200)
    ring = [-1, -2, -3]
    edges = [*pairwise(path), *((star[7], node) for node in star), *pairwise(ring * 2)]
    components = defaultdict(set)
    for node, label in graphs.connected_components(
        make_df(spark, edges, "a long, b long")
    ).collect():
        components[label].add(node)
    assert sorted(components.values(), key=min) == [set(ring), set(path), set(star)]


def test_find_tree_roots_handles_deep_chains_and_returns_null_for_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 71)]
    cycles = [(100, 101), (101, 100), (200, 201), (201, 202), (202, 200), (203, 200)]
    roots_df = graphs.find_tree_roots(
        make_df(spark, chain + cycles, "node long, parent long")
    )
    expected_chain_rows = [(node, parent, 0, node) for node, parent in chain]
    assert collect_sorted_rows(roots_df) == expected_chain_rows + [
        (*edge, None, None) for edge in cycles
    ]


@pytest.mark.parametrize("iterations", [1, 6])
def test_page_rank_matches_synchronous_power_iteration(spark, iterations):
    rng, neighbours = Random(1), defaultdict(list)
    edges = {(rng.randrange(12), rng.randrange(9)) for _ in range(30)}
    for member, item in edges:
        neighbours["member", member].append(("item", item))
        neighbours["item", item].append(("member", member))
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(scores)
            + 0.85 * sum(scores[n] / len(neighbours[n]) for n in adjacent)
            for node, adjacent in neighbours.items()
        }
    items = sorted(node for node in scores if node[0] == "item")
    expected = [(node[1], len(neighbours[node]), scores[node]) for node in items]
    ranks_df = graphs.bipartite_page_rank(
        make_memberships_df(spark, edges), iterations, 0.85
    )
    assert_same_rows(collect_sorted_rows(ranks_df), expected)


def test_nearest_labels_propagate_from_both_ends_and_break_ties_alphabetically(spark):
    path = [(member, member + offset) for member in range(6) for offset in (0, 1)]
    labels_df = make_df(spark, [(0, "Zig"), (6, "Ada")], "item long, label string")
    nearest_df = graphs.find_nearest_labels(
        make_memberships_df(spark, [*path, (50, 50), (51, 50)]), labels_df
    )
    assert collect_sorted_rows(nearest_df) == [
        (1, "Zig", 1),
        (2, "Zig", 2),
        (3, "Ada", 3),
        (4, "Ada", 2),
        (5, "Ada", 1),
        (50, None, None),
    ]


def test_unreachable_items_are_not_checkpointed_at_every_hop(spark):
    path = [(member, member + offset) for member in range(8) for offset in (0, 1)]
    unreachable_edges = [(-1, -item) for item in range(1, 5001)]
    labels_df = make_df(spark, [(0, "Zig")], "item long, label string")
    mtimes_before = get_data_file_mtimes(spark.conf.get("spark.checkpoint.dir"))
    assert (
        graphs.find_nearest_labels(
            make_memberships_df(spark, path + unreachable_edges), labels_df
        ).count()
        == 5008
    )
    new_files = (
        get_data_file_mtimes(spark.conf.get("spark.checkpoint.dir")).keys()
        - mtimes_before.keys()
    )
    assert sum(pq.read_metadata(name).num_rows for name in new_files) < 3 * len(
        unreachable_edges
    )


def test_label_propagation_runs_until_convergence(spark):
    # Edge weights decrease along the chain, so the first label advances one member per iteration.
    chain = [
        (item + offset, item, 100 - 2 * item - offset)
        for item in range(32)
        for offset in (0, 1)
    ]
    member_labels_df, _ = propagate_labels(
        make_df(spark, chain, "member long, item long, weight long")
    )
    assert collect_sorted_rows(member_labels_df) == [
        (member, 0) for member in range(33)
    ]


@pytest.mark.parametrize("threshold, min_size", [(0.3, 1), (0.5, 3), (1.0, 2)])
def test_similarity_join_matches_brute_force_jaccard(spark, threshold, min_size):
    rng = Random(2)
    weights = [1 / rank for rank in range(1, 41)]
    sets = [
        set(rng.choices(range(40), weights, k=rng.randint(1, 9))) for _ in range(150)
    ]
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= min_size and len(a & b) / len(a | b) >= threshold
    ]
    pairs = [(member, item) for item, members in enumerate(sets) for member in members]
    assert expected
    assert (
        collect_sorted_rows(
            find_similar_sets(make_memberships_df(spark, pairs), threshold, min_size)
        )
        == expected
    )


def make_team_events(month: date, *teams: range) -> list[dict]:
    """Build push events from each team member to the team's two repositories on three days."""
    return [
        make_event(0, str(month.replace(day=day)), "PushEvent", repo=repo, actor=actor)
        for team in teams
        for actor in team
        for repo in (team[0], -team[0])
        for day in (1, 2, 3)
    ]


def test_one_off_contribution_or_bot_does_not_merge_communities(spark):
    cross_team_event = make_event(0, "2020-01-09", "PushEvent", repo=5, actor=1)
    bot_events = [
        make_event(0, "2020-01-09", "PushEvent", repo, actor=0, login="ci[bot]")
        for repo in (1, 5)
    ]
    events_df = make_flattened_events_df(
        spark,
        [
            *make_team_events(JANUARY, range(1, 5), range(5, 9)),
            cross_team_event,
            *bot_events,
        ],
    )
    communities_df = detect_monthly_communities(events_df).select(
        "actor_id", "community_id", "days", "days_inside"
    )
    other_actor_rows = [(actor, 1 if actor < 5 else 5, 6, 6) for actor in range(2, 9)]
    assert collect_sorted_rows(communities_df) == [(1, 1, 7, 6), *other_actor_rows]


def test_community_history_tracks_formation_merges_splits_and_dissolution(spark):
    events = [
        *make_team_events(JANUARY, range(1, 5), range(5, 9), range(20, 23)),
        *make_team_events(FEBRUARY, range(1, 9), range(30, 33)),
        *make_team_events(MARCH, range(1, 4), range(4, 9), range(30, 34)),
    ]
    history_df = build_community_history(
        detect_monthly_communities(make_flattened_events_df(spark, events)),
        date(2020, 2, 11),
    )
    assert collect_sorted_rows(history_df.drop("cohesion")) == [
        (JANUARY, 1, "before", 4, None, None, "merged"),
        (JANUARY, 5, "before", 4, None, None, "merged"),
        (JANUARY, 20, "before", 3, None, None, "dissolved"),
        (FEBRUARY, 1, "during", 8, "merged", 1, "split"),
        (FEBRUARY, 30, "during", 3, "formed", None, "continued"),
        (MARCH, 1, "after", 3, "split_off", 1, None),
        (MARCH, 4, "after", 5, "split_off", 1, None),
        (MARCH, 30, "after", 4, "continued", 30, None),
    ]


def test_edges_labels_and_communities_are_never_broadcast(spark, monkeypatch, capsys):
    original_init = MaterializedResult.__init__

    def init_with_explain(self, df, counting=None):
        # Run the query first: only the executed plan shows the join strategies chosen by AQE.
        df.collect()
        df.explain()
        original_init(self, df, counting)

    monkeypatch.setattr(MaterializedResult, "__init__", init_with_explain)
    events = [
        *make_team_events(JANUARY, range(1, 5), range(5, 9)),
        *make_team_events(FEBRUARY, range(1, 9)),
    ]
    assert (
        MaterializedResult(
            build_community_history(
                detect_monthly_communities(make_flattened_events_df(spark, events)),
                MARCH,
            )
        ).count
        == 3
    )
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    # The only broadcast allowed is the anti join that filters out bots, which runs once.
    assert joins and all("LeftAnti" in join for join in joins if "Broadcast" in join)


def test_communities_have_high_mean_cohesion(spark, any_dir):
    communities = developer_communities(spark, any_dir).collect()
    assert len({(row.month_start, row.community_id) for row in communities}) == len(
        communities
    )
    assert all(row.n_actors > 1 and 0 < row.cohesion <= 1 for row in communities)
    assert sum(row.cohesion for row in communities) >= 0.7 * len(communities)
