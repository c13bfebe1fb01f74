"""Test PageRank, shortest paths and connected components against brute force on small graphs and sample tables."""

from collections import Counter
from random import Random

import pytest

from tallyworks.catalog import QUERIES
from tallyworks.operators.components import connected_components
from tallyworks.operators.graphs import shortest_path_lengths, page_rank
from tallyworks.plain_sql import load_statement
from tests.support import frame, to_sorted_rows, run_sql, side_by_side


def brute_force_pagerank(nodes, edges, iterations) -> dict:
    scores = {node: 1 / len(nodes) for node in nodes}
    dangling_nodes = set(nodes) - {source for source, _, _ in edges}
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in dangling_nodes)
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def brute_force_distances(source_nodes, edges) -> dict:
    depths, frontier, depth = {}, set(source_nodes), 0
    while frontier:
        depths |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            target for source, target, *_ in edges if source in frontier
        } - set(depths), depth + 1
    return depths


def brute_force_components(links) -> list[tuple]:
    components = {member: {member} for member, _ in links}
    first_member_by_link = {}
    for member, link in links:
        if link:
            merged = (
                components[member]
                | components[first_member_by_link.setdefault(link, member)]
            )
            components |= dict.fromkeys(merged, merged)
    return sorted(
        (member, min(members), len(members)) for member, members in components.items()
    )


def test_page_rank_handles_dangling_nodes_self_loops_and_isolated_nodes(either_session):
    rng = Random(1)
    nodes = ["", "+", "lone", *map(str, range(30))]
    sources = ["", "", "+", *nodes[3:20]]
    targets = ["", "+", *nodes[5:]]
    edge_counts = Counter(
        (rng.choice(sources), rng.choice(targets)) for _ in range(150)
    )
    out_degrees = Counter(source for source, _ in edge_counts.elements())
    edges = [
        (source, target, count / out_degrees[source])
        for (source, target), count in edge_counts.items()
    ]
    scores_df = page_rank(
        frame(either_session, [(node,) for node in nodes], "node string"),
        frame(either_session, edges, "source string, target string, share double"),
        iterations=7,
    )
    assert dict(to_sorted_rows(scores_df)) == pytest.approx(
        brute_force_pagerank(nodes, edges, 7), rel=1e-12
    )


@pytest.mark.parametrize("length", [0, 5, 20])
def test_shortest_path_lengths_handles_chains_and_shortcuts(either_session, length):
    chain = [(str(node), str(node + 1)) for node in range(length)]
    edges = [*chain, ("3", "0"), ("6", "9"), ("island", "2"), ("2", "2")]
    edges += [
        (source, target) for source in ["1", *"abcdefgh"] for target in "abcdefgh0"
    ]
    distances_df = shortest_path_lengths(
        frame(either_session, [("0",)], "node string"),
        frame(either_session, edges, "source string, target string"),
    )
    assert dict(to_sorted_rows(distances_df)) == brute_force_distances(["0"], edges)


def test_connected_components_handles_long_chains_and_hot_keys(either_session):
    chain = [(f"m{i + step}", f"l{i}") for i in range(60) for step in (0, 1)]
    hot_link_rows = [(f"k{i}", "kiosk") for i in range(40)]
    hot_member_rows = [("guest", f"g{i}") for i in range(40)] + [
        ("friend", "g7"),
        ("friend", "g7"),
    ]
    links = [
        *chain,
        *hot_link_rows,
        *hot_member_rows,
        ("kiosk", None),
        ("alone", None),
        ("owner", "guest"),
    ]
    assert to_sorted_rows(
        connected_components(frame(either_session, links, "member string, link string"))
    ) == brute_force_components(links)


def load_site_graph(data_dir: str) -> tuple[set, list]:
    urls = set(
        run_sql(data_dir, load_statement("weblog_typed_load"))["url"].to_pylist()
    )
    return urls, to_sorted_rows(
        run_sql(data_dir, load_statement("url_transitions")).select(
            ["from_url", "to_url", "share"]
        )
    )


def expected_importance(data_dir: str) -> list[tuple]:
    scores = brute_force_pagerank(*load_site_graph(data_dir), iterations=20)
    return [(url, pytest.approx(scores[url], rel=1e-10)) for url in sorted(scores)]


def expected_depths(data_dir: str) -> list[tuple]:
    urls, edges = load_site_graph(data_dir)
    depths = brute_force_distances(urls & {"/index.html"}, edges)
    return [(url, depths.get(url)) for url in sorted(urls)]


def expected_groups(data_dir: str) -> list[tuple]:
    visits = to_sorted_rows(
        run_sql(data_dir, load_statement("access_typed_load")).select(
            ["user_id", "open_id"]
        )
    )
    return brute_force_components([(user, device) for user, device in visits if user])


EXPECTED = {
    "url_importance_rank": expected_importance,
    "url_click_depth": expected_depths,
    "visitor_identity_groups": expected_groups,
}


@pytest.fixture(scope="module", params=["small_tables", "awkward", "empty"])
def results(request, spark):
    data_dir = request.getfixturevalue(request.param)
    with side_by_side(
        request, lambda name: to_sorted_rows(QUERIES[name](spark, data_dir))
    ) as futures:
        yield data_dir, futures


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_brute_force(results, name):
    data_dir, futures = results
    assert futures[name].result() == EXPECTED[name](data_dir)
