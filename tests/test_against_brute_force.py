"""Queries without a simple SQL statement, checked against plain-Python walks of the rows."""

import heapq
import os
from collections import defaultdict

import pytest

import brute
from compare import normalise, spark_rows
from linkpulse.plans import network, stores, streams

FOLDERS = ["sf0.001", "odd"]


def folder_path(data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} tables not present")
    return path


def assert_rows(df, expected, digits=6):
    got, want = normalise(spark_rows(df), digits), normalise(expected, digits)
    assert got == want, (list(got - want)[:3], list(want - got)[:3])


@pytest.mark.parametrize("folder", FOLDERS)
def test_undecodable_messages(spark, data_root, folder):
    path = folder_path(data_root, folder)
    assert_rows(stores.undecodable_messages(spark, path), brute.undecodable(path))


@pytest.mark.parametrize("folder", FOLDERS)
def test_field_type_errors(spark, data_root, folder):
    path = folder_path(data_root, folder)
    assert_rows(stores.field_type_errors(spark, path), brute.field_type_errors(path))


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_message_report(spark, data_root, folder):
    path = folder_path(data_root, folder)
    assert_rows(stores.late_message_report(spark, path), brute.late_messages(path))


@pytest.mark.parametrize("folder", FOLDERS)
def test_stuck_vehicle_alerts(spark, data_root, folder):
    path = folder_path(data_root, folder)
    assert_rows(streams.stuck_vehicle_alerts(spark, path), brute.stuck_vehicles(path))


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_message_count_counts_every_record(spark, data_root, folder):
    path = folder_path(data_root, folder)
    assert spark_rows(streams.stream_message_count(spark, path)) == [(len(brute.rows(path, "position_messages")),)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_offset_gap_check(spark, data_root, folder):
    path = folder_path(data_root, folder)
    per = defaultdict(list)
    for r in brute.rows(path, "position_messages"):
        per[(r["topic"], r["partition"])].append(r["offset"])
    expected = []
    for (topic, part), offs in per.items():
        distinct = set(offs)
        expected.append((topic, part, min(offs), max(offs), len(distinct), max(offs) - min(offs) + 1 - len(distinct), len(offs) - len(distinct)))
    assert_rows(stores.offset_gap_check(spark, path), expected)


def dijkstra_all(arcs):
    graph = defaultdict(list)
    for a, b, c in arcs:
        graph[a].append((b, c))
    nodes = {a for a, _, _ in arcs} | {b for _, b, _ in arcs}
    out = {}
    for s in nodes:
        dist, heap = {s: 0.0}, [(0.0, s)]
        while heap:
            d, u = heapq.heappop(heap)
            if d > dist[u]:
                continue
            for v, c in graph[u]:
                if d + c < dist.get(v, float("inf")):
                    dist[v] = d + c
                    heapq.heappush(heap, (d + c, v))
        out.update({(s, t): d for t, d in dist.items() if t != s})
    return out


def test_free_flow_shortest_paths(spark, data_root):
    path = folder_path(data_root, "sf0.001")
    links = brute.rows(path, "road_links")
    expected = dijkstra_all([(r["from_node"], r["to_node"], r["length"] / r["free_flow_speed"]) for r in links])
    assert_rows(network.free_flow_shortest_paths(spark, path), [(a, b, d) for (a, b), d in expected.items()], digits=9)


def test_components_of_a_small_made_up_network(spark):
    from linkpulse.operators.network import strongly_connected_components

    links = [("AB", "A", "B"), ("BA", "B", "A"), ("BC", "B", "C"), ("CD", "C", "D"), ("DC", "D", "C"), ("DE", "D", "E")]
    df = spark.createDataFrame(
        [(lk, a, b, 100.0, 10.0, 0.2, 1, 0) for lk, a, b in links],
        "link string, from_node string, to_node string, length double, free_flow_speed double, jam_density double, lanes int, signal_group int",
    )
    got = sorted(map(tuple, strongly_connected_components(df).collect()))
    assert got == [("A", "A", 2), ("B", "A", 2), ("C", "C", 2), ("D", "C", 2), ("E", "E", 1)]


def test_observed_shortest_paths(spark, data_root):
    path = folder_path(data_root, "sf0.001")
    links = brute.rows(path, "road_links")
    spans = defaultdict(lambda: [float("inf"), float("-inf")])
    for r in brute.rows(path, "trajectories"):
        if r["link"] is not None and r["link"] not in ("trip_end", "waiting_at_origin_node"):
            s = spans[(r["name"], r["link"])]
            s[0], s[1] = min(s[0], r["t"]), max(s[1], r["t"])
    per_link = defaultdict(list)
    for (_, link), (lo, hi) in spans.items():
        per_link[link].append(hi - lo)
    arcs = []
    for r in links:
        d = per_link.get(r["link"])
        cost = sum(d) / len(d) + 5 if d else r["length"] / r["free_flow_speed"]
        arcs.append((r["from_node"], r["to_node"], cost))
    expected = [(a, b, c) for (a, b), c in dijkstra_all(arcs).items() if a.startswith("G") and b.startswith("G")]
    assert_rows(network.observed_shortest_paths(spark, path), expected, digits=6)


def closures(links, trajectories):
    """{link: (vehicles, stranded, extra seconds)} by a search of the whole network without each link."""
    arcs = {r["link"]: (r["from_node"], r["to_node"], r["length"] / r["free_flow_speed"]) for r in links}
    trips, uses = defaultdict(int), defaultdict(set)
    for r in trajectories:
        trip = (r["name"], r["orig"], r["dest"])
        trips[trip] = max(trips[trip], r["dn"])
        uses[r["link"]].add(trip)
    usual = dijkstra_all(list(arcs.values()))
    out = []
    for link in arcs.keys() & uses.keys():
        without = dijkstra_all([a for k, a in arcs.items() if k != link])
        stranded = extra = 0
        for trip in uses[link]:
            _, a, b = trip
            if a != b and (a, b) not in without:
                stranded += trips[trip]
            elif a != b:
                extra += trips[trip] * (without[a, b] - usual[a, b])
        out.append((link, sum(trips[t] for t in uses[link]), stranded, round(extra, 3)))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_link_closure_impact(spark, data_root, folder):
    path = folder_path(data_root, folder)
    expected = closures(brute.rows(path, "road_links"), brute.rows(path, "trajectories"))
    assert any(r[3] > 0 for r in expected)
    assert_rows(network.link_closure_impact(spark, path), expected, digits=2)


ROAD_LINKS = "link string, from_node string, to_node string, length double, free_flow_speed double, jam_density double, lanes int, signal_group int"


def test_closures_and_components_of_a_random_network(spark):
    import random

    from linkpulse.operators.network import link_closure_impact, strongly_connected_components
    from linkpulse.schemas import TRAJECTORY_SCHEMA

    rng = random.Random(2)
    nodes = [f"N{i}" for i in range(14)]
    # Made up: a sparse network with dead ends, parallel links and equal costs; trips to and from an unknown node.
    links = [(f"L{i}", *rng.sample(nodes, 2), 100.0 * rng.randint(1, 3), 10.0, 0.2, 1, 0) for i in range(26)]
    trips = [(i, str(i % 30), rng.randint(1, 5), rng.choice([*nodes, "X"]), rng.choice(nodes), 0.0, rng.choice(links)[0], 0.0, 0.0, 0.0) for i in range(120)]
    roads, rows = spark.createDataFrame(links, ROAD_LINKS), spark.createDataFrame(trips, TRAJECTORY_SCHEMA)
    as_dicts = lambda df: [r.asDict() for r in df.collect()]
    assert_rows(link_closure_impact(rows, roads), closures(as_dicts(roads), as_dicts(rows)), digits=2)
    reach = dijkstra_all([(a, b, 1.0) for _, a, b, *_ in links])
    used = {n for _, a, b, *_ in links for n in (a, b)}
    groups = {n: sorted(m for m in used if m == n or ((n, m) in reach and (m, n) in reach)) for n in used}
    assert_rows(strongly_connected_components(roads), [(n, g[0], len(g)) for n, g in groups.items()])
