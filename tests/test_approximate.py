"""Approximate answers stay within their stated bounds of the exact values."""

import math
import os
from collections import Counter, defaultdict

import pytest

import brute
from linkpulse.plans import stores, streams

FOLDERS = ["sf0.001", "odd"]


def folder_path(data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} tables not present")
    return path


def within_rank(values, got, q, slack=0.01):
    """``got`` sits at a rank within ``slack * n`` of rank ceil(q * n) of the sorted values."""
    n = len(values)
    target = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) <= 1e-6 * max(1.0, abs(v))]
    return any(abs(r - target) <= slack * n + 1e-9 for r in ranks)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_vehicles_per_link(spark, data_root, folder):
    path = folder_path(data_root, folder)
    exact = defaultdict(set)
    for r in brute.rows(path, "raw_positions"):
        if r["link"] is not None and r["name"] is not None:
            exact[r["link"]].add(r["name"])
    got = {r["link"]: r["vehicles"] for r in stores.approx_distinct_vehicles_per_link(spark, path).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - len(v)) <= 0.1 * len(v) for k, v in exact.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_speed_percentiles(spark, data_root, folder):
    path = folder_path(data_root, folder)
    speeds = defaultdict(list)
    for r in brute.rows(path, "raw_positions"):
        if r["link"] is not None and r["speed"] is not None and r["speed"] >= 0:
            speeds[r["link"]].append(r["speed"])
    rows = stores.approx_speed_percentiles(spark, path).collect()
    assert {r["link"] for r in rows} == set(speeds)
    for r in rows:
        values = sorted(speeds[r["link"]])
        assert r["observations"] == len(values)
        for q, name in ((0.5, "p50"), (0.85, "p85"), (0.95, "p95")):
            assert within_rank(values, r[name], q)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_links(spark, data_root, folder):
    path = folder_path(data_root, folder)
    counts = Counter(r["link"] for r in brute.rows(path, "raw_positions") if r["link"] is not None)
    tenth = sorted(counts.values(), reverse=True)[: 10][-1]
    rows = stores.approx_heavy_links(spark, path).collect()
    assert len(rows) == min(10, len(counts)) and len({r["link"] for r in rows}) == len(rows)
    for r in rows:
        assert abs(r["observations"] - counts[r["link"]]) <= 0.01 * counts[r["link"]]
        assert counts[r["link"]] >= 0.99 * tenth


@pytest.mark.parametrize("folder", FOLDERS)
def test_event_lag_percentiles(spark, data_root, folder):
    path = folder_path(data_root, folder)
    lags = defaultdict(list)
    for r in brute.distinct_records(path):
        t = brute.decode(r["value"])["time"]
        if t is not None:
            ts = r["timestamp"].replace(tzinfo=None)
            lags[r["partition"]].append((ts - t).total_seconds())
    rows = stores.event_lag_percentiles(spark, path).collect()
    assert {r["partition"] for r in rows} == set(lags)
    for r in rows:
        values = sorted(lags[r["partition"]])
        assert r["records"] == len(values)
        assert within_rank(values, r["p50"], 0.5) and within_rank(values, r["p99"], 0.99)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_vehicles_per_minute(spark, data_root, folder):
    path = folder_path(data_root, folder)
    exact = defaultdict(set)
    for r in brute.rows(path, "position_messages"):
        d = brute.decode(r["value"])
        if d["name"] is not None and d["time"] is not None:
            exact[d["time"].replace(second=0)].add(d["name"])
    got = {r["window_start"]: r["vehicles"] for r in streams.stream_distinct_vehicles_per_minute(spark, path).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - len(v)) <= 0.1 * len(v) for k, v in exact.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_watermarked_rows_are_final(spark, data_root, folder):
    path = folder_path(data_root, folder)
    exact = {(r["time"], r["link"]): (r["vcount"], r["vspeed"]) for r in streams.stream_link_stats_complete(spark, path).collect()}
    rows = streams.stream_link_stats_watermarked(spark, path).collect()
    assert rows
    for r in rows:
        vcount, vspeed = exact[(r["time"], r["link"])]
        assert r["vcount"] == vcount
        assert (r["vspeed"] is None and vspeed is None) or abs(r["vspeed"] - vspeed) < 1e-9
