"""Road-network graph queries: shortest travel times and strong connectivity.

Shortest paths use min-plus path doubling on an arc table: each round joins
the current best-known paths with themselves on the middle node, so after
``k`` rounds every shortest path of up to ``2**k`` links is known. Every
round is a shuffle join and an aggregation; its result is stored in the shared
work folder, so lineage stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.operators.positions import is_trip_end
from linkpulse.operators.trips import road_rows
from linkpulse.sources.store import stored


def _arcs(road_links: DataFrame, cost: F.Column) -> DataFrame:
    return road_links.select(F.col("from_node").alias("src"), F.col("to_node").alias("dst"), cost.alias("cost"))


def shortest_paths(arcs: DataFrame) -> DataFrame:
    """Least total cost for every ordered pair of distinct nodes joined by a directed path.

    ``arcs`` has columns ``src, dst, cost`` with non-negative costs. A
    shortest path visits each of the ``n`` nodes at most once, so it has at
    most ``n - 1`` links, and ``ceil(log2(n - 1))`` doubling rounds find all
    of them; no per-round convergence test is needed.
    """
    best = arcs.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.min("cost").alias("cost"))
    best = stored(best, "network")
    nodes = best.select(F.col("src").alias("node")).union(best.select(F.col("dst").alias("node"))).distinct().count()
    rounds = math.ceil(math.log2(nodes - 1)) if nodes > 2 else 0
    for _ in range(rounds):
        a, b = best.alias("a"), best.alias("b")
        longer = a.join(b, F.col("a.dst") == F.col("b.src")).where(F.col("a.src") != F.col("b.dst")).select(
            F.col("a.src").alias("src"), F.col("b.dst").alias("dst"), (F.col("a.cost") + F.col("b.cost")).alias("cost")
        )
        best = stored(best.unionByName(longer).groupBy("src", "dst").agg(F.min("cost").alias("cost")), "network")
    return best


def free_flow_shortest_paths(road_links: DataFrame) -> DataFrame:
    """Shortest free-flow travel time (length / free-flow speed) between all node pairs."""
    arcs = _arcs(road_links, F.col("length") / F.col("free_flow_speed"))
    return shortest_paths(arcs).select(
        F.col("src").alias("from_node"), F.col("dst").alias("to_node"), F.col("cost").alias("travel_time")
    )


def least_ancestors(nodes: DataFrame, arcs: DataFrame, steps: int = 2) -> DataFrame:
    """(node, label): the least node that reaches each node over ``arcs`` (src, dst), the node itself included.

    A node takes the least label of its neighbours and then that label's own
    label, which reaches it too, so the number of steps stays far below the
    length of the paths. No table of reachable pairs is built. The labels are
    stored every ``steps`` steps until nothing changes.
    """
    labels, state = nodes.select("node", F.col("node").alias("label")), None
    ahead = arcs.select(F.col("src").alias("node"), F.col("dst").alias("next"))
    while True:
        for _ in range(steps):
            sent = labels.join(ahead, "node").select(F.col("next").alias("node"), "label")
            near = labels.unionByName(sent).groupBy("node").agg(F.min("label").alias("label"))
            jump = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
            labels = near.join(jump, "label").select("node", F.least("label", "further").alias("label"))
        labels = stored(labels, "network")
        mark = labels.agg(F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))).first()
        if mark == state:
            return labels
        state = mark


def strongly_connected_components(road_links: DataFrame) -> DataFrame:
    """Per node: its component (the smallest node name in it) and the component's size.

    Every node takes the smallest name that reaches it as its color. That node
    and those of its color that lead back to it are a whole component. Found
    components leave the network and the rest is colored again.
    """
    ends = road_links.select(F.col("from_node").alias("src"), F.col("to_node").alias("dst")).distinct()
    left = stored(ends.select(F.explode(F.array("src", "dst")).alias("node")).distinct(), "network")
    found = left.select("node", F.col("node").alias("component")).limit(0)
    while not left.isEmpty():
        colors = least_ancestors(left, ends)
        colored = ends.join(colors.toDF("src", "color"), "src").join(colors.toDF("dst", "other"), "dst").where("color = other")
        # Turned round, the arcs of a color tell the least node that each one leads to.
        leads = least_ancestors(left, colored.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).toDF("node", "component")
        reached = stored(leads.join(colors, "node").where("component = label").select("node", "component"), "network")
        found = found.unionByName(reached)
        left = stored(left.join(reached, "node", "left_anti"), "network")
        ends = stored(ends.join(left.toDF("src"), "src", "left_semi").join(left.toDF("dst"), "dst", "left_semi"), "network")
    return found.withColumn("size", F.count("*").over(Window.partitionBy("component")))


def costs_without_link(arcs: DataFrame, best: DataFrame, wanted: DataFrame, steps: int = 4) -> DataFrame:
    """Least cost from ``src`` to every node whose best path may use the closed ``link``: (link, src, node, cost).

    ``arcs`` has (link, src, dst, cost), ``best`` the least cost of every pair
    with all links, nodes to themselves included, and ``wanted`` the pairs
    (link, src). Other nodes keep their cost. From them the affected ones are
    entered, and then searched step by step; those left out cannot be reached.
    """
    closed = wanted.join(arcs.select("link", F.col("src").alias("u"), F.col("dst").alias("v"), F.col("cost").alias("c")), "link")
    to_link = best.select("src", F.col("dst").alias("u"), F.col("cost").alias("before"))
    from_link = best.select(F.col("src").alias("v"), F.col("dst").alias("node"), F.col("cost").alias("after"))
    usual = best.select("src", F.col("dst").alias("node"), "cost")
    by_link = closed.join(to_link, ["src", "u"]).join(from_link, "v").join(usual, ["src", "node"])
    # Sums in another order differ in the last digits; a node taken for affected without need is searched all the same.
    over = F.col("before") + F.col("c") + F.col("after") <= F.col("cost") * (1 + 1e-9) + 1e-9
    affected = stored(by_link.where(over).select("link", "src", "node").distinct(), "network")
    into = arcs.select(F.col("link").alias("arc"), F.col("src").alias("from"), F.col("dst").alias("node"), F.col("cost").alias("step"))
    entries = affected.join(into, "node").where("arc != link")
    known = affected.withColumnRenamed("node", "from").withColumn("searched", F.lit(True))
    entries = stored(entries.join(known, ["link", "src", "from"], "left"), "network")
    outside = usual.withColumnRenamed("node", "from")
    costs = entries.where("searched IS NULL").join(outside, ["src", "from"]).groupBy("link", "src", "node").agg(F.min(F.col("cost") + F.col("step")).alias("cost"))
    within = entries.where("searched").select("link", "src", "from", "node", "step")
    state = None
    while True:
        for _ in range(steps):
            longer = costs.withColumnRenamed("node", "from").join(within, ["link", "src", "from"]).select("link", "src", "node", (F.col("cost") + F.col("step")).alias("cost"))
            costs = costs.unionByName(longer).groupBy("link", "src", "node").agg(F.min("cost").alias("cost"))
        costs = stored(costs, "network")
        mark = costs.agg(F.count("*"), F.sum(F.xxhash64("link", "src", "node", "cost").cast("decimal(38,0)"))).first()
        if mark == state:
            return affected.join(costs, ["link", "src", "node"], "left")
        state = mark


def link_closure_impact(trajectories: DataFrame, road_links: DataFrame) -> DataFrame:
    """Per used road link: vehicles on it, those stranded if it closes, and the extra seconds of the others.

    A trip is a name with its origin and destination and counts with the size of
    its platoon. Only trips whose best path may use the link are searched again.
    """
    arcs = road_links.select("link", F.col("from_node").alias("src"), F.col("to_node").alias("dst"), (F.col("length") / F.col("free_flow_speed")).alias("cost"))
    nodes = arcs.select(F.explode(F.array("src", "dst")).alias("src")).distinct()
    best = stored(shortest_paths(arcs.drop("link")).unionByName(nodes.select("src", F.col("src").alias("dst"), F.lit(0.0).alias("cost"))), "network")
    # A trip's links are at most those of the network.
    trips = trajectories.groupBy("name", "orig", "dest").agg(F.max("dn").alias("size"), F.collect_set("link").alias("links"))
    users = trips.select(F.explode("links").alias("link"), F.col("orig").alias("src"), F.col("dest").alias("node"), "size")
    users = stored(users.join(road_links.select("link"), "link", "left_semi").groupBy("link", "src", "node").agg(F.sum("size").alias("size")), "network")
    detours = costs_without_link(arcs, best, users.select("link", "src").distinct())
    usual = best.select("src", F.col("dst").alias("node"), F.col("cost").alias("usual"))
    again = detours.select("link", "src", "node", F.col("cost").alias("without"), F.lit(True).alias("affected"))
    pairs = users.join(usual, ["src", "node"], "left").join(again, ["link", "src", "node"], "left")
    at_home = F.col("src") == F.col("node")
    stranded = ~at_home & (F.col("usual").isNull() | (F.col("affected").isNotNull() & F.col("without").isNull()))
    extra = F.when(F.col("affected") & ~at_home & F.col("without").isNotNull(), F.col("size") * F.greatest(F.col("without") - F.col("usual"), F.lit(0.0)))
    return pairs.groupBy("link").agg(
        F.sum("size").cast("bigint").alias("vehicles"),
        F.sum(F.when(stranded, F.col("size")).otherwise(0)).cast("bigint").alias("stranded_vehicles"),
        F.round(F.coalesce(F.sum(extra), F.lit(0.0)), 3).alias("extra_seconds"),
    )


def delay_by_cause(trajectories: DataFrame, road_links: DataFrame) -> DataFrame:
    """Vehicle seconds per origin and destination: all travel, its free-flow part, and what waiting, detours and congestion add.

    Counted are trips that drove on a road and ended, between nodes joined by a
    path. A platoon counts with its size.
    """
    cost = F.col("length") / F.col("free_flow_speed")
    rows = trajectories.join(road_links.select("link", cost.alias("cost")), "link", "left").withColumn("road", F.col("cost").isNotNull())
    order = Window.partitionBy("name", "orig", "dest", "road").orderBy("t", "idx")
    again = F.lag("link").over(order) == F.col("link")
    trips = rows.withColumn("driven", F.when(F.coalesce(again, F.lit(False)), 0.0).otherwise(F.col("cost"))).groupBy("name", "orig", "dest").agg(
        F.max("dn").alias("size"), F.min("t").alias("start"), F.min(F.when(F.col("road"), F.col("t"))).alias("entry"),
        F.min(F.when(is_trip_end(F.col("link")), F.col("t"))).alias("arrival"), F.sum(F.when(F.col("road"), F.col("driven"))).alias("driven"),
    ).where("entry IS NOT NULL AND arrival IS NOT NULL")
    arcs = _arcs(road_links, cost)
    home = arcs.select(F.explode(F.array("src", "dst")).alias("src")).distinct().select("src", F.col("src").alias("dst"), F.lit(0.0).alias("cost"))
    best = shortest_paths(arcs).unionByName(home).toDF("orig", "dest", "best")
    total = lambda seconds, name: F.round(F.sum(F.col("size") * seconds), 3).alias(name)
    c = F.col
    return trips.join(best, ["orig", "dest"]).groupBy("orig", "dest").agg(
        F.sum("size").cast("bigint").alias("vehicles"), total(c("arrival") - c("start"), "travel"), total(c("best"), "free_flow"),
        total(c("entry") - c("start"), "waiting"), total(c("driven") - c("best"), "detour"), total(c("arrival") - c("entry") - c("driven"), "congestion"),
    )


def observed_link_costs(trajectories: DataFrame, road_links: DataFrame, margin_seconds: float = 5.0) -> DataFrame:
    """Per road link: the mean over vehicles of their time on it plus ``margin_seconds``.

    A link no vehicle used keeps its free-flow time.
    """
    per_vehicle = road_rows(trajectories).groupBy("name", "link").agg((F.max("t") - F.min("t")).alias("dwell"))
    observed = per_vehicle.groupBy("link").agg((F.avg("dwell") + margin_seconds).alias("observed"))
    return road_links.join(observed, "link", "left").select(
        "link",
        "from_node",
        "to_node",
        F.coalesce(F.col("observed"), F.col("length") / F.col("free_flow_speed")).alias("cost"),
    )


def observed_shortest_paths(trajectories: DataFrame, road_links: DataFrame, boundary_prefix: str = "G") -> DataFrame:
    """Fastest observed travel time between boundary nodes (names starting with ``boundary_prefix``)."""
    costs = observed_link_costs(trajectories, road_links)
    arcs = costs.select(F.col("from_node").alias("src"), F.col("to_node").alias("dst"), "cost")
    paths = shortest_paths(arcs)
    boundary = F.col("src").startswith(boundary_prefix) & F.col("dst").startswith(boundary_prefix)
    return paths.where(boundary).select(
        F.col("src").alias("from_node"), F.col("dst").alias("to_node"), F.col("cost").alias("travel_time")
    )



# Reference SQL (DuckDB): Bellman-Ford style relaxation in a keyed recursive
# query, keeping per (src, dst) the cheapest cost found so far.

_RELAX = """
paths(src, dst, cost) USING KEY (src, dst) AS (
    SELECT src, dst, min(cost) FROM arcs WHERE src <> dst GROUP BY ALL
    UNION
    SELECT p.src, a.dst, min(p.cost + a.cost)
    FROM paths p JOIN arcs a ON p.dst = a.src
    LEFT JOIN recurring.paths q ON q.src = p.src AND q.dst = a.dst
    WHERE p.src <> a.dst
    GROUP BY p.src, a.dst
    HAVING min(p.cost + a.cost) < coalesce(min(q.cost), 'infinity'::DOUBLE)
)"""

FREE_FLOW_SHORTEST_PATHS_SQL = f"""
WITH RECURSIVE
arcs AS (SELECT from_node AS src, to_node AS dst, length / free_flow_speed AS cost FROM road_links),
{_RELAX}
SELECT src AS from_node, dst AS to_node, cost AS travel_time FROM paths
"""

OBSERVED_SHORTEST_PATHS_SQL = f"""
WITH RECURSIVE
v AS (SELECT name, link, max(t) - min(t) AS d FROM trajectories
      WHERE link IS NOT NULL AND link NOT IN ('trip_end', 'waiting_at_origin_node') GROUP BY name, link),
o AS (SELECT link, avg(d) + 5 AS observed FROM v GROUP BY link),
arcs AS (SELECT r.from_node AS src, r.to_node AS dst, coalesce(o.observed, r.length / r.free_flow_speed) AS cost
         FROM road_links r LEFT JOIN o ON r.link = o.link),
{_RELAX}
SELECT src AS from_node, dst AS to_node, cost AS travel_time FROM paths
WHERE src LIKE 'G%' AND dst LIKE 'G%'
"""

NETWORK_COMPONENTS_SQL = f"""
WITH RECURSIVE
arcs AS (SELECT from_node AS src, to_node AS dst, CAST(1 AS DOUBLE) AS cost FROM road_links),
{_RELAX},
nodes AS (SELECT from_node AS node FROM road_links UNION SELECT to_node FROM road_links),
mutual AS (SELECT a.src, a.dst FROM paths a JOIN paths b ON a.src = b.dst AND a.dst = b.src)
SELECT n.node, least(n.node, coalesce(min(m.dst), n.node)) AS component, count(m.dst) + 1 AS size
FROM nodes n LEFT JOIN mutual m ON m.src = n.node
GROUP BY n.node
"""

DELAY_BY_CAUSE_SQL = f"""
WITH RECURSIVE
arcs AS (SELECT from_node AS src, to_node AS dst, length / free_flow_speed AS cost FROM road_links),
{_RELAX},
best AS (SELECT src, dst, cost FROM paths UNION ALL
         SELECT n, n, 0 FROM (SELECT from_node AS n FROM road_links UNION SELECT to_node FROM road_links)),
r AS (SELECT t.*, length / free_flow_speed AS c, lag(link) OVER (PARTITION BY name, orig, dest ORDER BY t, idx) AS before
      FROM trajectories t JOIN road_links USING (link)),
d AS (SELECT name, orig, dest, min(t) AS entry, coalesce(sum(c) FILTER (before IS DISTINCT FROM link), 0) AS driven FROM r GROUP BY ALL),
a AS (SELECT name, orig, dest, max(dn) AS size, min(t) AS start, min(t) FILTER (link = 'trip_end') AS arrival FROM trajectories GROUP BY ALL)
SELECT a.orig, a.dest, CAST(sum(size) AS BIGINT) AS vehicles, round(sum(size * (arrival - start)), 3) AS travel, round(sum(size * cost), 3) AS free_flow,
       round(sum(size * (entry - start)), 3) AS waiting, round(sum(size * (driven - cost)), 3) AS detour,
       round(sum(size * (arrival - entry - driven)), 3) AS congestion
FROM a JOIN d USING (name, orig, dest) JOIN best ON best.src = a.orig AND best.dst = a.dest WHERE arrival IS NOT NULL GROUP BY a.orig, a.dest
"""
