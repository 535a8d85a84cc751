"""Road graph operators: nearest-node snapping and batch shortest paths.

Snapping is a grid-cell equi-join: nodes are listed under the 3 x 3 cells
around their own, with cells sized so that every node within ``max_m`` metres
of a point is among its candidates.

For shortest paths the map is cut into cells.  Each cell is searched once, from the
nodes where ways enter it and from the starts inside; this gives the cost of crossing
it.  Costs then spread from cell to cell by joins, until no entry gets cheaper.  Paths
are read off backwards, cell by cell.  Searching grows with the map, not with the
number of pairs, and no task or driver holds the whole graph.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.functions.geo import SNAP_RADIUS_M, haversine
from urbanflow.sources.tables import LatestTable, persist_result

METRES_PER_DEGREE = math.pi / 180.0 * SNAP_RADIUS_M


def snap_points(points: DataFrame, nodes: DataFrame, max_m: float = 1000.0) -> DataFrame:
    """Nearest node (ties: smaller id) and distance in metres for each (lat, lon) point.

    Input ``points`` has columns lat, lon (distinct rows are enough); output
    adds node_id and snap_m.  Points with no node within ``max_m`` get nulls.
    """
    lat_max = nodes.agg(F.max(F.abs("y"))).first()[0] or 0.0
    g_lat = max_m / METRES_PER_DEGREE * 1.001
    g_lon = g_lat / max(math.cos(math.radians(min(lat_max + g_lat * 2, 89.0))), 1e-6)
    near = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    cells = (nodes.select("node_id", F.col("y").alias("ny"), F.col("x").alias("nx"))
             .withColumn("dy", F.explode(near)).withColumn("dx", F.explode(near))
             .select("node_id", "ny", "nx", (F.floor(F.col("ny") / g_lat) + F.col("dy")).alias("cy"),
                     (F.floor(F.col("nx") / g_lon) + F.col("dx")).alias("cx")))
    pts = points.select("lat", "lon").where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).distinct()
    keyed = pts.withColumns({"cy": F.floor(F.col("lat") / g_lat), "cx": F.floor(F.col("lon") / g_lon)})
    cand = keyed.join(cells, ["cy", "cx"]).select(
        "lat", "lon", "node_id", haversine(F.col("lat"), F.col("lon"), F.col("ny"), F.col("nx"), SNAP_RADIUS_M).alias("d"))
    best = cand.where(F.col("d") <= max_m).groupBy("lat", "lon").agg(
        F.min(F.struct("d", "node_id")).alias("b"))
    return pts.join(best, ["lat", "lon"], "left").select(
        "lat", "lon", F.col("b.node_id").alias("node_id"), F.col("b.d").alias("snap_m"))


#: Nodes of one cell of the road map, and starts whose ways one task reads off.
CELL_NODES = 1_000
STARTS_AT_ONCE = 256
#: Nodes that a cell is searched from at once, and ways that are priced at once.
SOURCES_AT_ONCE = 64
WAYS_AT_ONCE = 20_000


def map_cells(nodes: DataFrame, cell_nodes: int = CELL_NODES) -> DataFrame:
    """``node_id`` and the ``cell`` of a square grid over all nodes with about ``cell_nodes`` each."""
    r = nodes.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y"), F.count(F.lit(1))).first()
    side = max(1, math.ceil(math.sqrt(r[4] / cell_nodes)))
    at = [F.least(F.floor((F.col(c) - (low or 0)) / ((high or 0) - (low or 0) + 1e-9) * side), F.lit(side - 1)) for c, low, high in (("x", *r[:2]), ("y", *r[2:4]))]
    return nodes.select("node_id", (at[0] * side + at[1]).alias("cell"))


class CellCosts:
    """Least costs from some nodes of a cell to all nodes that its links reach; weights are above 0."""

    def __init__(self, links: pd.DataFrame, sources: pd.Series):
        self.links = links = links.sort_values("v", kind="stable")
        self.sources = np.unique(sources)
        self.nodes = np.unique(np.concatenate([links["u"], links["v"], self.sources]))
        self.u, self.v = (np.searchsorted(self.nodes, links[c]) for c in "uv")
        own, weight = np.searchsorted(self.nodes, self.sources), links["weight"].to_numpy()[:, None]
        self.cost = np.full((len(self.nodes), len(self.sources)), np.inf)
        self.cost[own, np.arange(len(own))] = 0
        self.last = np.full(self.cost.shape, -1, dtype=np.int32)
        firsts = np.flatnonzero(np.diff(self.v, prepend=-1))
        reached = self.v[firsts]
        for at in range(0, len(own) if len(links) else 0, SOURCES_AT_ONCE):
            cost = self.cost[:, at:at + SOURCES_AT_ONCE].copy()
            while ((found := np.minimum.reduceat(cost[self.u] + weight, firsts)) < cost[reached]).any():
                cost[reached] = np.minimum(cost[reached], found)
            link, source = np.nonzero((cost[self.u] + weight == cost[self.v]) & np.isfinite(cost[self.v]))
            self.last[self.v[link], at + source] = link
            self.cost[:, at:at + SOURCES_AT_ONCE] = cost
        self.last[own, np.arange(len(own))] = -1

    def leaving(self) -> pd.DataFrame:
        """Costs of leaving the cell from each source, the last node inside and the metres from there."""
        outside = np.zeros(len(self.nodes), dtype=bool)
        outside[self.v[self.links["leaves"].to_numpy(bool)]] = True
        node, source = np.nonzero(outside[:, None] & (self.last >= 0))
        link = self.last[node, source]
        return pd.DataFrame({"source": self.sources[source], "node": self.nodes[node], "step": self.cost[node, source],
                             "before": self.nodes[self.u[link]], "step_m": self.links["length"].to_numpy()[link]})

    def ways(self, node: np.ndarray, source: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Nodes from source to node, both included, and metres, for positions in ``nodes`` and ``sources``."""
        different, place = np.unique(node * len(self.sources) + source, return_inverse=True)
        at, source = different // len(self.sources), different % len(self.sources)
        metres, length, steps = self.links["length"].to_numpy(), np.zeros(len(at)), [self.nodes[at]]
        size = np.ones(len(at), dtype=np.int64)
        while (on := (link := self.last[at, source]) >= 0).any():
            length[on] += metres[link[on]]
            at[on] = self.u[link[on]]
            size += on
            steps.append(self.nodes[at])
        backwards = np.stack(steps, 1)
        paths = [row[:n][::-1] for row, n in zip(backwards, size)]
        return [paths[i] for i in place], length[place]


def read_back(rows: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    """The part inside one cell of the cheapest way to each ``wanted`` row's node; the other rows are entries into the cell."""
    entered, wanted, found = rows[~rows["wanted"]], rows[rows["wanted"]], []
    columns = ["start_node", "end_node", "at", "whole", "part_m", "part", "done"]
    if not len(wanted) or not len(entered):
        return pd.DataFrame([], columns=columns)
    costs, starts = CellCosts(links, entered["node"]), np.unique(entered["start_node"])
    place = np.searchsorted(starts, entered["start_node"]), np.searchsorted(costs.sources, entered["node"])
    given, before, step = (np.full((len(starts), len(costs.sources)), none) for none in (np.inf, -1, 0.0))
    given[place], before[place], step[place] = entered["cost"], entered["before"], entered["step_m"]
    wanted = wanted[wanted["node"].isin(costs.nodes) & wanted["start_node"].isin(starts)]
    for first in range(0, len(wanted), WAYS_AT_ONCE):
        some = wanted.iloc[first:first + WAYS_AT_ONCE]
        node, start = np.searchsorted(costs.nodes, some["node"]), np.searchsorted(starts, some["start_node"])
        whole = costs.cost[node] + given[start]
        entry = whole.argmin(1)
        whole = whole[np.arange(len(entry)), entry]
        there = np.isfinite(whole)
        some, node, start, entry = some[there], node[there], start[there], entry[there]
        parts, length = costs.ways(node, entry)
        at = before[start, entry]
        done = at == costs.sources[entry]
        found.append(pd.DataFrame({
            "start_node": some["start_node"].to_numpy(), "end_node": some["end_node"].to_numpy(), "at": at, "whole": whole[there],
            "part_m": length + step[start, entry], "part": pd.Series([p[1:] if d else p for p, d in zip(parts, done)], dtype=object), "done": done}))
    return pd.concat(found) if found else pd.DataFrame([], columns=columns)


def shortest_paths(pairs: DataFrame, edges: DataFrame, nodes: DataFrame, weight: str = "time_s", keys: list[str] | None = None,
                   cell_nodes: int = CELL_NODES) -> DataFrame:
    """Least-``weight`` directed paths for (start_node, end_node) pairs.

    ``edges`` holds u, v, the weight and length (one row per directed link), ``nodes``
    node_id, x and y.  With ``keys``, columns of both other tables, each key value is
    a network of its own.  Returns cost, length_m, n_edges and the node path; nulls
    when unreachable, and one node at cost 0 when both ends are equal.
    """
    keys = keys or []
    pairs = persist_result(pairs.select(*keys, "start_node", "end_node").distinct(), "route-pairs")
    cells = persist_result(map_cells(nodes, cell_nodes), "map-cells")
    blocks = pairs.select("start_node").distinct().count() // STARTS_AT_ONCE + 1
    area, group = [*keys, "cell"], [*keys, "cell", "block"]

    def spread(df: DataFrame, by: list[str]) -> DataFrame:
        """Cells hold few bytes but much work, so small partitions are not merged."""
        return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)

    def in_cell(df: DataFrame, node: str) -> DataFrame:
        here = cells.select(F.col("node_id").alias(node), "cell")
        return df.join(here, node, "left").withColumn("cell", F.coalesce("cell", F.lit(0)))

    ends = in_cell(edges.select(*keys, "u", "v", F.col(weight).cast("double").alias("weight"), "length"), "v").withColumnRenamed("cell", "to")
    links = persist_result(in_cell(ends, "u").withColumn("leaves", F.col("to") != F.col("cell")), "cell-links")
    types = ", ".join(f"{n} {t}" for n, t in pairs.select(*keys).dtypes) + ", " * bool(keys)

    def cross(key: tuple, sources: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        return CellCosts(own, sources["node"]).leaving().assign(**dict(zip(keys, key)))

    starts = in_cell(pairs.select(*keys, "start_node", F.pmod(F.hash("start_node"), F.lit(blocks)).alias("block"), F.col("start_node").alias("node"))
                     .where("start_node is not null").distinct(), "node")
    sources = starts.select(*area, "node").union(links.where("leaves").select(*keys, F.col("to").alias("cell"), F.col("v").alias("node"))).distinct()
    crossings = persist_result(spread(sources, area).groupBy(*area).cogroup(spread(links, area).groupBy(*area)).applyInPandas(
        cross, f"{types}source bigint, node bigint, step double, before bigint, step_m double"), "cell-crossings")
    crossings = in_cell(crossings, "node").withColumnRenamed("node", "next")

    entries, place, facts = LatestTable("cell-entries"), [*group, "start_node", "node"], ["before", "step_m"]
    cheapest = [F.min("cost").alias("cost"), *[F.min_by(c, "cost").alias(c) for c in facts]]
    given = entries.write(starts.select(
        *place, F.lit(0.0).alias("cost"), F.col("node").alias("before"), F.lit(0.0).alias("step_m"), F.lit(True).alias("nearer")))
    while not given.where("nearer").isEmpty():
        nearer = given.where("nearer").select(*keys, "block", "start_node", F.col("node").alias("source"), "cost")
        left = (nearer.repartition(*keys, "start_node").join(crossings, [*keys, "source"])
                .select(*group, "start_node", F.col("next").alias("node"), (F.col("cost") + F.col("step")).alias("cost"), *facts)
                .groupBy(*place).agg(*cheapest))
        both = given.select(*place, "cost", *facts, F.col("cost").alias("known")).unionByName(left.withColumn("known", F.lit(None).cast("double")))
        given = entries.write(both.groupBy(*place).agg(*cheapest, F.min("known").alias("known")).select(
            *place, "cost", *facts, (F.col("known").isNull() | (F.col("cost") < F.col("known"))).alias("nearer")))

    def back(key: tuple, rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        return read_back(rows, own).assign(**dict(zip([*keys, "block"], [*key[:-2], key[-1]])))

    pair, nothing = [*keys, "block", "start_node", "end_node"], F.array().cast("array<bigint>")
    open_ = pairs.withColumns({"block": F.pmod(F.hash("start_node"), F.lit(blocks)), "at": F.col("end_node"), "cost": F.lit(None).cast("double"),
                               "length_m": F.lit(0.0), "path": nothing})
    ways = open_.limit(0)
    while not open_.isEmpty():
        walkers = in_cell(open_.select(*pair, F.col("at").alias("node")), "node").withColumn("wanted", F.lit(True))
        labels = given.drop("nearer").withColumns({"end_node": F.col("node"), "wanted": F.lit(False)})
        # Once written, this short list has a known size, so the labels of other cells are left out before any move.
        active = persist_result(walkers.select(*group).distinct(), "active-cells")
        rows = labels.join(active, group, "left_semi").unionByName(walkers, allowMissingColumns=True)
        parts = spread(rows, group).groupBy(*group).cogroup(spread(links.join(active, area), group).groupBy(*group)).applyInPandas(
            back, f"{types}block int, start_node bigint, end_node bigint, at bigint, whole double, part_m double, part array<bigint>, done boolean")
        walked = persist_result(open_.drop("at").join(parts, pair).select(
            *pair, "at", F.coalesce("cost", "whole").alias("cost"), (F.col("length_m") + F.col("part_m")).alias("length_m"), F.concat("part", "path").alias("path"), "done"), "route-parts")
        ways = ways.unionByName(walked.where("done").drop("done"))
        open_ = walked.where("not done").drop("done")
    return pairs.join(ways.drop("block", "at"), [*keys, "start_node", "end_node"], "left").select(
        *keys, "start_node", "end_node", "cost", "length_m", F.when(F.col("path").isNotNull(), F.size("path")).alias("n_edges"),
        F.concat(F.array("start_node"), "path").alias("path"))
