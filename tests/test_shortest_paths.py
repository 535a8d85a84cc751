"""Cell-wise shortest paths against Bellman-Ford over the whole graph."""

from __future__ import annotations

import math
import random

import pandas as pd

from urbanflow.operators import graph
from urbanflow.operators.graph import shortest_paths


def whole_graph_costs(links, start):
    cost = {start: 0.0}
    changed = True
    while changed:
        changed = False
        for u, v, w, _ in links:
            if cost.get(u, math.inf) + w < cost.get(v, math.inf):
                cost[v], changed = cost[u] + w, True
    return cost


def test_paths_of_two_networks_equal_those_of_the_whole_graph(spark):
    rng = random.Random(4)
    nodes = [(k, float(k % 8), float(k // 8)) for k in range(64)]
    networks = {}
    for hour in (7, 8):
        near = [(a, b) for a in range(64) for b in (a - 1, a + 1, a - 8, a + 8) if 0 <= b < 64 and abs(a % 8 - b % 8) <= 1]
        networks[hour] = [(a, b, rng.uniform(1, 20), rng.uniform(10, 90)) for a, b in near if rng.random() < 0.75 and b != 63]
    edges = spark.createDataFrame([(h, *e) for h, links in networks.items() for e in links], "hour int, u bigint, v bigint, time_s double, length double")
    pairs = [(h, a, b) for h in networks for a in (0, 9, 35, 62) for b in (0, 7, 28, 56, 63)] + [(7, 0, 999)]
    found = shortest_paths(spark.createDataFrame(pairs, "hour int, start_node bigint, end_node bigint"), edges,
                           spark.createDataFrame(nodes, "node_id bigint, x double, y double"), keys=["hour"], cell_nodes=7).collect()
    assert sorted((r["hour"], r["start_node"], r["end_node"]) for r in found) == sorted(pairs)
    for r in found:
        links = {(u, v): (w, m) for u, v, w, m in networks[r["hour"]]}
        want = whole_graph_costs(networks[r["hour"]], r["start_node"]).get(r["end_node"])
        if want is None:
            assert r["path"] is None and r["cost"] is None
            continue
        steps = list(zip(r["path"], r["path"][1:]))
        assert r["path"][0] == r["start_node"] and r["path"][-1] == r["end_node"] and r["n_edges"] == len(steps)
        assert math.isclose(r["cost"], want) and math.isclose(sum(links[s][0] for s in steps), want)
        assert math.isclose(r["length_m"], sum(links[s][1] for s in steps))


def test_a_cell_is_searched_from_its_entries_however_many_starts_pass(monkeypatch):
    searched = []

    class Counted(graph.CellCosts):
        def __init__(self, links, sources):
            super().__init__(links, sources)
            searched.extend(self.sources)

    monkeypatch.setattr(graph, "CellCosts", Counted)
    links = pd.DataFrame([(1, 3, 5.0, 50.0), (2, 3, 1.0, 10.0), (3, 4, 2.0, 20.0)], columns=["u", "v", "weight", "length"]).assign(leaves=False)
    starts = range(100, 400)
    entered = pd.DataFrame([(s, n, n, 10.0 if (s % 2 == 0) == (n == 1) else 20.0, n - 50, 7.0, False) for s in starts for n in (1, 2)],
                           columns=["start_node", "end_node", "node", "cost", "before", "step_m", "wanted"])
    wanted = pd.DataFrame({"start_node": starts, "end_node": 4, "node": 4, "wanted": True})
    found = graph.read_back(pd.concat([entered, wanted]), links).set_index("start_node")
    assert searched == [1, 2]
    assert all((list(r["part"]), r["whole"], r["part_m"], r["at"], r["done"]) == (([1, 3, 4], 17.0, 77.0, -49, False) if s % 2 == 0 else ([2, 3, 4], 13.0, 37.0, -48, False))
               for s, r in found.iterrows()) and len(found) == len(starts)
