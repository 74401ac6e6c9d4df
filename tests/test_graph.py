"""Route graph jobs against DuckDB and against plain-Python reference algorithms."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck, spark_rows
from tidepool.plans import graph as P

CASES = [
    (P.air_graph_load, P.AIR_GRAPH_LOAD_SQL),
    (P.direct_destinations, P.DIRECT_DESTINATIONS_SQL),
    (P.two_hop_only, P.TWO_HOP_ONLY_SQL),
    (P.two_hop_relational, P.TWO_HOP_RELATIONAL_SQL),
    (P.two_hop_reach, P.TWO_HOP_REACH_SQL),
    (P.two_hop_same_carrier, P.TWO_HOP_SAME_CARRIER_SQL),
    (P.graph_projection_summary, P.GRAPH_PROJECTION_SUMMARY_SQL),
    (P.airport_out_degree, P.AIRPORT_OUT_DEGREE_SQL),
    (P.detach_delete_airports, P.DETACH_DELETE_AIRPORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duck(sf001, sql))


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(spark_rows(job(spark, odd)), duck(odd, sql))


def _graph(root):
    edges = duck(root, P.AIR_GRAPH_LOAD_SQL)
    verts = [r[0] for r in duck(root, "WITH " + P._VERTICES_SQL + " SELECT iata FROM ap")]
    return verts, edges


def _bfs(edges, src, max_hops):
    adj = defaultdict(set)
    for s, d, _, _ in edges:
        adj[s].add(d)
    best = {src: (0, src)}
    frontier = {src}
    for hop in range(1, max_hops + 1):
        nxt = {}
        for u in frontier:
            for v in adj[u]:
                if v in best:
                    continue
                cand = best[u][1] + "-" + v
                if v not in nxt or cand < nxt[v]:
                    nxt[v] = cand
        for v, p in nxt.items():
            best[v] = (hop, p)
        frontier = set(nxt)
    return best


def test_fewest_hop_routes_match_python_bfs(spark, sf001):
    verts, edges = _graph(sf001)
    got = {r.dst: (r.hops, r.path) for r in P.fewest_hop_route(spark, sf001).collect()}
    src = {r.src for r in P.fewest_hop_route(spark, sf001).collect()}.pop()
    best = _bfs(edges, src, 6)
    assert got, "at least the origin itself is reachable"
    for dst, val in got.items():
        assert best[dst] == val
    far = min(v for v, (h, _) in best.items() if h == max(h for h, _ in best.values()))
    assert far in got and src in got and got[src] == (0, src)


def test_cheapest_unit_equals_fewest_hops(spark, sf001):
    fewest = {r.dst: (r.hops, r.path) for r in P.fewest_hop_route(spark, sf001).collect()}
    rows = P.cheapest_route(spark, sf001).collect()
    unit = {r.dst: (r.hops, r.path, r.cost) for r in rows if r.weight == "unit"}
    for dst, (hops, path) in fewest.items():
        assert unit[dst][:2] == (hops, path) and unit[dst][2] == float(hops)
    stops = {r.dst: r.cost for r in rows if r.weight == "stops"}
    assert all(stops[d] <= unit[d][2] for d in stops)


def test_pagerank_matches_python(spark, sf001):
    verts, edges = _graph(sf001)
    out = defaultdict(int)
    for s, _, _, _ in edges:
        out[s] += 1
    score = {v: 0.15 for v in verts}
    for _ in range(20):
        inc = defaultdict(float)
        for s, d, _, _ in edges:
            inc[d] += score[s] / out[s]
        score = {v: 0.15 + 0.85 * inc[v] for v in verts}
    got = {r.iata: r.pagerank for r in P.pagerank_write_back(spark, sf001).collect()}
    assert set(got) == set(verts)
    assert all(abs(got[v] - score[v]) < 1e-9 for v in verts)
    top = P.airport_pagerank(spark, sf001).orderBy("rank").collect()
    want = sorted(verts, key=lambda v: (-score[v], v))[:20]
    assert [r.iata for r in top] == want
    cmp = P.ranking_comparison(spark, sf001).collect()
    assert {r.iata for r in cmp} >= set(want)


def test_cliques_in_a_ring_merge_as_wholes(spark):
    """Thirty cliques in a ring: moves of single vertices stop at the cliques, but pairs of cliques score higher."""
    from tidepool.operators import graph as G
    links = [(f"{c}-{i}", f"{c}-{j}") for c in range(30) for i in range(5) for j in range(i)]
    links += [(f"{c}-0", f"{(c + 1) % 30}-1") for c in range(30)]
    edges = spark.createDataFrame(links, "src string, dst string")
    verts = spark.createDataFrame([(v,) for v in {v for link in links for v in link} | {"alone"}], "iata string")
    _, settled = G.louvain_local_moves(verts, edges)
    comm, q = G.louvain(verts, edges)
    of = {r.v: r.c for r in comm.collect()}
    assert len(of) == 151 and all(len({of[f"{c}-{i}"] for i in range(5)}) == 1 for c in range(30))
    assert len(set(of.values())) < 31 and q > 0.876 and q >= settled


def test_communities_are_settled_and_whole(spark, sf001):
    from tidepool.operators import graph as G
    verts, edges = _graph(sf001)
    g = P.load_air_graph(spark, sf001)
    _, settled = G.louvain_local_moves(g.airports, g.edges)
    comm, q = G.louvain(g.airports, g.edges)
    assert 0 < settled <= q
    of = {r.v: r.c for r in comm.collect()}
    links, degree, total = defaultdict(lambda: defaultdict(int)), defaultdict(int), defaultdict(int)
    for a, b, _, _ in edges:
        for u, v in ((a, b), (b, a)) if a != b else ():
            links[u][of[v]] += 1
            degree[u] += 1
            total[of[u]] += 1
    two_m = sum(degree.values())
    for v in degree:
        gain = lambda c: links[v][c] * two_m - degree[v] * (total[c] - (degree[v] if c == of[v] else 0))
        assert gain(of[v]) >= max(0, *map(gain, list(links[v])))
    rows = P.airport_communities(spark, sf001).collect()
    assert all(0 < r.top_country_share <= 1 for r in rows)
    assert sum(r.airports for r in rows) == len(verts) == len(of)


def test_moves_apart_add_up(spark):
    """Moves that touch no community twice raise modularity by the sum of what each promises alone."""
    from tidepool.operators import graph as G
    links = [(f"{i:02d}", f"{i * j % 40:02d}") for i in range(1, 40) for j in (2, 3, 7)]
    adj = G._undirected(spark.createDataFrame(links, "src string, dst string")).localCheckpoint()
    deg = adj.groupBy("u").agg(F.sum("w").alias("k"))
    two_m = deg.agg(F.sum("k")).first()[0]
    comm = deg.select(F.col("u").alias("v"), F.concat(F.lit("c"), F.col("u").cast("int") % 12).alias("c"))
    moves = G._best_moves(adj, deg, comm, two_m).localCheckpoint()
    going = moves.join(G._apart(moves), "v")
    promised, best = going.agg(F.sum("more"), F.max("more")).first()
    moved = moves.join(going.select("v", "goes"), "v", "left").select("v", F.when(F.col("goes"), F.col("new_c")).otherwise(F.col("c")).alias("c"))
    rise = (G.modularity(adj, moved) - G.modularity(adj, comm)) * two_m ** 2
    assert going.count() > 1 and best == moves.agg(F.max("more")).first()[0]
    assert rise == pytest.approx(2 * promised, rel=1e-9)


def test_communities_settle_in_few_rounds(spark, sf001, monkeypatch):
    from tidepool.operators import graph as G
    stored, keep = [], G._stored
    monkeypatch.setattr(G, "_stored", lambda df: stored.append(1) or keep(df))
    g = P.load_air_graph(spark, sf001)
    G.louvain_local_moves(g.airports, g.edges)
    assert len(stored) < 30
