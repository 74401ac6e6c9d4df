"""The air-route graph: airports and airlines as vertices, routes as edges, and the
traversal, path, ranking and maintenance jobs that read it."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import graph as G
from tidepool.operators import relational as R
from tidepool.session import work_dir
from tidepool.sources.csv import nullify_marker
from tidepool.sources.tables import Tables

MAX_HOPS = 6
DAMPING = 0.85
ITERATIONS = 20


class AirGraph:
    """Vertices and edges of the route graph as loaded from the positional tables."""

    def __init__(self, airports: DataFrame, airlines: DataFrame, edges: DataFrame):
        self.airports = airports
        self.airlines = airlines
        self.edges = edges


def load_air_graph(spark: SparkSession, root: str) -> AirGraph:
    """Airports with 3-letter codes and airlines with 2-letter codes (the row with the
    largest id wins a code), and one edge per (src, dst, airline) between airports, with
    ``stops`` from the last such row in file order."""
    t = Tables(spark, root)
    airports = G.keep_codes(nullify_marker(t.airports), "iata", 3, "airport_id",
                            ["name", "city", "country", "latitude", "longitude"])
    airlines = G.keep_codes(nullify_marker(t.airlines), "iata", 2, "airline_id",
                            ["name", "country", "active"])
    airlines = airlines.withColumn("active", F.coalesce(F.col("active") == "Y", F.lit(False)))
    routes = nullify_marker(spark.read.schema(t.routes.schema).parquet(t.path("routes"))
                            .select("*", "_metadata.file_path", "_metadata.row_index"))
    order = F.struct("file_path", "row_index")
    edges = G.load_edges(routes, airports, "src", "dst", ["src", "dst", "airline"], order, ["stops"])
    return AirGraph(airports, airlines, edges)


def air_graph_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write airport vertices, airline vertices and route edges; returns the edges."""
    base = target or work_dir(spark, "air_graph")
    g = load_air_graph(spark, root)
    g.airports.select("iata", "name", "city", "country", "latitude", "longitude").write.parquet(f"{base}/airports")
    g.airlines.select("iata", "name", "country", "active").write.parquet(f"{base}/airlines")
    g.edges.select("src", "dst", "airline", "stops").write.parquet(f"{base}/edges")
    return spark.read.parquet(f"{base}/edges")


_VERTICES_SQL = """
ap AS (SELECT iata, name, city, country FROM airports WHERE length(iata) = 3 AND iata <> '\\N'
       QUALIFY row_number() OVER (PARTITION BY iata ORDER BY airport_id DESC) = 1),
r AS (SELECT *, row_number() OVER () AS rn FROM routes),
e AS (SELECT src, dst, airline, stops FROM r
      WHERE src IN (SELECT iata FROM ap) AND dst IN (SELECT iata FROM ap)
      QUALIFY row_number() OVER (PARTITION BY src, dst, airline ORDER BY rn DESC) = 1),
hub AS (SELECT src FROM e GROUP BY src ORDER BY count(DISTINCT dst) DESC, src LIMIT 1)
"""

AIR_GRAPH_LOAD_SQL = f"WITH {_VERTICES_SQL} SELECT * FROM e"


def hub(g: AirGraph) -> str:
    """The airport with the most distinct direct destinations, ties to the smallest code."""
    per = g.edges.groupBy("src").agg(F.count_distinct("dst").alias("n"))
    return R.top_k(per, [F.col("n").desc(), F.col("src").asc()], 1, rank=None).first()["src"]


def direct_destinations(spark: SparkSession, root: str, origin: str | None = None) -> DataFrame:
    """Distinct airports one direct route from the origin, with country and city."""
    g = load_air_graph(spark, root)
    o = origin or hub(g)
    return (G.neighbours(g.edges, o).join(g.airports, F.col("v") == F.col("iata"))
            .select("iata", "country", "city"))


DIRECT_DESTINATIONS_SQL = f"""WITH {_VERTICES_SQL}
SELECT DISTINCT ap.iata, ap.country, ap.city FROM e JOIN ap ON e.dst = ap.iata WHERE e.src = (SELECT src FROM hub)
"""


def _two_hop_only(g: AirGraph, o: str) -> DataFrame:
    reach = G.two_hop_pairs(g.edges, o).select(F.col("dst").alias("v")).distinct()
    direct = G.neighbours(g.edges, o)
    return reach.where(F.col("v") != o).join(direct, "v", "left_anti")


def two_hop_only(spark: SparkSession, root: str, origin: str | None = None, k: int = 50) -> DataFrame:
    """Airports two legs but not one leg from the origin (origin excluded); first ``k`` by code."""
    g = load_air_graph(spark, root)
    o = origin or hub(g)
    rows = _two_hop_only(g, o).join(g.airports, F.col("v") == F.col("iata")).select("iata", "city")
    return R.top_k(rows, [F.col("iata").asc()], k, rank=None)


_TWO_HOP_SQL = f"""WITH {_VERTICES_SQL},
o AS (SELECT src FROM hub),
d AS (SELECT DISTINCT e2.dst AS iata FROM e e1 JOIN e e2 ON e1.dst = e2.src
      WHERE e1.src = (SELECT src FROM o) AND e2.dst <> (SELECT src FROM o)
        AND NOT EXISTS (SELECT 1 FROM e e3 WHERE e3.src = (SELECT src FROM o) AND e3.dst = e2.dst))
"""
TWO_HOP_ONLY_SQL = _TWO_HOP_SQL + "SELECT d.iata, ap.city FROM d JOIN ap USING (iata) ORDER BY iata LIMIT 50"
TWO_HOP_RELATIONAL_SQL = _TWO_HOP_SQL + "SELECT iata FROM d"


def two_hop_relational(spark: SparkSession, root: str, origin: str | None = None) -> DataFrame:
    """The two-legs-but-not-direct destinations as aliased self-joins and an anti join, unlimited."""
    g = load_air_graph(spark, root)
    o = origin or hub(g)
    e1, e2 = g.edges.alias("e1"), g.edges.alias("e2")
    legs = (e1.where(F.col("e1.src") == o).join(e2, F.col("e1.dst") == F.col("e2.src"))
            .select(F.col("e2.dst").alias("iata")).where(F.col("iata") != o).distinct())
    direct = g.edges.where(F.col("src") == o).select(F.col("dst").alias("iata"))
    return legs.join(direct, "iata", "left_anti")


def two_hop_reach(spark: SparkSession, root: str, origin: str | None = None) -> DataFrame:
    """Distinct endpoints of two-leg journeys, the origin and its neighbours included."""
    g = load_air_graph(spark, root)
    o = origin or hub(g)
    return G.two_hop_pairs(g.edges, o).agg(F.count_distinct("dst").alias("endpoints"))


TWO_HOP_REACH_SQL = f"""WITH {_VERTICES_SQL}
SELECT count(DISTINCT e2.dst) AS endpoints FROM e e1 JOIN e e2 ON e1.dst = e2.src WHERE e1.src = (SELECT src FROM hub)
"""


def two_hop_same_carrier(spark: SparkSession, root: str, origin: str | None = None) -> DataFrame:
    """Two-leg destinations (origin excluded), flagged when one airline flies both legs."""
    g = load_air_graph(spark, root)
    o = origin or hub(g)
    pairs = G.two_hop_pairs(g.edges, o, with_label="airline")
    return (pairs.where(F.col("dst") != o).groupBy(F.col("dst").alias("iata"))
            .agg(F.max(F.col("same_label")).alias("same_carrier")))


TWO_HOP_SAME_CARRIER_SQL = f"""WITH {_VERTICES_SQL}
SELECT e2.dst AS iata, bool_or(e1.airline = e2.airline) AS same_carrier
FROM e e1 JOIN e e2 ON e1.dst = e2.src
WHERE e1.src = (SELECT src FROM hub) AND e2.dst <> (SELECT src FROM hub)
GROUP BY e2.dst
"""


def route_targets(g: AirGraph, o: str, reached: DataFrame) -> list[str]:
    """Destinations the route reports ask about: the farthest airport (smallest code), the
    smallest-code direct neighbour, the origin itself, and the smallest-code airport with
    no in-edges."""
    far = R.top_k(reached, [F.col("hops").desc(), F.col("v").asc()], 1, rank=None).first()["v"]
    near = G.neighbours(g.edges, o).agg(F.min("v")).first()[0]
    sources_only = g.airports.select(F.col("iata").alias("v")).join(
        g.edges.select(F.col("dst").alias("v")), "v", "left_anti").agg(F.min("v")).first()[0]
    return [d for d in dict.fromkeys([far, near, o, sources_only]) if d is not None]


def fewest_hop_route(spark: SparkSession, root: str, origin: str | None = None) -> DataFrame:
    """One fewest-hop route within six legs to each reported destination, smallest path first."""
    g = load_air_graph(spark, root)
    o = origin or hub(g)
    reached = G.shortest_paths(g.edges, o, MAX_HOPS)
    targets = route_targets(g, o, reached)
    return (reached.where(F.col("v").isin(targets))
            .select(F.lit(o).alias("src"), F.col("v").alias("dst"), F.col("hops").cast("int"), "path"))


def cheapest_route(spark: SparkSession, root: str, origin: str | None = None) -> DataFrame:
    """Cheapest route to each reported destination under unit weights and under stops."""
    g = load_air_graph(spark, root)
    o = origin or hub(g)
    targets = route_targets(g, o, G.shortest_paths(g.edges, o, MAX_HOPS))
    out = []
    for name, weight in (("unit", F.lit(1.0)), ("stops", F.col("stops"))):
        best = G.cheapest_paths(g.edges, o, weight)
        out.append(best.where(F.col("v").isin(targets)).select(
            F.lit(o).alias("src"), F.col("v").alias("dst"), F.lit(name).alias("weight"), "cost",
            F.col("hops").cast("int"), "path"))
    return out[0].unionByName(out[1])


def graph_projection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Project the route graph into a point-in-time copy, count it, and release it."""
    g = load_air_graph(spark, root)
    base = work_dir(spark, "projection_routes")
    g.airports.select("iata").write.parquet(f"{base}/vertices")
    g.edges.select("src", "dst", "airline").write.parquet(f"{base}/edges")
    vertices = spark.read.parquet(f"{base}/vertices").persist(StorageLevel.MEMORY_AND_DISK)
    edges = spark.read.parquet(f"{base}/edges").persist(StorageLevel.MEMORY_AND_DISK)
    row = (vertices.count(), edges.count(), edges.select("src", "dst").distinct().count())
    vertices.unpersist()
    edges.unpersist()
    return spark.createDataFrame([("routes", *row)], "graph_name string, vertices bigint, edges bigint, "
                                                      "pair_edges bigint")


GRAPH_PROJECTION_SUMMARY_SQL = f"""WITH {_VERTICES_SQL}
SELECT 'routes' AS graph_name, (SELECT count(*) FROM ap) AS vertices, (SELECT count(*) FROM e) AS edges,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e)) AS pair_edges
"""


def _pagerank_scores(spark: SparkSession, root: str) -> tuple[AirGraph, DataFrame]:
    g = load_air_graph(spark, root)
    return g, G.pagerank(g.airports, g.edges, ITERATIONS, DAMPING)


def airport_pagerank(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The top ``k`` PageRank scores, rounded to three places, ties by code."""
    g, ranks = _pagerank_scores(spark, root)
    named = ranks.join(g.airports, F.col("v") == F.col("iata")).select("iata", "name", "score")
    top = R.top_k(named, [F.col("score").desc(), F.col("iata").asc()], k)
    return top.select("rank", "iata", "name", F.round("score", 3).alias("score"))


def airport_out_degree(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` airports with the most outgoing edges, ties by code."""
    g = load_air_graph(spark, root)
    named = G.out_degrees(g.edges).join(g.airports, F.col("src") == F.col("iata")).select(
        "iata", "name", "out_degree")
    top = R.top_k(named, [F.col("out_degree").desc(), F.col("iata").asc()], k)
    return top.select("rank", "iata", "name", "out_degree")


AIRPORT_OUT_DEGREE_SQL = f"""WITH {_VERTICES_SQL},
d AS (SELECT src AS iata, count(*) AS out_degree FROM e GROUP BY src)
SELECT CAST(row_number() OVER (ORDER BY out_degree DESC, iata) AS INT) AS rank, d.iata, ap.name, out_degree
FROM d JOIN ap USING (iata) ORDER BY out_degree DESC, iata LIMIT 20
"""


def ranking_comparison(spark: SparkSession, root: str) -> DataFrame:
    """PageRank top 20 and out-degree top 20 side by side, one row per code in either."""
    pr = airport_pagerank(spark, root).select("iata", F.col("rank").alias("pagerank_rank"), "score")
    od = airport_out_degree(spark, root).select("iata", F.col("rank").alias("degree_rank"), "out_degree")
    return pr.join(od, "iata", "full_outer").select("iata", "pagerank_rank", "score", "degree_rank",
                                                    "out_degree")


def pagerank_write_back(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write every airport vertex with its PageRank score as a new property."""
    g, ranks = _pagerank_scores(spark, root)
    out = g.airports.join(ranks, F.col("iata") == F.col("v"), "left").select(
        "iata", "name", "country", F.coalesce("score", F.lit(1.0 - DAMPING)).alias("pagerank"))
    path = target or work_dir(spark, "airports_ranked")
    out.write.parquet(path)
    return spark.read.parquet(path)


def detach_delete_airports(spark: SparkSession, root: str, country: str | None = None) -> DataFrame:
    """Remove the airports of one country and every route touching them; write what remains."""
    g = load_air_graph(spark, root)
    if country is None:
        per = g.airports.groupBy("country").agg(F.count(F.lit(1)).alias("n"))
        country = R.top_k(per, [F.col("n").desc(), F.col("country").asc()], 1, rank=None).first()["country"]
    vertices, edges = G.detach_delete(g.airports, g.edges, F.col("country") == country)
    base = work_dir(spark, "air_graph_detached")
    vertices.write.parquet(f"{base}/airports")
    edges.select("src", "dst", "airline", "stops").write.parquet(f"{base}/edges")
    return spark.read.parquet(f"{base}/edges")


DETACH_DELETE_AIRPORTS_SQL = f"""WITH {_VERTICES_SQL},
c AS (SELECT country FROM ap GROUP BY country ORDER BY count(*) DESC, country LIMIT 1),
gone AS (SELECT iata FROM ap WHERE country = (SELECT country FROM c))
SELECT src, dst, airline, stops FROM e
WHERE src NOT IN (SELECT iata FROM gone) AND dst NOT IN (SELECT iata FROM gone)
"""


def airport_communities(spark: SparkSession, root: str) -> DataFrame:
    """Modularity communities of the route graph, summarised by country: per community its
    size, number of countries, most common country and that country's share.  Airports that no
    community gains from are communities of one."""
    g = load_air_graph(spark, root)
    comm, q = G.louvain(g.airports, g.edges)
    members = comm.join(g.airports.select(F.col("iata").alias("v"), "country"), "v")
    named = members.groupBy("c").agg(F.min("v").alias("community"))
    per_country = members.groupBy("c", "country").agg(F.count(F.lit(1)).alias("n"))
    summary = per_country.groupBy("c").agg(
        F.sum("n").alias("airports"), F.count(F.lit(1)).alias("countries"),
        F.max(F.struct("n", F.negative(F.lit(0)), "country")).alias("top"))
    return (summary.join(named, "c").select(
        "community", "airports", "countries", F.col("top.country").alias("top_country"),
        (F.col("top.n") / F.col("airports")).alias("top_country_share"), F.lit(q).alias("modularity")))
