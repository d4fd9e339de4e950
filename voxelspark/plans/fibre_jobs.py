"""Jobs that turn traces and foreground maps into fibres and their graph.

Each function takes a session and the folder holding the tables and returns a
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelspark.operators import fibre_graph as G
from voxelspark.operators import map_distance, sinks
from voxelspark.operators import volume as V
from voxelspark.operators.centrelines import centrelines, neighbours
from voxelspark.operators.fibres import label_fibres
from voxelspark.plans.model_jobs import classify_volume
from voxelspark.plans.volume_jobs import current_trace
from voxelspark.session import run_folder, work_root


def _traced(spark: SparkSession, folder: str) -> DataFrame:
    return current_trace(spark, folder).where("label = 1").select(*V.VOXEL)


def _stored(df: DataFrame, path: str) -> DataFrame:
    sinks.write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fibre_centrelines(spark: SparkSession, folder: str) -> DataFrame:
    """The traced fibres, thinned to lines one voxel wide."""
    return centrelines(_traced(spark, folder)).select(*V.VOXEL, neighbours().alias("neighbours"))


def fibre_graph(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The edges of the graph of traced fibres; nodes and edges are written under ``out``."""
    out = out or run_folder(spark, "fibre_graph")
    graph = G.fibre_graph(centrelines(_traced(spark, folder)))
    _stored(graph.nodes, f"{out}/nodes")
    return _stored(graph.edges, f"{out}/edges")


def join_fibre_gaps(spark: SparkSession, folder: str, longest: float = 5.0, out: str | None = None) -> DataFrame:
    """The links that bridge gaps of up to ``longest`` voxels between traced fibres; they and
    the nerve of each fibre are written under ``out``."""
    out, traced = out or run_folder(spark, "fibre_gaps"), _traced(spark, folder)
    found = G.bridge_gaps(traced, centrelines(traced), longest)
    _stored(found.nerves, f"{out}/nerves")
    return _stored(found.links, f"{out}/links")


def build_scan_graph(
    spark: SparkSession, folder: str, scan_ids: list[int] | None = None, setting: str = "reference",
    ensemble_root: str | None = None, longest: float = 5.0, out: str | None = None,
) -> DataFrame:
    """Scans as a graph: stretches of fibres that the ensemble sees, and the gaps bridged between them.

    The foreground map, nodes and edges are written under ``out``.
    """
    out = out or run_folder(spark, "scan_graph")
    scored = classify_volume(spark, folder, scan_ids, setting, f"{out}/map", ensemble_root)
    work_root(spark)
    bright = scored.where("vote = 1").select(*V.VOXEL)
    lines = centrelines(bright)
    graph, gaps = G.fibre_graph(lines), G.bridge_gaps(bright, lines, longest).links
    _stored(graph.nodes, f"{out}/nodes")
    node = F.struct("first_z", "first_y", "first_x")
    for end in ("from", "to"):
        held = graph.node_voxels.select("scan_id", *[F.col(a).alias(f"{end}_{a}") for a in "xyz"], node.alias(end))
        gaps = gaps.join(held, ["scan_id", *(f"{end}_{a}" for a in "xyz")])
    least, most = F.least("from", "to"), F.greatest("from", "to")
    ends = [one[f"first_{a}"].alias(f"{end}_{a}") for end, one in (("from", least), ("to", most)) for a in "xyz"]
    places = [f"{end}_{a}" for end in ("from", "to") for a in "xyz"]
    edges = graph.edges.select("scan_id", F.lit("chain").alias("kind"), *places, "length").union(
        gaps.select("scan_id", F.lit("gap").alias("kind"), *ends, F.col("distance").alias("length")))
    return _stored(edges, f"{out}/edges")


def list_untraced_fibres(
    spark: SparkSession, folder: str, setting: str = "reference", ensemble_root: str | None = None
) -> DataFrame:
    """Fibres that the ensemble sees clear of the trace, and how much of each a tracer has erased before."""
    trace = current_trace(spark, folder)
    bright = classify_volume(spark, folder, setting=setting, ensemble_root=ensemble_root).where("vote = 1").select(*V.VOXEL)
    clear = bright.join(V.trace_zone(trace), V.VOXEL, "left_anti")
    erased = trace.where("label = 0").select(*V.VOXEL, F.lit(1).alias("erased"))
    return label_fibres(clear).join(erased, V.VOXEL, "left").groupBy("scan_id", *G.FIRST).agg(
        F.max("z").alias("last_z"), F.count(F.lit(1)).alias("voxels"), F.count("erased").alias("erased"))


def evaluate_map_by_distance(
    spark: SparkSession, folder: str, setting: str = "reference", ensemble_root: str | None = None, farthest: int = 5
) -> DataFrame:
    """Precision and recall of the foreground map when lines may be off by some voxels."""
    scored = classify_volume(spark, folder, setting=setting, ensemble_root=ensemble_root)
    return map_distance.distance_scores(scored, current_trace(spark, folder), farthest)
