"""Centrelines as a graph, and the small gaps between its loose ends.

Voxels of a centreline with two neighbours form the edges of the graph; ends and places where
lines meet form its nodes.  Gaps are bridged by the shortest links that join different
fibres, a minimum spanning forest: in each round every nerve, at first a single fibre, takes
its shortest link, and the nerves that these links join become one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelspark.operators.centrelines import STEPS, neighbours
from voxelspark.operators.fibres import label_fibres
from voxelspark.operators.graph import components
from voxelspark.operators.volume import VOXEL
from voxelspark.session import work_root

FIRST = ["first_x", "first_y", "first_z"]


@dataclass
class FibreGraph:
    """``nodes``: first voxel, ``voxels`` and ``edge_ends`` that meet there.  ``edges``: first
    voxel, first voxels of the nodes at both ends, ``voxels`` and ``length``.  ``node_voxels``:
    the node of each voxel in one."""

    nodes: DataFrame
    edges: DataFrame
    node_voxels: DataFrame


def fibre_graph(lines: DataFrame) -> FibreGraph:
    """The graph of centrelines (``scan_id, x, y, z, touching``).

    Touching voxels with two neighbours are one edge, however long; other touching ones are one
    node.  A closed loop that meets no node is an edge without nodes.  The length is that
    of the line through all voxels of the edge, up to the node voxel at either end.
    """
    nodes = label_fibres(lines.where(neighbours() != 2)).checkpoint()
    chains = label_fibres(lines.where(neighbours() == 2))
    steps = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("bit", "dz", "dy", "dx"), (1 << i, *step))])
                      for i, step in enumerate(STEPS)])
    # Both neighbours of each voxel on a chain.
    sides = chains.join(lines, VOXEL).select("*", F.explode(steps).alias("to")).where(F.col("touching").bitwiseAND(F.col("to.bit")) != 0)
    sides = sides.select(
        "scan_id", *FIRST, *[(F.col(axis) + F.col(f"to.d{axis}")).alias(axis) for axis in "xyz"],
        (F.abs("to.dz") + F.abs("to.dy") + F.abs("to.dx")).alias("axes"))
    node = F.struct("first_z", "first_y", "first_x")
    met = sides.join(nodes.select(*VOXEL, node.alias("node")), VOXEL, "left")
    # A step between two voxels of the chain is seen from both, one to a node only once.
    halves = F.when(F.col("node").isNull(), 1).otherwise(2)
    counted = [F.sum(F.when(F.col("axes") == n, halves).otherwise(0)) / 2 * F.sqrt(F.lit(n)) for n in (1, 2, 3)]
    edges = met.groupBy("scan_id", *FIRST).agg(
        F.min("node").alias("from"), F.max("node").alias("to"), (F.count(F.lit(1)) / 2).cast("bigint").alias("voxels"),
        (counted[0] + counted[1] + counted[2]).alias("length"))
    ends = met.where("node IS NOT NULL").groupBy("scan_id", *[F.col("node")[c].alias(c) for c in FIRST]).agg(
        F.count(F.lit(1)).alias("edge_ends"))
    return FibreGraph(
        nodes.groupBy("scan_id", *FIRST).agg(F.count(F.lit(1)).alias("voxels")).join(ends, ["scan_id", *FIRST], "left").na.fill(0, ["edge_ends"]),
        edges.select(
            "scan_id", *FIRST, *[F.col(end)[f"first_{axis}"].alias(f"{end}_{axis}") for end in ("from", "to") for axis in "xyz"],
            "voxels", "length"),
        nodes)


@dataclass
class BridgedFibres:
    """``links``: both ends and the distance of each gap bridged.  ``nerves``: the nerve of each
    fibre, named by the first voxel of its first fibre."""

    links: DataFrame
    nerves: DataFrame


def possible_links(ends: DataFrame, longest: float) -> DataFrame:
    """``link, a, b``: pairs of ends (``scan_id, x, y, z, fibre``) of different fibres, near enough.

    ``link`` sorts by distance, then by the ends' places.  Ends meet in bins as wide as
    the longest gap, so a bin holds no more of them than it has voxels.
    """
    near, width = ends, max(int(longest), 1)
    for axis in "xyz":
        bin_ = F.floor(F.col(axis) / width)
        near = near.withColumn(f"bin_{axis}", F.explode(F.sequence(bin_ - 1, bin_ + 1)))
    bins = ["scan_id", "bin_x", "bin_y", "bin_z"]
    place = F.struct("z", "y", "x")
    there = ends.select("scan_id", *[F.floor(F.col(a) / width).alias(f"bin_{a}") for a in "xyz"], place.alias("to"), F.col("fibre").alias("b"))
    here = near.select(*bins, place.alias("from"), F.col("fibre").alias("a"))
    squared = sum(((F.col(f"to.{a}") - F.col(f"from.{a}")).cast("bigint") ** 2 for a in "xyz"), F.lit(0)).cast("bigint")
    pairs = here.join(there, bins).where("from < to AND a <> b").withColumn("squared", squared)
    return pairs.where(F.col("squared") <= longest * longest).select(F.struct("squared", "scan_id", "from", "to").alias("link"), "a", "b")


def bridge_gaps(voxels: DataFrame, lines: DataFrame, longest: float = 5.0) -> BridgedFibres:
    """Join the fibres of ``voxels`` over gaps of up to ``longest`` voxels between the ends of
    their centrelines ``lines``.

    All fibres that possible links can join become one nerve, by links of the least total
    distance.
    """
    spark = voxels.sparkSession
    work_root(spark)
    fibre = F.struct("scan_id", "first_z", "first_y", "first_x").alias("fibre")
    fibres = label_fibres(voxels).select(*VOXEL, fibre).checkpoint()
    ends = lines.where(neighbours() <= 1).select(*VOXEL).join(fibres, VOXEL)

    def shortest(links: DataFrame) -> DataFrame:
        """The shortest link of each two nerves; no longer one is ever needed."""
        return links.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.min("link").alias("link")).checkpoint()

    open_, kept = shortest(possible_links(ends, longest)), []
    joined = fibres.select(F.col("fibre").alias("node"), F.col("fibre").alias("nerve")).distinct()
    while not open_.isEmpty():
        both = open_.union(open_.select("b", "a", "link"))
        taken = both.groupBy("a").agg(F.min(F.struct("link", "b")).alias("least")).select("a", "least.b", "least.link").checkpoint()
        kept.append(taken.select("link").distinct())
        whole = components(taken).checkpoint()

        def renamed(rows: DataFrame, nerve: str, whole: DataFrame = whole) -> DataFrame:
            found = rows.join(whole, F.col(nerve) == whole["node"], "left").withColumn(nerve, F.coalesce("component", nerve))
            return found.drop(whole["node"]).drop("component")

        joined = renamed(joined, "nerve")
        open_ = shortest(renamed(renamed(open_, "a"), "b").where("a <> b"))
    links = reduce(DataFrame.union, kept) if kept else open_.select("link")
    return BridgedFibres(
        links.select(
            "link.scan_id", *[F.col(f"link.{end}.{axis}").alias(f"{end}_{axis}") for end in ("from", "to") for axis in "xyz"],
            F.sqrt("link.squared").alias("distance")),
        joined.select(
            "node.scan_id", *[f"node.{c}" for c in FIRST], *[F.col(f"nerve.{c}").alias(c.replace("first", "nerve")) for c in FIRST]))
