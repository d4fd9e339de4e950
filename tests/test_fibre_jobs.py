"""Jobs from a foreground map to fibres, distances and a graph, and the cleaning of scans before."""

from __future__ import annotations

import random
from math import dist, isnan
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from voxelspark.operators import ensemble as E
from voxelspark.operators import map_distance
from voxelspark.operators.cleaning import clean_volume
from voxelspark.plans import fibre_jobs as J
from voxelspark.plans import model_jobs, volume_jobs

VOXEL = ["scan_id", "x", "y", "z"]


@pytest.fixture(scope="module")
def lenient(spark, sf001, tmp_path_factory) -> str:
    """An ensemble of which one vote is enough, so that its map has foreground."""
    ens = E.load_ensemble(spark, model_jobs.saved_ensemble(spark, sf001, "smoke"))
    ens.settings = ens.settings.with_(min_votes=1)
    root = str(tmp_path_factory.mktemp("lenient"))
    E.save_ensemble(ens, root)
    return root


def test_map_jobs_agree_with_the_map_and_its_evaluation(spark, sf001, lenient, tmp_path):
    by_distance = J.evaluate_map_by_distance(spark, sf001, ensemble_root=lenient).collect()
    vote = {r.scan_id: r for r in model_jobs.evaluate_volume_map(spark, sf001, ensemble_root=lenient).where("model = 'VOTE'").collect()}
    assert {(r.predicted_near, r.traced_near) for r in by_distance if r.tolerance == 0} <= {(r.tp, r.tp) for r in vote.values()}
    assert {r.scan_id for r in by_distance} == set(vote) and len(by_distance) == 6 * len(vote)
    untraced = J.list_untraced_fibres(spark, sf001, ensemble_root=lenient).groupBy("scan_id").agg(F.sum("voxels").alias("n")).collect()
    assert {r.scan_id: r.n for r in untraced} == {s: r.fp for s, r in vote.items() if r.fp}

    graph = J.build_scan_graph(spark, sf001, ensemble_root=lenient, out=f"{tmp_path}/all").collect()
    nodes = {(r.scan_id, r.first_x, r.first_y, r.first_z) for r in spark.read.parquet(f"{tmp_path}/all/nodes").collect()}
    assert {r.kind for r in graph} == {"chain", "gap"}
    for r in graph:
        a, b = (r.from_z, r.from_y, r.from_x), (r.to_z, r.to_y, r.to_x)
        assert a == b == (None,) * 3 or a <= b and {(r.scan_id, *a[::-1]), (r.scan_id, *b[::-1])} <= nodes
    scan = graph[0].scan_id
    alone = J.build_scan_graph(spark, sf001, [scan], ensemble_root=lenient).collect()
    assert sorted(map(repr, alone)) == sorted(repr(r) for r in graph if r.scan_id == scan)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_traced_fibres_keep_their_number(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    fibres = volume_jobs.trace_fibres(spark, folder).count()
    lines = J.fibre_centrelines(spark, folder)
    edges = J.fibre_graph(spark, folder, f"{tmp_path}/graph")
    nodes = spark.read.parquet(f"{tmp_path}/graph/nodes")
    total = lambda df: df.agg(F.coalesce(F.sum("voxels"), F.lit(0))).first()[0]
    assert total(edges) + total(nodes) == lines.count()
    links = J.join_fibre_gaps(spark, folder, out=f"{tmp_path}/gaps").count()
    nerves = spark.read.parquet(f"{tmp_path}/gaps/nerves")
    assert nerves.count() == fibres
    assert nerves.select("scan_id", "nerve_x", "nerve_y", "nerve_z").distinct().count() == fibres - links


def test_distances_equal_a_look_at_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(map_distance, "SIDE", 8)
    draw = random.Random(4)
    at = lambda n: {tuple(draw.randrange(-9, 9) for _ in range(3)) for _ in range(n)}
    predicted, traced, mapped = at(25), at(25), at(400)
    scored = [(1, *v, int(v in predicted)) for v in predicted | mapped] + [(2, 0, 0, 0, 0)]
    trace = [(1, *v, 1) for v in traced] + [(1, 50, 50, 50, 0), (3, 0, 0, 0, 1)]
    of = lambda rows, name: spark.createDataFrame(rows, f"scan_id bigint, x int, y int, z int, {name} int")
    got = {(r.scan_id, r.tolerance): tuple(r)[2:] for r in map_distance.distance_scores(of(scored, "vote"), of(trace, "label"), 4).collect()}
    found = traced & (predicted | mapped)
    for t in range(5):
        near = lambda these, others, t=t: sum(any(dist(a, b) <= t for b in others) for a in these)
        p, r = near(predicted, traced), near(found, predicted)
        assert got[1, t] == (len(predicted), p, len(found), r, p / len(predicted), r / len(found))
        assert got[2, t] == (0, 0, 0, 0, None, None)
    assert len(got) == 10


def _plain_cleaning(rows):
    good = {v[:4]: v[4] for v in rows if v[4] is not None and not isnan(v[4]) and 0 <= v[4] <= 255}
    slices = {}
    for (scan, _, _, z), v in good.items():
        slices.setdefault((scan, z), []).append(v)
    level = {k: mean(sorted(v)[len(v) // 4 : len(v) - len(v) // 4]) for k, v in slices.items()}
    scan_level = {scan: median(v for (s, _), v in level.items() if s == scan) for scan, _ in level}
    even = lambda k, v: v if not level[k[0], k[3]] or not scan_level[k[0]] else min(v * scan_level[k[0]] / level[k[0], k[3]], 255)
    levelled = {k: even(k, v) for k, v in good.items()}
    for scan, x, y, z, _ in rows:
        own = levelled.get((scan, x, y, z))
        around = sorted(
            levelled[k] for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)
            if (dx, dy, dz) != (0, 0, 0) and (k := (scan, x + dx, y + dy, z + dz)) in levelled)
        clean = own if len(around) < 5 else median(around) if own is None else max(min(own, around[-3]), around[2])
        yield (scan, x, y, z), own, clean


def test_cleaning_equals_a_plain_loop(spark):
    draw = random.Random(6)
    value = lambda z: draw.choice([None, float("nan"), -1.0, 256.0]) if draw.random() < 0.1 else 0.0 if z == 3 else draw.randrange(0, 120) * (z + 1) / 4
    rows = [(1, x, y, z, value(z)) for x in range(-3, 30) for y in range(6) for z in range(5) if draw.random() < 0.8]
    rows += [(2, 0, 0, 0, None), (2, 5, 5, 5, 7.0)] + [(3, x, 0, z, 0.0 if z < 2 else 9.0) for x in range(4) for z in range(3)]
    got = {tuple(r)[:4]: (r.levelled, r.clean) for r in clean_volume(spark.createDataFrame(rows, "scan_id bigint, x int, y int, z int, intensity double")).collect()}
    assert len(got) == len(rows)
    for key, *want in _plain_cleaning(rows):
        assert [v is None or pytest.approx(v) for v in want] == [v is None or v for v in got[key]], key


def test_cleaned_scans_are_written(spark, odd, tmp_path):
    clean = volume_jobs.clean_volumes(spark, odd, f"{tmp_path}/clean")
    assert clean.count() == volume_jobs.current_volume(spark, odd).count()
    assert spark.read.parquet(f"{tmp_path}/clean").count() == clean.count()
