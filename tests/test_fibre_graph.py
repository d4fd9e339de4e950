"""Centrelines, their graph and bridged gaps against plain loops over all voxels."""

from __future__ import annotations

import random
from itertools import combinations, product
from math import dist, sqrt

import pytest

from voxelspark.operators import centrelines as C
from voxelspark.operators import fibre_graph as G

AROUND = [s for s in product((-1, 0, 1), repeat=3) if any(s)]


def plus(a, b):
    return tuple(i + j for i, j in zip(a, b))


def groups(voxels, linked):
    """Groups of voxels that chains of linked ones join."""
    left, found = set(voxels), []
    while left:
        group = todo = {left.pop()}
        while todo:
            todo = {b for b in left if any(linked(a, b) for a in todo)}
            left -= todo
            group = group | todo
        found.append(group)
    return found


def touch(a, b):
    return a != b and all(abs(i - j) <= 1 for i, j in zip(a, b))


def share_face(a, b):
    return sum(abs(i - j) for i, j in zip(a, b)) == 1


def plain_thinning(voxels):
    left = set(voxels)
    while True:
        marked, before = {v for v in left if any(plus(v, s) not in left for s in AROUND if share_face(s, (0, 0, 0)))}, len(left)
        for parity in product((0, 1), repeat=3):
            gone = set()
            for v in marked & left:
                if tuple(i % 2 for i in v) != parity:
                    continue
                held = [plus(v, s) for s in AROUND if plus(v, s) in left]
                bare = [plus(v, s) for s in AROUND if sum(map(abs, s)) <= 2 and plus(v, s) not in left]
                outside = [g for g in groups(bare, share_face) if any(share_face(v, b) for b in g)]
                if len(held) >= 2 and len(groups(held, touch)) == 1 and len(outside) == 1:
                    gone.add(v)
            left -= gone
        if len(left) == before:
            return left


def made_up_fibres(seed):
    """Thick crooked lines in (z, y, x), which cross, close and leave gaps."""
    draw, voxels = random.Random(seed), set()
    for _ in range(7):
        at = tuple(draw.randrange(-12, 12) for _ in range(3))
        way = draw.choice(AROUND)
        for _ in range(draw.randrange(3, 22)):
            at = plus(at, way if draw.random() < 0.7 else draw.choice(AROUND))
            voxels |= {at, *(plus(at, s) for s in draw.sample(AROUND, draw.choice((0, 1, 5, 14))))}
    return voxels | {(z, y, x) for z in range(20, 24) for y in range(4) for x in range(4) if y in (0, 3) or x in (0, 3)}


@pytest.fixture(scope="module", params=[1, 2])
def fibres(request, spark):
    scans = {7: made_up_fibres(request.param), 8: made_up_fibres(request.param + 10)}
    rows = [(scan, x, y, z) for scan, voxels in scans.items() for z, y, x in voxels]
    return scans, spark.createDataFrame(rows, "scan_id bigint, x int, y int, z int").repartition(5)


def test_thinning_and_graph(spark, fibres, monkeypatch):
    monkeypatch.setattr(C, "SIDE", 10)
    scans, voxels = fibres
    lines = C.centrelines(voxels).select("*", C.neighbours().alias("neighbours")).checkpoint()
    rows = lines.collect()
    graph = G.fibre_graph(lines)
    edges, nodes = graph.edges.collect(), graph.nodes.collect()
    assert len(rows) == len({(r.scan_id, r.x, r.y, r.z) for r in rows})
    for scan, full in scans.items():
        left = {(r.z, r.y, r.x): r.neighbours for r in rows if r.scan_id == scan}
        assert left.keys() == plain_thinning(full)
        assert left == {v: sum(touch(v, u) for u in left) for v in left}
        assert len(groups(left, touch)) == len(groups(full, touch))

        meets = groups([v for v in left if left[v] != 2], touch)
        node_of = {v: min(g) for g in meets for v in g}
        want, ends = {}, dict.fromkeys(map(min, meets), 0)
        for chain in groups([v for v in left if left[v] == 2], touch):
            steps = {frozenset((v, u)) for v in chain for u in left if touch(v, u)}
            met = sorted(node_of[u] for v in chain for u in node_of if touch(v, u)) or [(None,) * 3] * 2
            doubled = sum(dist(v, u) for v in chain for u in node_of if touch(v, u))
            inner = sum(dist(*s) for s in steps if not any(u in node_of for u in s))
            want[min(chain)] = (*met, len(chain), round(inner + doubled, 9))
            for node in met:
                if node in ends:
                    ends[node] += 1
        got = {(r.first_z, r.first_y, r.first_x): (
            (r.from_z, r.from_y, r.from_x), (r.to_z, r.to_y, r.to_x), r.voxels, round(r.length, 9)) for r in edges if r.scan_id == scan}
        assert got == want
        assert {(r.first_z, r.first_y, r.first_x): r.edge_ends for r in nodes if r.scan_id == scan} == ends


def test_gaps(spark, fibres):
    scans, voxels = fibres
    found = G.bridge_gaps(voxels, C.centrelines(voxels), longest=6.0)
    links, nerves = found.links.collect(), found.nerves.collect()
    for scan, full in scans.items():
        thin, whole = plain_thinning(full), groups(full, touch)
        fibre = {v: min(g) for g in whole for v in g}
        ends = sorted(v for v in thin if sum(touch(v, u) for u in thin) <= 1)
        nerve, want = {f: f for f in fibre.values()}, []
        for squared, a, b in sorted((sum((i - j) ** 2 for i, j in zip(a, b)), a, b) for a, b in combinations(ends, 2)):
            one, other = sorted((nerve[fibre[a]], nerve[fibre[b]]))
            if squared <= 36 and one != other:
                want.append((a, b, sqrt(squared)))
                nerve = {f: one if n == other else n for f, n in nerve.items()}
        got = [((r.from_z, r.from_y, r.from_x), (r.to_z, r.to_y, r.to_x), r.distance) for r in links if r.scan_id == scan]
        assert sorted(got) == sorted(want)
        assert {(r.first_z, r.first_y, r.first_x): (r.nerve_z, r.nerve_y, r.nerve_x) for r in nerves if r.scan_id == scan} == nerve


def test_without_voxels(spark):
    none = spark.createDataFrame([], "scan_id bigint, x int, y int, z int")
    lines = C.centrelines(none)
    assert lines.count() == G.fibre_graph(lines).edges.count() == G.bridge_gaps(none, lines).links.count() == 0
