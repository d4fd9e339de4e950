"""Thin connected voxels to lines one voxel wide, without breaking or joining any.

A voxel may go when its neighbourhood stays connected without it, and so does the
background around it.  Voxels that touch each other must not go at the same time, so a round
visits them in eight turns, by the parities of z, y and x; only voxels that lay open at its
start take part.  Whether a voxel stays thus depends on those up to eight steps
away.  Each task thins a cube with a margin of that width a round, and what it finds out about
its core is exact.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxelspark.operators.cubes import CUBE, in_cubes
from voxelspark.operators.volume import VOXEL
from voxelspark.session import ship_package, work_root

#: Side of a cube, and rounds between two exchanges of the cubes' margins.
SIDE, ROUNDS = 64, 2
MARGIN = 8 * ROUNDS + 1

#: Steps (z, y, x) to the 26 neighbours of a voxel; bit i of a neighbourhood stands for step i.
STEPS = [step for step in product((-1, 0, 1), repeat=3) if step != (0, 0, 0)]


def _bits(wanted: list[bool]) -> int:
    return sum(1 << i for i, want in enumerate(wanted) if want)


def _apart(a: tuple, b: tuple = (0, 0, 0)) -> tuple[int, int]:
    """The largest difference on an axis, and the sum of all."""
    steps = [abs(i - j) for i, j in zip(a, b, strict=True)]
    return max(steps), sum(steps)


FACES = _bits([_apart(a)[1] == 1 for a in STEPS])
FACES_AND_EDGES = _bits([_apart(a)[1] <= 2 for a in STEPS])
#: For each neighbour, those that touch it, and those that share a face with it.
TOUCHING = [_bits([_apart(a, b)[0] == 1 for b in STEPS]) for a in STEPS]
BY_FACE = [_bits([_apart(a, b)[1] == 1 for b in STEPS]) for a in STEPS]


def _reached(start: np.ndarray, inside: np.ndarray, links: list[int]) -> np.ndarray:
    reached, before = start, None
    while before is None or (reached != before).any():
        before = reached
        for i, linked in enumerate(links):
            reached = reached | np.where(reached >> i & 1, linked, 0) & inside
    return reached


def is_simple(held: np.ndarray) -> np.ndarray:
    """For neighbourhoods as bits of foreground: whether the voxel in the middle can go.

    The foreground must form one group of touching voxels.  Of the background next to the
    faces and edges, linked by shared faces, one group only may lie at a face.
    """
    open_ = ~held & FACES_AND_EDGES
    faces = open_ & FACES
    one_piece = _reached(held & -held, held, TOUCHING) == held
    one_outside = faces & ~_reached(faces & -faces, open_, BY_FACE) == 0
    return (held != 0) & (faces != 0) & one_piece & one_outside


def thin_block(z: np.ndarray, y: np.ndarray, x: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the voxels stay after some rounds, and each one's neighbourhood then."""
    low = [int(axis.min()) - 1 for axis in (z, y, x)]
    shape = [int(axis.max()) - start + 2 for axis, start in zip((z, y, x), low, strict=True)]
    at = np.ravel_multi_index((z - low[0], y - low[1], x - low[2]), shape)
    steps = np.array([(dz * shape[1] + dy) * shape[2] + dx for dz, dy, dx in STEPS])
    bits = 1 << np.arange(len(STEPS))
    turn = (z & 1) * 4 + (y & 1) * 2 + (x & 1)
    filled = np.zeros(np.prod(shape), bool)
    filled[at] = True

    def around(these: np.ndarray) -> np.ndarray:
        return filled[at[these, None] + steps] @ bits

    for _ in range(rounds):
        before = np.flatnonzero(filled[at])
        marked = before[around(before) & FACES != FACES]
        for now in range(8):
            these = marked[turn[marked] == now]
            held = around(these)
            kinds, kind = np.unique(held, return_inverse=True)
            gone = is_simple(kinds)[kind] & (np.bitwise_count(held) >= 2)
            filled[at[these[gone]]] = False
        if filled[at].sum() == len(before):
            break
    return filled[at], around(np.arange(len(at)))


def centrelines(voxels: DataFrame) -> DataFrame:
    """``scan_id, x, y, z, touching`` for the voxels left of distinct foreground voxels.

    ``touching`` has one bit for each of the 26 neighbours that is left as well, in the order of
    :data:`STEPS`.  Every group of touching voxels keeps at least one voxel and stays
    in one piece.
    """
    ship_package(voxels.sparkSession)
    work_root(voxels.sparkSession)

    def thin(key: tuple, cube: pd.DataFrame) -> pd.DataFrame:
        stays, touching = thin_block(*(cube[axis].to_numpy().astype(np.int64) for axis in "zyx"), ROUNDS)
        for axis, place in zip("xyz", key[1:], strict=True):
            stays &= cube[axis].to_numpy() // SIDE == place
        return cube[VOXEL].assign(touching=touching.astype(np.int32))[stays]

    left, before = voxels.select(*VOXEL).checkpoint(), None
    now = left.count()
    while now != before:
        left = in_cubes(left.select(*VOXEL), SIDE, MARGIN).groupBy(*CUBE).applyInPandas(
            thin, "scan_id bigint, x int, y int, z int, touching int").checkpoint()
        before, now = now, left.count()
    return left


def neighbours(touching: Column | str = "touching") -> Column:
    return F.bit_count(touching).cast("int")
