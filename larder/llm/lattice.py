"""Cells of the E8 lattice, as hash buckets for unit vectors that are close to each other."""

from __future__ import annotations

from itertools import combinations, product

import numpy as np

DIMENSIONS = 8


def shortest_vectors() -> np.ndarray:
    """The 240 steps from a lattice point to its nearest neighbours."""
    whole = []
    for i, j in combinations(range(DIMENSIONS), 2):
        for a, b in product((1.0, -1.0), repeat=2):
            v = np.zeros(DIMENSIONS)
            v[i], v[j] = a, b
            whole.append(v)
    halves = [np.array(signs) / 2 for signs in product((1.0, -1.0), repeat=DIMENSIONS) if np.prod(signs) > 0]
    return np.array(whole + halves)


STEPS = shortest_vectors()


def nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest point with whole coordinates of even sum."""
    whole = np.rint(x)
    odd = np.flatnonzero(whole.sum(1) % 2)
    rest = x[odd] - whole[odd]
    worst = np.abs(rest).argmax(1)
    whole[odd, worst] += np.where(rest[np.arange(len(odd)), worst] >= 0, 1, -1)
    return whole


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The lattice point nearest to each row of eight coordinates."""
    a, b = nearest_even(x), nearest_even(x - 0.5) + 0.5
    nearer = ((x - a) ** 2).sum(1) <= ((x - b) ** 2).sum(1)
    return np.where(nearer[:, None], a, b)


def cells(x: np.ndarray, neighbours: int) -> np.ndarray:
    """The lattice point of each row, then its neighbours nearest to the row: rows x (1 + neighbours) x 8."""
    home = nearest_point(x)
    near = np.argsort(-((x - home) @ STEPS.T), axis=1, kind="stable")[:, :neighbours]
    return np.concatenate((home[:, None], home[:, None] + STEPS[near]), axis=1)
