"""Groups of places joined by short distances and times, for the places that one task holds.

Places are sorted by hour into cubes so small that all places of a cube lie within the
radius. A cube is therefore one group from the start, and two cubes are compared only while no
other way joins them. So the work stays small where places lie close together.
"""

from __future__ import annotations

import itertools

import numpy as np

from mesoframe.operators.components import forest

EARTH_METRES = 6_371_000.0
#: Distances computed at once.
_BLOCK = 1 << 20
# From a cube to those up to two steps away in its hour and the next, each pair once, the nearest first.
_AROUND = range(-2, 3)
_STEPS = sorted((s for s in itertools.product((0, 1), _AROUND, _AROUND, _AROUND) if s > (0, 0, 0, 0)),
                key=lambda s: sum(i * i for i in s))


def _metres(lat: np.ndarray, lon: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Great-circle distance on a sphere, in whole metres; angles in radians."""
    h = np.sin((lat[j] - lat[i]) / 2) ** 2 + np.cos(lat[i]) * np.cos(lat[j]) * np.sin((lon[j] - lon[i]) / 2) ** 2
    return np.floor(np.arcsin(np.sqrt(np.minimum(h, 1.0))) * (2 * EARTH_METRES) + 0.5)


def _position(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value stands in the sorted values; -1 if it does not."""
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return np.where(values[at] == wanted, at, -1)


def near_groups(hour: np.ndarray, latitude: np.ndarray, longitude: np.ndarray, radius_km: float) -> np.ndarray:
    """A number for each place and hour, the same for those that are joined, directly or
    through others: at most ``radius_km`` apart, in equal or adjacent hours."""
    if not len(hour):
        return np.zeros(0, dtype=np.int64)
    lat, lon, limit = np.radians(latitude), np.radians(longitude), round(radius_km * 1000)
    axes = (np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat))
    # Distances are whole metres, so places less than half a metre apart are always near.
    chord = 2 * np.sin(min(max(limit, 0.4) / EARTH_METRES, np.pi) / 2)
    width = (chord * 0.9999 if limit else chord) / np.sqrt(3)
    cubes = np.stack([hour, *(np.floor(a / width) for a in axes)], 1).astype(np.int64)
    cubes, cube = np.unique(cubes, axis=0, return_inverse=True)
    by_cube = np.argsort(cube, kind="stable")
    size = np.bincount(cube)
    first = np.cumsum(size) - size
    listed = [np.unique(cubes[:, axis]) for axis in range(4)]
    places = [{s: _position(listed[axis], cubes[:, axis] + s) for s in _AROUND} for axis in range(4)]

    def key(steps) -> np.ndarray:
        at = [places[axis][s] for axis, s in enumerate(steps)]
        numbered = np.ravel_multi_index([np.maximum(a, 0) for a in at], [len(v) for v in listed])
        return np.where(np.minimum.reduce(at) < 0, -1, numbered)

    keys = key((0, 0, 0, 0))
    groups = np.arange(len(cubes))
    for steps in _STEPS:
        other = _position(keys, key(steps))
        one = np.flatnonzero((other >= 0) & (groups != groups[other]))
        if not len(one):
            continue
        # Every place of the one cube with all places of the other.
        start = np.repeat(first[one], size[one])
        rank = np.arange(len(start)) - np.repeat(np.cumsum(size[one]) - size[one], size[one])
        here, there = by_cube[start + rank], np.repeat(other[one], size[one])
        block = np.cumsum(size[there]) // _BLOCK
        for rows in np.split(np.arange(len(here)), np.flatnonzero(np.diff(block)) + 1):
            count = size[there[rows]]
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            i, j = np.repeat(here[rows], count), by_cube[np.repeat(first[there[rows]], count) + within]
            near = _metres(lat, lon, i, j) <= limit
            groups = forest(len(cubes), groups[cube[i[near]]], groups[cube[j[near]]])[groups]
    return groups[cube]
