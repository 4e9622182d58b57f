"""Groups of near places against a search of all pairs, on made-up places."""

import numpy as np
import pytest

from mesoframe.operators import nearby


@pytest.mark.parametrize("radius_km", [0.0, 0.05, 30.0, 100.0, 2000.0, 30000.0])
def test_groups_equal_a_search_of_all_pairs(radius_km, monkeypatch):
    monkeypatch.setattr(nearby, "_BLOCK", 50)  # several blocks
    rng = np.random.default_rng(3)
    lat = np.concatenate([rng.uniform(-90, 90, 150), 47 + rng.uniform(0, 3, 150), 89 + rng.uniform(0, 1, 50), [47.0, 47.0]])
    lon = np.concatenate([rng.uniform(-180, 180, 150), 180 - rng.uniform(0, 4, 150), rng.uniform(-180, 180, 50), [8.0, 8.0]])
    lon = np.where(lon > 179, lon - 360 * rng.integers(0, 2, len(lon)), lon)
    hour = rng.integers(0, 4, len(lat)) * rng.integers(1, 3, len(lat))
    found = nearby.near_groups(hour, lat, lon, radius_km)
    i, j = np.meshgrid(*[np.arange(len(lat))] * 2)
    near = nearby._metres(np.radians(lat), np.radians(lon), i, j) <= round(radius_km * 1000)
    near &= abs(hour[i] - hour[j]) <= 1
    expected = nearby.forest(len(lat), i[near], j[near])
    assert len(set(zip(found, expected))) == len(set(found)) == len(set(expected))


def test_many_near_places_need_few_distances(monkeypatch):
    computed = []
    metres = nearby._metres
    monkeypatch.setattr(nearby, "_metres", lambda lat, lon, i, j: computed.append(len(i)) or metres(lat, lon, i, j))
    rng = np.random.default_rng(4)
    found = nearby.near_groups(np.zeros(20_000), 47 + rng.uniform(0, 0.3, 20_000), 8 + rng.uniform(0, 0.3, 20_000), 100.0)
    assert len(set(found)) == 1
    assert sum(computed) < 20_000**2 / 2
