"""Brute-force point-in-polygon in numpy, used to check the Spark joins."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq


def zone_edges(root: str) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per zone: an (n, 4) edge array and a boolean 'cut' mask (segments shared in the zone)."""
    table = pq.read_table(f"{root}/zone_shapes.parquet").to_pylist()
    raw = defaultdict(list)
    for row in table:
        g = json.loads(row["geojson"])
        parts = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
        for part in parts:
            for ring in part:
                for a, b in zip(ring[:-1], ring[1:]):
                    raw[row["zone_id"]].append((a[0], a[1], b[0], b[1]))
    out = {}
    for z, edges in raw.items():
        keys = Counter(tuple(sorted([(e[0], e[1]), (e[2], e[3])])) for e in edges)
        cut = np.array([keys[tuple(sorted([(e[0], e[1]), (e[2], e[3])]))] > 1 for e in edges])
        out[z] = (np.array(edges, dtype=float), cut)
    return out


def locate(root: str) -> dict[int, set[int]]:
    """point_id -> zones strictly containing it (several only where zone rows overlap)."""
    pts = pq.read_table(f"{root}/pickup_points.parquet").to_pandas()
    pts = pts.dropna(subset=["lon", "lat"])
    px, py = pts["lon"].to_numpy(), pts["lat"].to_numpy()
    found = {}
    for z, (e, cut) in zone_edges(root).items():
        x1, y1, x2, y2 = (e[:, i][None, :] for i in range(4))
        X, Y = px[:, None], py[:, None]
        straddle = (y1 > Y) != (y2 > Y)
        with np.errstate(divide="ignore", invalid="ignore"):
            xat = x1 + (Y - y1) * (x2 - x1) / (y2 - y1)
        cross = (straddle & (X < xat)).sum(axis=1)
        col = (x2 - x1) * (Y - y1) - (y2 - y1) * (X - x1)
        within = (X >= np.minimum(x1, x2)) & (X <= np.maximum(x1, x2)) & (Y >= np.minimum(y1, y2)) & (Y <= np.maximum(y1, y2))
        onb = ((col == 0) & within & ~cut[None, :]).any(axis=1)
        inside = (cross % 2 == 1) & ~onb
        for pid in pts["point_id"].to_numpy()[inside]:
            found.setdefault(int(pid), set()).add(z)
    return found


def per_zone(found: dict[int, set[int]]) -> dict[int, int]:
    return dict(Counter(z for zones in found.values() for z in zones))
