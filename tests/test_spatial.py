"""Nearest grid cell: projection, metric, ties, and brute force on random points."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalgrid.functions.geo import mercator_x, mercator_y
from pedalgrid.operators import spatial
from pedalgrid.operators.spatial import nearest_pixel
from pedalgrid.sources import schemas

R = 6378137.0


def sites_df(spark, pts):
    return spark.createDataFrame(
        [(i, 1, lon, lat, f"s{i}", None, None, "D", "C", 15, None) for i, (lon, lat) in pts.items()],
        schemas.SITES,
    )


def pixels_df(spark, pts):
    return spark.createDataFrame([(i, lon, lat, 0.0) for i, (lon, lat) in pts.items()], schemas.PIXELS)


def test_projection_values(spark):
    row = spark.range(1).select(mercator_x(F.lit(4.35)).alias("x"), mercator_y(F.lit(50.85)).alias("y")).first()
    assert row.x == pytest.approx(484239.78, abs=0.01) and row.y == pytest.approx(6594803.23, abs=0.01)


def test_metres_not_degrees_decide(spark):
    got = nearest_pixel(sites_df(spark, {1: (4.0, 51.0)}),
                        pixels_df(spark, {10: (4.03, 51.0), 20: (4.0, 51.025)})).first()
    assert got.pixel_id == 10 and got.distance_m == pytest.approx(3339.6, abs=0.1)


def test_shared_centre_ties(spark):
    sites = sites_df(spark, {1: (4.0, 51.0), 2: (None, 51.0)})
    pixels = pixels_df(spark, {9001: (4.01, 51.0), 7: (4.01, 51.0), 8: (5.0, 51.0)})
    assert [(r.site_id, r.pixel_id) for r in nearest_pixel(sites, pixels).collect()] == [(1, 7)]
    every = sorted(r.pixel_id for r in nearest_pixel(sites, pixels, ties="all").collect())
    assert every == [7, 9001]


def test_matches_brute_force_on_scattered_points(spark):
    rng = np.random.default_rng(7)
    sites = {i: (float(rng.uniform(2, 6)), float(rng.uniform(49.5, 51.5))) for i in range(60)}
    # pixels in two far-apart clusters, so many sites are far from any
    pix = {100 + i: (float(rng.uniform(2, 2.5)), float(rng.uniform(49.5, 50))) for i in range(25)}
    pix.update({200 + i: (float(rng.uniform(5.5, 6)), float(rng.uniform(51, 51.5))) for i in range(25)})
    got = {r.site_id: (r.pixel_id, r.distance_m)
           for r in nearest_pixel(sites_df(spark, sites), pixels_df(spark, pix), cell_m=1000.0).collect()}

    def proj(lon, lat):
        return R * math.radians(lon), R * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))

    for s, (lon, lat) in sites.items():
        sx, sy = proj(lon, lat)
        best = min((math.hypot(sx - px, sy - py), pid) for pid, (px, py) in
                   ((pid, proj(*p)) for pid, p in pix.items()))
        assert got[s][0] == best[1] and got[s][1] == pytest.approx(best[0])


def test_far_site_is_compared_with_few_cells(spark):
    sites = sites_df(spark, {1: (0.0, 0.0), 2: (4.0, 89.0), 3: (-170.0, 50.5)})
    grid = pixels_df(spark, {100 * i + j: (2 + i * 0.07, 49.5 + j * 0.045) for i in range(60) for j in range(45)})
    found = spatial._far_candidates(spatial.located_sites(sites), spatial.projected_pixels(grid), 5000.0, 5e5)
    compared = {r.site_id: r["count"] for r in found.groupBy("site_id").count().collect()}
    # A site straight north or west of the grid is compared with cells along that edge, one at a corner with fewer.
    assert compared[1] < 30 and max(compared[2], compared[3]) < 2700 / 10
    assert {r.site_id: r.pixel_id for r in nearest_pixel(sites, grid).collect()}[1] == 0
    assert nearest_pixel(sites, grid.limit(0)).collect() == []
