"""Nearest climate-grid cell of each counter site, in Web-Mercator metres.

A cross join of sites and cells grows with the product of both tables.
Instead both sides are bucketed into squares of side ``c`` and each site is
equi-joined to the cells of its 3 x 3 neighbourhood.  Any cell centre outside
that neighbourhood lies at least ``c`` away, so a best candidate closer than
``c`` is exact.  The sites left are far from the grid.  They start from the few
large squares that hold all cells and go down to ever smaller ones, keeping
only squares that can hold the nearest cell, so distance costs no more work.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalgrid.functions.geo import mercator_x, mercator_y, planar_distance
from pedalgrid.session import cut_lineage

# First bucket side in metres, about the spacing of a climate grid.
DEFAULT_CELL_M = 5000.0
# A candidate is accepted only when clearly inside the searched block.
_SAFETY = 0.999

def _neighbours():
    """The 3 x 3 cell offsets around a cell."""
    return F.array(
        *[
            F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
            for dx in (-1, 0, 1)
            for dy in (-1, 0, 1)
        ]
    )


def located_sites(sites: DataFrame) -> DataFrame:
    """Sites with both coordinates, projected: site_id, x, y."""
    return sites.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).select(
        "site_id",
        mercator_x(F.col("longitude")).alias("x"),
        mercator_y(F.col("latitude")).alias("y"),
    )


def projected_pixels(pixels: DataFrame) -> DataFrame:
    """Grid-cell centres, projected: pixel_id, px, py."""
    return pixels.where(
        F.col("PIXEL_LON_CENTER").isNotNull() & F.col("PIXEL_LAT_CENTER").isNotNull()
    ).select(
        F.col("PIXEL_ID").alias("pixel_id"),
        mercator_x(F.col("PIXEL_LON_CENTER")).alias("px"),
        mercator_y(F.col("PIXEL_LAT_CENTER")).alias("py"),
    )


def _candidates(pending: DataFrame, pixels_xy: DataFrame, c: float) -> DataFrame:
    cells = pixels_xy.select(
        "pixel_id",
        "px",
        "py",
        F.floor(F.col("px") / c).alias("cx"),
        F.floor(F.col("py") / c).alias("cy"),
    )
    probes = pending.select(
        "site_id", "x", "y", F.floor(F.col("x") / c).alias("sx"),
        F.floor(F.col("y") / c).alias("sy"), F.explode(_neighbours()).alias("n"),
    ).select(
        "site_id", "x", "y",
        (F.col("sx") + F.col("n.dx")).alias("cx"),
        (F.col("sy") + F.col("n.dy")).alias("cy"),
    )
    return probes.join(cells, ["cx", "cy"]).select(
        "site_id", "x", "y", "pixel_id",
        planar_distance(F.col("x"), F.col("y"), F.col("px"), F.col("py")).alias("distance_m"),
    )


def _best(cands: DataFrame, ties: str) -> DataFrame:
    if ties == "all":
        w = Window.partitionBy("site_id")
        return (
            cands.withColumn("_min", F.min("distance_m").over(w))
            .where(F.col("distance_m") == F.col("_min"))
            .drop("_min")
        )
    best = cands.groupBy("site_id", "x", "y").agg(
        F.min(F.struct("distance_m", "pixel_id")).alias("b")
    )
    return best.select("site_id", F.col("b.pixel_id").alias("pixel_id"), "x", "y",
                       F.col("b.distance_m").alias("distance_m"))


def _far_candidates(sites_xy: DataFrame, pixels_xy: DataFrame, c: float, span: float) -> DataFrame:
    """Cells among which the nearest one of each site is, found from large squares to small ones.

    A square is kept if its nearest point is no farther than the farthest point
    of some other square, where one cell at least must be closer.  Squares are
    taken as the bounding boxes of the cells in them.
    """
    pixels = pixels_xy.withColumns({"sx": F.floor(F.col("px") / c), "sy": F.floor(F.col("py") / c)})
    box = [F.min("west").alias("west"), F.max("east").alias("east"), F.min("south").alias("south"), F.max("north").alias("north")]
    squares = cut_lineage(
        pixels.select("sx", "sy", F.col("px").alias("west"), F.col("px").alias("east"), F.col("py").alias("south"), F.col("py").alias("north"))
        .groupBy("sx", "sy").agg(*box)
    )
    # Squares of the coarsest level are as large as the grid, so it lies in four of them at most.
    levels = max(0, math.ceil(math.log2(max(span, c) / c)))
    coarse = squares.select(F.shiftright("sx", levels).alias("sx"), F.shiftright("sy", levels).alias("sy")).distinct().collect()
    start = F.array(*[F.struct(F.lit(r.sx).alias("sx"), F.lit(r.sy).alias("sy")) for r in coarse])
    kept = sites_xy.select("site_id", "x", "y", F.inline(start))
    for level in range(levels, -1, -1):
        here = squares.groupBy(F.shiftright("sx", level).alias("sx"), F.shiftright("sy", level).alias("sy")).agg(*box)
        far = F.hypot(F.greatest(F.col("x") - F.col("west"), F.col("east") - F.col("x")),
                      F.greatest(F.col("y") - F.col("south"), F.col("north") - F.col("y")))
        near = F.hypot(F.greatest(F.col("west") - F.col("x"), F.col("x") - F.col("east"), F.lit(0.0)),
                       F.greatest(F.col("south") - F.col("y"), F.col("y") - F.col("north"), F.lit(0.0)))
        least_far = F.min("far").over(Window.partitionBy("site_id"))
        kept = kept.join(here, ["sx", "sy"]).withColumns({"near": near, "far": far}).withColumn("least_far", least_far)
        kept = kept.where(F.col("near") * _SAFETY <= F.col("least_far")).select("site_id", "x", "y", "sx", "sy")
        if level:
            halves = F.array(*[F.struct((F.col("sx") * 2 + i).alias("sx"), (F.col("sy") * 2 + j).alias("sy"))
                               for i in (0, 1) for j in (0, 1)])
            kept = kept.select("site_id", "x", "y", F.inline(halves))
    return kept.join(pixels, ["sx", "sy"]).select(
        "site_id", "x", "y", "pixel_id",
        planar_distance(F.col("x"), F.col("y"), F.col("px"), F.col("py")).alias("distance_m"),
    )


def nearest_pixel(
    sites: DataFrame,
    pixels: DataFrame,
    ties: str = "first",
    cell_m: float = DEFAULT_CELL_M,
) -> DataFrame:
    """One row per located site: site_id, pixel_id, x, y, distance_m.

    ``ties="first"`` keeps the lowest pixel id among equally near cells;
    ``ties="all"`` keeps every one of them.  There is no distance cap.
    """
    if ties not in ("first", "all"):
        raise ValueError("ties must be 'first' or 'all'")
    sites_xy, pixels_xy, c = located_sites(sites), projected_pixels(pixels), float(cell_m)
    near = _best(_candidates(sites_xy, pixels_xy, c), ties).where(F.col("distance_m") < _SAFETY * c)
    near = cut_lineage(near)
    far = cut_lineage(sites_xy.join(near, "site_id", "left_anti"))
    if far.isEmpty():
        return near
    span = pixels_xy.agg(F.greatest(F.max("px") - F.min("px"), F.max("py") - F.min("py"))).first()[0]
    if span is None:  # there are no cells
        return near
    return near.unionByName(_best(_far_candidates(far, pixels_xy, c, span), ties).select(*near.columns))


def site_cell_map(sites: DataFrame, pixels: DataFrame, ties: str = "first") -> DataFrame:
    """site_id to pixel_id, for attaching grid weather to site rows."""
    return nearest_pixel(sites, pixels, ties=ties).select("site_id", "pixel_id")
