"""A global grid of roughly square cells that turns distance searches into equi-joins.

Grid rows are latitude bands. The number of cells per row scales with its circumference, so cell size in
meters stays about the same at any latitude. Rows wrap at the antimeridian.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairstop.functions.geometry import METERS_PER_DEGREE

CELL_COLUMNS = ["cell_y", "cell_x"]
BOX_BOUNDS = ("min_lon", "min_lat", "max_lon", "max_lat")
POINT_BOUNDS = ("longitude", "latitude", "longitude", "latitude")


@dataclass(frozen=True)
class Grid:
    """A spatial grid whose cells have a side length of approximately `meters`."""

    meters: float

    def with_cell(
        self, points: DataFrame, cell_cols: list[str] = CELL_COLUMNS
    ) -> DataFrame:
        """Add the row and column index of the cell containing each `latitude` and `longitude`."""
        y_col, x_col = cell_cols
        wrapped_x = (
            f"int(pmod({self._column('longitude', y_col)}, {self._width(y_col)}))"
        )
        return points.withColumn(y_col, F.expr(self._row("latitude"))).withColumn(
            x_col, F.expr(wrapped_x)
        )

    def explode_cells(
        self,
        boxes: DataFrame,
        buffer_meters: float,
        bounds: tuple[str, ...] = BOX_BOUNDS,
    ) -> DataFrame:
        """Explode each row into one row per cell that may contain a point within `buffer_meters` of its bounding box."""
        west, south, east, north = _buffer_box(bounds, buffer_meters)
        y_range = f"sequence({self._row(south)}, {self._row(north)})"
        min_x = self._column(west, "cell_y")
        max_x = self._column(east, "cell_y")
        width = self._width("cell_y")
        return (
            boxes.withColumn("cell_y", F.explode(F.expr(y_range)))
            .withColumn(
                "cell_x",
                F.explode(
                    F.expr(f"sequence({min_x}, least({max_x}, {min_x} + {width} - 1))")
                ),
            )
            .withColumn("cell_x", F.expr(f"int(pmod(cell_x, {width}))"))
        )

    def surroundings(self, buffer_meters: float) -> tuple[str, ...]:
        """Return SQL for the west, south, east and north bounds of a row's cell, buffered by `buffer_meters`."""
        south, north = (
            f"(cell_y + {offset}) * 180D / {self._rows} - 90" for offset in (0, 1)
        )
        west, east = (
            f"(cell_x + {offset}) * 360D / {self._width('cell_y')} - 180"
            for offset in (0, 1)
        )
        # Longitude 180 wraps into the first cell of a row.
        return _buffer_box(
            (west, south, f"if(cell_x = 0, 180, {east})", north), buffer_meters
        )

    @property
    def _rows(self) -> int:
        return math.ceil(180 * METERS_PER_DEGREE / self.meters)

    def _row(self, latitude: str) -> str:
        return f"int(greatest(0, least({self._rows - 1}, floor(({latitude} + 90) / 180 * {self._rows}))))"

    def _width(self, row: str) -> str:
        return f"greatest(1, floor({2 * self._rows} * sin(pi() * ({row} + 0.5D) / {self._rows})))"

    def _column(self, longitude: str, row: str) -> str:
        return f"floor(({longitude} + 180) / 360 * {self._width(row)})"


def _buffer_box(bounds: tuple[str, ...], meters: float) -> tuple[str, ...]:
    west, south, east, north = bounds
    lat_buffer = f"{meters / METERS_PER_DEGREE + 1e-9}D"
    max_abs_lat = f"least(90, greatest(abs({south}), abs({north})) + {lat_buffer})"
    lon_buffer = f"least(180, {lat_buffer} / cos(radians({max_abs_lat})))"
    return (
        f"{west} - {lon_buffer}",
        f"{south} - {lat_buffer}",
        f"{east} + {lon_buffer}",
        f"{north} + {lat_buffer}",
    )
