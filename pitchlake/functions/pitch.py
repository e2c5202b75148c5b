"""Pitch geometry, in yards. The acting team always attacks the goal at x = 120."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pitch dimensions and markings.
LENGTH = 120
WIDTH = 80
FINAL_THIRD_X = 80
BOX_X = 102
BOX_Y = (18, 62)
POST_Y = (36, 44)
GOAL_Y = 40

Value = Column | str | float


def _to_column(value: Value) -> Column:
    return F.expr(value) if isinstance(value, str) else F.lit(value)


@dataclass(frozen=True)
class Bounds:
    """Inclusive range of valid coordinates. Defaults to the pitch plus a five-yard margin."""

    min_x: float = -5.0
    max_x: float = 125.0
    min_y: float = -5.0
    max_y: float = 85.0

    def accepts_x(self, x: str) -> str:
        """Return a SQL predicate checking that the expression ``x`` is within bounds."""
        return f"({x} >= {self.min_x}D AND {x} <= {self.max_x}D)"

    def accepts_y(self, y: str) -> str:
        """Return a SQL predicate checking that the expression ``y`` is within bounds."""
        return f"({y} >= {self.min_y}D AND {y} <= {self.max_y}D)"

    def accepts(self, point: str) -> str:
        """Return a SQL predicate checking that the array ``point`` starts with an in-bounds x and y."""
        return f"({self.accepts_x(f'get({point}, 0)')} AND {self.accepts_y(f'get({point}, 1)')})"

    def clean_x(self, x: str) -> str:
        """Return SQL that evaluates to ``x``, or null if it is out of bounds."""
        return f"if({self.accepts_x(x)}, {x}, NULL)"

    def clean_y(self, y: str) -> str:
        """Return SQL that evaluates to ``y``, or null if it is out of bounds."""
        return f"if({self.accepts_y(y)}, {y}, NULL)"

    def x_of(self, point: str) -> str:
        """Return SQL that extracts x from the array ``point``, or null if it is missing or out of bounds."""
        return self.clean_x(f"get({point}, 0)")

    def y_of(self, point: str) -> str:
        """Return SQL that extracts y from the array ``point``, or null if it is missing or out of bounds."""
        return self.clean_y(f"get({point}, 1)")


BOUNDS = Bounds()


@dataclass(frozen=True)
class Grid:
    """A uniform grid over the pitch. Points outside the pitch are clamped to the nearest cell."""

    columns: int
    rows: int

    @property
    def size(self) -> int:
        """The number of cells."""
        return self.columns * self.rows

    def column(self, x: str) -> Column:
        """Return the zero-based column index of ``x``, starting at the team's own goal line."""
        return _bin_index(x, self.columns, LENGTH)

    def row(self, y: str) -> Column:
        """Return the zero-based row index of ``y``."""
        return _bin_index(y, self.rows, WIDTH)

    def cell(self, x: str, y: str) -> Column:
        """Return the zero-based cell index in column-major order, or null if either coordinate is null."""
        return self.column(x) * self.rows + self.row(y)


def _bin_index(value: str, num_bins: int, extent: int) -> Column:
    clamped = (
        f"least(greatest(floor({value} * {num_bins} / {extent}), 0), {num_bins - 1})"
    )
    return F.expr(f"if({value} IS NULL, NULL, int({clamped}))")


ZONES = Grid(6, 4)


def planar_distance(x1: Value, y1: Value, x2: Value, y2: Value) -> Column:
    """Return the Euclidean distance between two points, or null if any coordinate is null."""
    dx = _to_column(x2) - _to_column(x1)
    dy = _to_column(y2) - _to_column(y1)
    return F.sqrt(dx * dx + dy * dy)


def enters_final_third(start_x: Value, end_x: Value) -> Column:
    """Return whether a move crosses into the final third, or null if that depends on a null coordinate."""
    return (_to_column(start_x) < FINAL_THIRD_X) & (_to_column(end_x) >= FINAL_THIRD_X)


def in_penalty_box(x: Value, y: Value) -> Column:
    """Return whether a point is in the opponent's penalty box, or null if that depends on a null coordinate."""
    return (_to_column(x) >= BOX_X) & _to_column(y).between(*BOX_Y)


def goal_distance(x: Value, y: Value) -> Column:
    """Return the distance to the centre of the opponent's goal."""
    return planar_distance(x, y, LENGTH, GOAL_Y)


def goal_angle(x: str, y: str) -> Column:
    """Return the angle subtended by the goalposts, from 0 to pi, or null if the point is on a post."""
    dx = f"({LENGTH} - {x})"
    dy1, dy2 = (f"({post_y} - {y})" for post_y in POST_Y)
    angle = f"atan2(abs({dx} * ({dy2} - {dy1})), {dx} * {dx} + {dy1} * {dy2})"
    return F.expr(f"if({x} = {LENGTH} AND {y} IN {POST_Y}, NULL, {angle})")
