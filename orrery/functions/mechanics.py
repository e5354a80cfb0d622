"""Mechanics of point masses in a plane, in SI units.

All calculations use doubles because the angular momentum of a planet overflows a 32-bit float.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import cbrt, col, expr, sqrt, when

GRAVITATIONAL_CONSTANT = 6.674e-11


def magnitude(x: Column, y: Column) -> Column:
    return sqrt(x * x + y * y)


def distance_from_origin() -> Column:
    return magnitude(col("pos_x"), col("pos_y"))


def speed() -> Column:
    return magnitude(col("vel_x"), col("vel_y"))


def kinetic_energy() -> Column:
    return expr("0.5D * massa_corpo * (vel_x * vel_x + vel_y * vel_y)")


def angular_momentum() -> Column:
    """Return the angular momentum about the origin, positive for anticlockwise motion."""
    return expr("massa_corpo * (pos_x * vel_y - pos_y * vel_x)")


def sphere_radius() -> Column:
    """Return a spherical body's radius from its mass and density; null unless density is positive."""
    density = col("densidade_corpo")
    return when(density > 0, cbrt(3 * col("massa_corpo") / (4 * math.pi * density)))
