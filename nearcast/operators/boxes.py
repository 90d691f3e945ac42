"""3D bounding boxes for pruning groups of positions in spatial searches.

Grid cubes whose edge lengths differ by a power of two nest exactly, so a search can start with large cubes
and subdivide only the candidates. All distances are chord lengths through the Earth, in metres.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def cube(xyz_col: str, edge_m: float) -> Column:
    """Return the key of the grid cube with edge length `edge_m` that contains the position."""
    return F.expr(_xyz_struct_sql(f"floor({xyz_col}.{{axis}} / {edge_m}D)"))


def bounding_box(xyz_col: str) -> Column:
    """Aggregate a group's positions into an axis-aligned bounding box with corners `low` and `high`."""
    low, high = (
        _xyz_struct_sql(f"{agg_func}({xyz_col}.{{axis}})")
        for agg_func in ("min", "max")
    )
    return F.expr(f"struct({low} AS low, {high} AS high)")


def min_box_distance(a: str, b: str) -> Column:
    """Return a lower bound on the distance between any position in box `a` and any in box `b`."""
    return _length(
        f"greatest({b}.low.{{axis}} - {a}.high.{{axis}}, {a}.low.{{axis}} - {b}.high.{{axis}}, 0)"
    )


def max_box_distance(a: str, b: str) -> Column:
    """Return an upper bound on the distance between any position in box `a` and any in box `b`."""
    return _length(
        f"greatest({b}.high.{{axis}} - {a}.low.{{axis}}, {a}.high.{{axis}} - {b}.low.{{axis}})"
    )


def _xyz_struct_sql(template: str) -> str:
    return f"struct({', '.join(f'{template.format(axis=axis)} AS {axis}' for axis in 'xyz')})"


def _length(template: str) -> Column:
    return F.expr(
        f"sqrt({' + '.join(f'pow({template.format(axis=axis)}, 2)' for axis in 'xyz')})"
    )
