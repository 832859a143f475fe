"""SQL expression builders for Euclidean distances in any number of dimensions.

These return SQL strings because the clustering loops rebuild expressions with hundreds of terms, and each
``Column`` operation is a call into the JVM.
"""

from collections.abc import Sequence


def coordinate_fields(struct_col: str, axes: Sequence[str]) -> list[str]:
    """Return the qualified coordinate field names of a point stored in a struct column."""
    return [f"{struct_col}.{axis}" for axis in axes]


def squared_distance(left: Sequence[str], right: Sequence[str]) -> str:
    return (
        "("
        + " + ".join(f"pow({a} - {b}, 2)" for a, b in zip(left, right, strict=True))
        + ")"
    )


def euclidean_distance(left: Sequence[str], right: Sequence[str]) -> str:
    return f"sqrt{squared_distance(left, right)}"


def min_box_distance(
    left: tuple[str, str], right: tuple[str, str], axes: Sequence[str]
) -> str:
    """Return SQL for the minimum distance between two bounding boxes, each given as (min, max) corner structs."""
    (left_min, left_max), (right_min, right_max) = left, right
    gaps = [
        f"greatest({left_min}.{axis} - {right_max}.{axis}, {right_min}.{axis} - {left_max}.{axis}, 0)"
        for axis in axes
    ]
    return "sqrt(" + " + ".join(f"pow({gap}, 2)" for gap in gaps) + ")"
