"""Compute the Hilbert curve index of a grid cell as a column expression.

The curve visits the halves of every axis in Gray-code order and recurses into each sub-cube,
reflected and rotated (Hamilton, "Compact Hilbert Indices", 2006).
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DIMENSIONS = 8


def hilbert_index(coords: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a cell. Each coordinate must be less than ``2 ** bits``."""
    dimensions = len(coords)
    n_corners = 1 << len(coords)
    if not (0 < dimensions <= MAX_DIMENSIONS and 0 < bits * dimensions < 64):
        raise ValueError(
            f"A curve takes 1 to {MAX_DIMENSIONS} dimensions and 63 bits in all."
        )
    steps = range(n_corners)
    inverse_gray_code = F.lit(sorted(steps, key=_gray_code))
    # Lookup tables for the entry point and rotation (in axes) of the sub-cube at each step.
    entry_points = F.lit([_gray_code((step - 1) & ~1) if step else 0 for step in steps])
    rotations = F.lit(
        [_count_trailing_ones((step - 1) | 1) + 1 if step else 1 for step in steps]
    )

    def rotate_right(corner: Column, shift: Column) -> Column:
        return (
            F.call_function("shiftright", corner * (n_corners + 1), shift) % n_corners
        )

    def make_state(index: Column, entry: Column, rotation: Column) -> Column:
        return F.struct(
            index.alias("index"), entry.alias("entry"), rotation.alias("turn")
        )

    def update_state(state: Column, bit: Column) -> Column:
        entry, rotation = state["entry"], state["turn"]
        corner = sum(
            F.getbit(coord, bit).cast("int") * (1 << i)
            for i, coord in enumerate(coords)
        )
        step = inverse_gray_code[rotate_right(corner.bitwiseXOR(entry), rotation)]
        return make_state(
            state["index"] * n_corners + step,
            entry.bitwiseXOR(rotate_right(entry_points[step], dimensions - rotation)),
            (rotation + rotations[step]) % dimensions,
        )

    initial_state = make_state(F.lit(0).cast("bigint"), F.lit(0), F.lit(0))
    return F.aggregate(F.lit(list(reversed(range(bits)))), initial_state, update_state)[
        "index"
    ]


def _gray_code(number: int) -> int:
    return number ^ number >> 1


def _count_trailing_ones(number: int) -> int:
    return (number ^ (number + 1)).bit_length() - 1
