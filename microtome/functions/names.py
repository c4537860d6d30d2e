"""Parsing, validation and formatting of slide file names, coordinate lines and grid indices."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SLIDE_EXTENSION = ".tif"

# Anchor with \A and \z because $ also matches before a trailing line separator.
_COORDINATE = r" *[+-]?[0-9]{1,9} *"
_COORDINATE_LINE = rf"\A[^,]+,{_COORDINATE},{_COORDINATE}\z"
_GRID_INDEX = r"\A[0-9]{1,9}_[0-9]{1,9}\z"


def slide_id(file_name: str) -> Column:
    """Return the lowercased file name without its extension, or null for non-slide files."""
    name = F.lower(file_name)
    return F.when(
        name.endswith(SLIDE_EXTENSION),
        F.left(name, F.length(name) - len(SLIDE_EXTENSION)),
    )


def is_in_allowlist(name: Column | str, allowlist: Iterable[str] | None) -> Column:
    """Build an allowlist predicate that supports pushdown. ``None`` allows every name."""
    name = F.col(name) if isinstance(name, str) else name
    return F.lit(True) if allowlist is None else name.isin(*allowlist)


def is_coordinate_line(text_col: str) -> Column:
    """Check that the text matches ``slide,x,y``, with a non-empty name and two integers."""
    return F.col(text_col).rlike(_COORDINATE_LINE)


def parse_coordinates(text_col: str) -> dict[str, Column]:
    """Parse a valid coordinate line into ``pid``, ``x_center`` and ``y_center``."""
    fields = F.split(text_col, ",")
    return {
        "pid": F.lower(F.get(fields, 0)),
        "x_center": F.get(fields, 1).try_cast("int"),
        "y_center": F.get(fields, 2).try_cast("int"),
    }


def coordinate_error_reason(text_col: str) -> Column:
    """Return the reason a coordinate line fails validation, or null if it is valid."""
    return (
        F.when(F.coalesce(F.trim(text_col), F.lit("")) == "", "blank")
        .when(F.size(F.split(text_col, ",")) != 3, "field_count")
        .when(F.col(text_col).startswith(","), "no_slide")
        .when(~is_coordinate_line(text_col), "bad_coordinate")
    )


def format_grid_index(i: str, j: str) -> Column:
    """Format a grid cell's position as ``i_j``."""
    return F.concat_ws("_", i, j)


def parse_grid_index(text_col: str) -> dict[str, Column]:
    """Parse an ``i_j`` string into ``i`` and ``j``. Both are null if it is malformed."""
    valid_index = F.when(F.col(text_col).rlike(_GRID_INDEX), F.col(text_col))
    return {
        "i": F.substring_index(valid_index, "_", 1).cast("int"),
        "j": F.substring_index(valid_index, "_", -1).cast("int"),
    }
