"""Numeric, identifier and lookup expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Route colour (GTFS hex, exact and case-sensitive) to the city's bus region.
REGION_BY_COLOUR: dict[str, str] = {
    "509E2F": "Área 1 - Noroeste",
    "002F6C": "Área 2 - Norte",
    "FFD100": "Área 3 - Nordeste",
    "DA291C": "Área 4 - Leste",
    "006341": "Área 5 - Sudeste",
    "0082BA": "Área 6 - Sul",
    "782F40": "Área 7 - Sudoeste",
    "FF671F": "Área 8 - Oeste",
}
# Region of a colour that is unmapped or NULL.
OTHER_REGION = "Outros"

INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def region_of(colour: Column | str, mapping: Mapping[str, str] = REGION_BY_COLOUR,
              default: str = OTHER_REGION) -> Column:
    """Region for a route colour: an exact lookup, ``default`` for anything else or NULL."""
    c = _col(colour)
    expr = None
    for key, region in mapping.items():
        expr = F.when(c == key, region) if expr is None else expr.when(c == key, region)
    return F.lit(default) if expr is None else expr.otherwise(default)


def to_int_id(col: Column | str) -> Column:
    """Identifier as int: text must be an integer (``007`` gives 7, ``x1`` NULL); out of int range gives NULL."""
    c = _col(col)
    return F.when(c.cast("string").rlike(INTEGER_TEXT), c.cast("string").try_cast("int"))


def round_coordinate(col: Column | str, digits: int = 6) -> Column:
    """Coordinate rounded half away from zero on its decimal text (``round``)."""
    return F.round(_col(col), digits)


def round_distance(col: Column | str, digits: int = 2) -> Column:
    """A 32-bit float distance widened exactly to double, then rounded half up: 12345.675f gives 12345.67."""
    return F.round(_col(col).cast("double"), digits)


def percentage(part: Column | str, whole: Column | str, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded half up; NULL when ``whole`` is 0 or NULL."""
    p, w = _col(part), _col(whole)
    return F.round(F.try_divide(p.cast("double") * F.lit(100.0), w.cast("double")), digits)


def null_safe_key(*cols: str) -> Column:
    """Struct of the key columns, for equality where NULL equals NULL."""
    return F.struct(*[F.col(c) for c in cols])
