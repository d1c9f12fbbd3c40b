"""Aggregate expressions that stay defined on degenerate input (ANSI on or off)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation; NULL when either side is constant or there are fewer
    than two rows (instead of NaN or a division error)."""
    x, y = _col(x), _col(y)
    vx, vy = F.var_pop(x), F.var_pop(y)
    return F.when((vx > 0) & (vy > 0), F.covar_pop(x, y) / F.sqrt(vx * vy))


def plain_number_text(x: Column | str) -> Column:
    """A double or integer written in plain decimal notation (no exponent), with
    the shortest digits that read back to the same value: ``10000000.0``, ``92593.2``."""
    text = _col(x).cast("string")

    def part(k: int) -> Column:
        return F.regexp_extract(text, r"^(-?)([0-9]+)\.?([0-9]*)[eE]([+-]?[0-9]+)$", k)

    # The point moves by the exponent through the digits, padded with zeros where they end.
    digits = F.concat(part(2), F.regexp_replace(part(3), "0+$", ""))
    point = F.length(part(2)) + part(4).try_cast("int")
    plain = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= F.length(digits), F.concat(F.rpad(digits, point, F.lit("0")), F.lit(".0")))
        .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1)))
    )
    return F.when(text.rlike("[0-9][eE]"), F.concat(part(1), plain)).otherwise(text)
