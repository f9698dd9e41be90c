"""Parse free-text product sizes such as ``35-50``, ``10/25``, ``0,45`` or a text label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = r"([0-9]{1,9}(?:[.,][0-9]{1,6})?)"
SCALAR_OR_RANGE = rf"\A *{NUMBER}(?: *[-/] *{NUMBER})? *\z"


def size_range(size: Column | str) -> Column:
    """Parse a size into ``struct<kind, low, high, inverted>`` without assuming a unit.

    ``kind`` is ``range``, ``scalar``, ``label`` or ``missing``. Bounds are never swapped.
    """
    low, high = (
        F.translate(F.regexp_extract(size, SCALAR_OR_RANGE, group), ",", ".").try_cast(
            "decimal(15,6)"
        )
        for group in (1, 2)
    )
    kind = (
        F.when(high.isNotNull(), "range")
        .when(low.isNotNull(), "scalar")
        .when(F.trim(size) != "", "label")
        .otherwise("missing")
    )
    return F.struct(
        kind.alias("kind"),
        low.alias("low"),
        F.coalesce(high, low).alias("high"),
        F.coalesce(low > high, F.lit(False)).alias("inverted"),
    )
