"""Casting any frame to a declared table schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.schemas import DEFAULTS


def conform_to_schema(df: DataFrame, target: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Cast ``df`` to ``target``: declared types, decimal scale, defaults for absent columns, column order.

    Decimal casts round half away from zero, as storing a number into a
    narrower column does; a value that does not fit raises under ANSI mode,
    so a frame that could overflow must be screened first. Absent columns take
    the declared default, else NULL. Extra columns are dropped.
    """
    fill = dict(DEFAULTS)
    fill.update(defaults or {})
    present = set(df.columns)
    cols = []
    for f in target.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in fill:
            cols.append(F.lit(fill[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
