"""Bulk loading rows into a table with its declared types and defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantilla.functions.ranking import consecutive_ids
from plantilla.schema import NOW, table


def bulk_load(
    name: str,
    rows: DataFrame,
    now: dt.datetime,
    existing: DataFrame | None = None,
    order: str | None = None,
) -> DataFrame:
    """Rows shaped as table ``name``, ready to append.

    Columns present in ``rows`` are converted to the declared type with
    ``try_cast`` (an explicit NULL stays NULL); omitted columns take their
    declared default, ``now`` for creation timestamps, else NULL. When the
    key column is omitted, keys continue above the largest key of
    ``existing``, in the order of column ``order`` (an auto-increment).
    Extra columns of ``rows`` are ignored.
    """
    spec = table(name)
    present = set(rows.columns)
    cols = []
    for col_name, dtype in spec.columns:
        if col_name == spec.key and col_name not in present:
            continue
        if col_name in present:
            cols.append(F.col(col_name).try_cast(dtype).alias(col_name))
        elif col_name in spec.defaults:
            default = spec.defaults[col_name]
            cols.append(F.lit(now if default is NOW else default).cast(dtype).alias(col_name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(col_name))
    if spec.key in present:
        return rows.select(cols)
    if order is None:
        raise ValueError(f"rows for {name!r} carry no {spec.key!r}; pass the column that orders new keys")
    base = 0 if existing is None else (existing.agg(F.max(spec.key)).first()[0] or 0)
    shaped = rows.select(F.col(order).alias("_order"), *cols)
    keyed = consecutive_ids(shaped, [F.col("_order")], base, spec.key)
    return keyed.select(*spec.column_names)
