"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "departamentos", "puestos", "roles", "empleados", "usuarios", "asistencia",
    "attendance_submissions", "nomina", "bono_14", "login_attempts", "employee_requests",
    "account_requests", "permisos", "vacaciones", "log_actividades", "grants",
)


def duck_rows(sql: str, location: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(location, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalized(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same(df, sql: str, location: str, ignore: tuple[str, ...] = ()):
    cols, expected = duck_rows(sql, location)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = [tuple(r[i] for i in keep) for r in df.collect()]
    exp = [tuple(r[i] for i in keep) for r in expected]
    got_n, exp_n = normalized(got), normalized(exp)
    assert len(got_n) == len(exp_n), f"row counts differ: {len(got_n)} vs {len(exp_n)}"
    for g, e in zip(got_n, exp_n):
        assert g == e, f"first difference: {g} != {e}"


def frame(spark, name, rows):
    """A DataFrame of table ``name`` from dicts; omitted columns are NULL."""
    from plantilla.schema import table

    spec = table(name)
    return spark.createDataFrame([tuple(r.get(c) for c in spec.column_names) for r in rows], spec.struct)
