"""Streams equal their batch twins across batches and a restart; sources
round-trip; approximate aggregates stay within their error bounds."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from plantilla.operators import logins, reports
from plantilla.schema import table
from plantilla.sources.loading import bulk_load
from plantilla.sources.snapshots import committed_versions, read_snapshot, write_snapshot
from plantilla.sources.tables import Tables, scan_table
from plantilla.streaming import logins as login_stream
from tests.conftest import data_dir
from tests.support import frame, normalized


def _split_feed(df, folder, parts):
    """Write a feed as ``parts`` files in seq order, plus replays of a few rows."""
    bounds = df.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("seq") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("seq") <= edges[i + 1])
        df.filter(cond).coalesce(1).write.parquet(os.path.join(folder, f"part-{i:02d}"))
    df.orderBy("seq").limit(25).coalesce(1).write.parquet(os.path.join(folder, f"part-{parts:02d}-replay"))


def test_lockout_stream_equals_batch(spark):
    t = Tables(spark, data_dir("sf0.01"))
    work = tempfile.mkdtemp(prefix="stream-login-")
    feed = os.path.join(work, "feed")
    _split_feed(t.login_attempts, feed, 4)
    root, ck = os.path.join(work, "tables"), os.path.join(work, "ck")
    final = login_stream.stream_login_lockout(spark, os.path.join(feed, "*"), root, t.usuarios, ck, 1)
    batch = logins.apply_login_attempts(t.usuarios, logins.classify_attempts(t.login_attempts, t.usuarios))
    assert normalized(final.collect()) == normalized(batch.collect())
    sessions = login_stream.stream_sessions(spark, root)
    expected_sessions = logins.login_sessions(logins.classify_attempts(t.login_attempts, t.usuarios))
    assert sessions.count() == expected_sessions.count()
    assert sessions.select("token_sesion").distinct().count() == sessions.count()


def test_attempts_on_one_account_leave_other_buckets_alone(spark, scratch_dir):
    names = [f"user{i}" for i in range(40)]
    accounts = frame(spark, "usuarios", [{"id_usuario": i, "username": n, "estado": "activo"} for i, n in enumerate(names)])
    attempts = [{"seq": i, "username": "USER7 ", "credential_ok": False, "ts": dt.datetime(2024, 4, 1)} for i in range(3)]
    attempts += [{"seq": 9, "username": "nobody", "credential_ok": True, "ts": dt.datetime(2024, 4, 1)}]
    frame(spark, "login_attempts", attempts).coalesce(1).write.parquet(f"{scratch_dir}/feed/a")
    final = login_stream.stream_login_lockout(
        spark, f"{scratch_dir}/feed/*", f"{scratch_dir}/tables", accounts, f"{scratch_dir}/checkpoint"
    )
    assert {r.id_usuario: r.intentos_fallidos for r in final.collect() if r.intentos_fallidos} == {7: 3}
    state = login_stream.account_table(spark, f"{scratch_dir}/tables")
    before, after = state.entries(0), state.entries(1)
    assert before.keys() == after.keys() and sum(before[b] != after[b] for b in before) == 1


@pytest.mark.parametrize("fmt", ["csv", "json", "orc"])
def test_scan_table_reads_declared_types(spark, fmt):
    t = Tables(spark, data_dir("sf0.01"))
    folder = tempfile.mkdtemp(prefix="scan-")
    source = t.bono_14
    writer = source.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.format(fmt).save(os.path.join(folder, f"bono_14.{fmt}"))
    back = scan_table(spark, "bono_14", folder, fmt)
    assert back.schema == table("bono_14").struct
    assert normalized(back.collect()) == normalized(source.collect())


def test_snapshot_versions_round_trip(spark):
    t = Tables(spark, data_dir("sf0.01"))
    root = tempfile.mkdtemp(prefix="versions-")
    write_snapshot(t.empleados, root, "empleados")
    write_snapshot(t.empleados.filter("estado = 'activo'"), root, "empleados")
    assert committed_versions(spark, root, "empleados") == [0, 1]
    assert read_snapshot(spark, root, "empleados", 0).exceptAll(t.empleados).count() == 0
    assert read_snapshot(spark, root, "empleados").count() == t.empleados.filter("estado = 'activo'").count()


def test_bulk_load_fills_defaults_and_keeps_explicit_nulls(spark):
    import datetime as dt

    existing = spark.createDataFrame([(41,)], "id_usuario long")
    rows = spark.createDataFrame(
        [(2, "b", None, 7), (1, "a", "a@example.test", None)], "seq long, username string, email string, id_rol long"
    )
    now = dt.datetime(2024, 6, 30, 12, 0)
    out = {r.username: r for r in bulk_load("usuarios", rows, now, existing, order="seq").collect()}
    assert (out["a"].id_usuario, out["b"].id_usuario) == (42, 43)
    assert out["b"].email is None and out["a"].id_rol is None
    assert (out["a"].estado, out["a"].intentos_fallidos, out["a"].bloqueado) == ("pendiente", 0, False)
    assert out["a"].fecha_creacion == now and out["a"].fecha_ultimo_login is None


def test_headcount_feed_is_valid_json(spark):
    t = Tables(spark, data_dir("sf0.01"))
    rows = reports.headcount_json(t.departamentos, t.puestos, t.empleados).collect()
    parsed = [json.loads(r.json) for r in rows]
    assert all(set(p) == {"departamento", "total"} and isinstance(p["total"], int) for p in parsed)
    assert len(rows) == t.departamentos.count()


def test_quantiles_within_rank_error(spark):
    t = Tables(spark, data_dir("sf0.01"))
    got = reports.attendance_hours_quantiles(t.asistencia, t.empleados, t.puestos).collect()
    dept = reports.department_of_employee(t.empleados, t.puestos)
    rows = (
        t.asistencia.filter(F.col("horas_trabajadas").isNotNull())
        .join(dept, "id_empleado")
        .select("id_departamento", F.year("fecha").alias("anio"), F.month("fecha").alias("mes"),
                F.col("horas_trabajadas").cast("double").alias("h"))
        .collect()
    )
    groups = {}
    for r in rows:
        groups.setdefault((r.id_departamento, r.anio, r.mes), []).append(r.h)
    assert len(got) == len(groups)
    for g in got:
        values = sorted(groups[(g.id_departamento, g.anio, g.mes)])
        n = len(values)
        assert g.filas == n
        for q, v in ((0.5, g.mediana), (0.9, g.p90)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark):
    t = Tables(spark, data_dir("sf0.01"))
    got = {r.ip_address: r.usuarios_aprox for r in logins.approx_distinct_usernames_by_ip(t.login_attempts).collect()}
    exact = {
        r.ip_address: r.n
        for r in t.login_attempts.filter(F.col("ip_address").isNotNull()).groupBy("ip_address")
        .agg(F.count_distinct("username").alias("n")).collect()
    }
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
