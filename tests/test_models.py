"""Distributed order-dependent rules against plain sequential models, on
random rows the tests build (all names and values are made up)."""

import datetime as dt
import random

from pyspark.sql import functions as F

from plantilla.functions.admission import admit_in_order
from plantilla.functions.ranking import catalog_rank, global_rank
from plantilla.operators import logins, maintenance
from tests import models
from tests.support import frame

TS = dt.datetime(2024, 5, 1)


def test_lockout_matches_sequential_model(spark):
    rng = random.Random(7)
    names = ["ana", "Ana ", "beto", "ciro", "dora", "eli", "fede", "gil"]
    accounts = [
        {"id_usuario": 1, "username": "ana", "estado": "activo", "intentos_fallidos": 2, "bloqueado": False},
        {"id_usuario": 2, "username": "beto", "estado": "activo", "intentos_fallidos": None, "bloqueado": None},
        {"id_usuario": 3, "username": "ciro", "estado": "inactivo", "intentos_fallidos": 1, "bloqueado": False},
        {"id_usuario": 4, "username": "dora", "estado": "activo", "intentos_fallidos": 0, "bloqueado": True},
        {"id_usuario": 5, "username": "eli", "estado": "activo", "intentos_fallidos": 7, "bloqueado": False},
        {"id_usuario": 6, "username": "ELI", "estado": "activo", "intentos_fallidos": 0, "bloqueado": False},
        {"id_usuario": 7, "username": "fede", "estado": None, "intentos_fallidos": 0, "bloqueado": False},
    ]
    attempts = []
    for seq in rng.sample(range(10_000), 600):
        ok = rng.choice([True, False, False, None]) if rng.random() < 0.9 else True
        attempts.append({"seq": seq, "username": rng.choice(names), "credential_ok": ok,
                         "ts": TS + dt.timedelta(seconds=seq), "ip_address": "10.0.0.2"})
    attempts += attempts[:40]
    expected = models.lockout(attempts, accounts)
    users = frame(spark, "usuarios", [dict(a, email=a["username"] + "@example.test") for a in accounts])
    got_df = logins.classify_attempts(frame(spark, "login_attempts", attempts), users, chunk=16)
    got = {r.seq: (r.id_usuario, r.resultado, r.intentos_fallidos, r.bloqueado) for r in got_df.collect()}
    assert got == expected


def test_admission_matches_sequential_model(spark):
    rng = random.Random(11)
    rows = []
    for seq in rng.sample(range(5_000), 300):
        rows.append({"seq": seq, "u": f"u{rng.randrange(60)}", "m": f"m{rng.randrange(60)}",
                     "e": rng.choice([None, None, rng.randrange(40)]), "eligible": rng.random() < 0.9})
    taken = {"u": {"u1", "u2"}, "m": {"m3"}, "e": {5}}
    expected = models.admit(rows, taken, ["u", "m", "e"])
    df = spark.createDataFrame(rows, "seq long, u string, m string, e long, eligible boolean")
    candidates = df.filter(
        F.col("eligible") & ~F.col("u").isin(*taken["u"]) & ~F.col("m").isin(*taken["m"])
        & ~F.coalesce(F.col("e").isin(*taken["e"]), F.lit(False))
    )
    got = sorted(r.seq for r in admit_in_order(candidates, ["u", "m", "e"]).collect())
    assert got == sorted(expected)


def test_maintenance_matches_sequential_model(spark):
    rng = random.Random(5)
    stored = {i: (f"EMP-{i:03d}", f"{1000 + i}") for i in range(1, 21)}
    stored[21] = ("emp-005 ", "1999")  # a code repeated up to case and trailing space
    stored[22] = ("EMP-023", "1001")  # a repeated identity number
    emps = frame(spark, "empleados", [
        {"id_empleado": i, "codigo_empleado": c, "dpi": d, "nombres": "N", "apellidos": "A",
         "estado": "activo", "fecha_ingreso": dt.date(2020, 1, 1), "salario_base": None}
        for i, (c, d) in stored.items()
    ])
    puestos = frame(spark, "puestos", [{"id_puesto": 1}, {"id_puesto": 2}])
    reqs = []
    for seq in range(1, 121):
        kind = rng.choice(["crear", "crear", "editar", "editar", "eliminar"])
        code = f"emp-{rng.randrange(1, 30):03d}" + rng.choice(["", " "])
        dpi = f"{1000 + rng.randrange(1, 30)}"
        reqs.append({
            "seq": seq, "accion": kind,
            "id_empleado": None if kind == "crear" else rng.randrange(1, 34),  # some are created on the way
            "codigo_empleado": None if kind == "eliminar" else code,
            "nombres": None if kind == "eliminar" else "Nora", "apellidos": None if kind == "eliminar" else "Paz",
            "dpi": None if kind == "eliminar" else dpi,
            "id_puesto": None if kind == "eliminar" else rng.choice(["1", "2", "9", ""]),
            "fecha_ingreso": None if kind == "eliminar" else "2024-01-02",
            "salario_base": None if kind == "eliminar" else rng.choice(["5000.00", "abc"]),
            "bonificacion_decreto": None, "submitted_at": TS + dt.timedelta(minutes=seq),
        })
    requests = frame(spark, "employee_requests", reqs)
    norm = {
        r["seq"]: dict(r, valido=r["salario_base"] == "5000.00",
                       codigo_empleado=(r["codigo_empleado"] or "").strip(),
                       id_puesto=int(r["id_puesto"]) if r["id_puesto"] else None)
        for r in reqs
    }
    expected = models.maintenance(list(norm.values()), stored, {1, 2})
    got = {r.seq: r.resultado for r in maintenance.maintenance_decisions(requests, emps, puestos).collect()}
    assert got == expected


def test_global_rank_equals_sorted_position(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["b", "a", "c", None]), rng.randrange(1000), i) for i in range(2_000)]
    df = spark.createDataFrame(rows, "k string, v int, id int").repartition(7)
    order = [F.col("k").asc_nulls_last(), F.col("v").desc(), F.col("id")]
    ranked = {r.id: r.orden for r in global_rank(df, order).collect()}
    small = {r.id: r.orden for r in catalog_rank(df, order).collect()}
    key = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", -r[1], r[2]))
    assert ranked == small == {r[2]: i + 1 for i, r in enumerate(key)}


def test_maintenance_table_after_requests(spark):
    """Create, edit and deactivate in one feed; values, ids and modification times."""
    t0 = dt.datetime(2024, 1, 1)
    emps = frame(spark, "empleados", [
        {"id_empleado": 1, "codigo_empleado": "A1", "nombres": "Ana", "apellidos": "Ruiz", "dpi": "111",
         "estado": "activo", "fecha_ingreso": dt.date(2020, 1, 1), "salario_base": None,
         "bonificacion_decreto": None, "fecha_creacion": t0, "fecha_modificacion": t0},
        {"id_empleado": 2, "codigo_empleado": "B2", "nombres": "Beto", "apellidos": "Paz", "dpi": "222",
         "estado": "inactivo", "fecha_ingreso": dt.date(2020, 1, 1), "fecha_creacion": t0, "fecha_modificacion": t0},
    ])
    puestos = frame(spark, "puestos", [{"id_puesto": 1}])

    def req(seq, accion, emp=None, code=None, dpi=None, salary="5000.00", day=1):
        fields = {} if accion == "eliminar" else {
            "codigo_empleado": code, "nombres": "Nora", "apellidos": "Paz", "dpi": dpi, "id_puesto": "1",
            "fecha_ingreso": "2024-01-02", "salario_base": salary, "bonificacion_decreto": "",
        }
        return {"seq": seq, "accion": accion, "id_empleado": emp, "submitted_at": dt.datetime(2024, 2, day), **fields}

    requests = frame(spark, "employee_requests", [
        req(1, "editar", 1, "A9", "111", day=1),   # frees A1, takes A9
        req(2, "crear", None, "a1 ", "333", day=2),  # A1 is free again: created as id 3
        req(3, "crear", None, "A9", "444", day=3),   # A9 now belongs to employee 1
        req(4, "eliminar", 2, day=4),                # already inactive: nothing changes
        req(5, "eliminar", 1, day=5),                # deactivates employee 1
        req(6, "editar", 1, "A9", "111", day=6),     # same values again: no change
    ])
    from plantilla.operators.maintenance import employee_maintenance

    table_after, decisions = employee_maintenance(requests, emps, puestos)
    results = {r.seq: (r.resultado, r.id_empleado) for r in decisions.collect()}
    assert results == {1: ("actualizado", 1), 2: ("creado", 3), 3: ("codigo_duplicado", None),
                       4: ("desactivado", 2), 5: ("desactivado", 1), 6: ("actualizado", 1)}
    rows = {r.id_empleado: r for r in table_after.collect()}
    assert rows[1].codigo_empleado == "A9" and rows[1].estado == "inactivo"
    assert rows[1].fecha_modificacion == dt.datetime(2024, 2, 5)
    assert rows[1].fecha_creacion == t0 and rows[1].bonificacion_decreto is not None
    assert rows[2].estado == "inactivo" and rows[2].fecha_modificacion == t0
    assert rows[3].codigo_empleado == "a1" and rows[3].estado == "activo"
    assert rows[3].fecha_creacion == rows[3].fecha_modificacion == dt.datetime(2024, 2, 2)
    assert len(rows) == 3


def test_requests_reach_employees_that_the_feed_created(spark, monkeypatch):
    """Made-up feed: two creations, edits and a deactivation of the new ids, and twelve edits of one employee."""
    t0 = dt.datetime(2024, 1, 1)
    emps = frame(spark, "empleados", [
        {"id_empleado": 2, "codigo_empleado": "B2", "nombres": "Ana", "apellidos": "Paz", "dpi": "222", "estado": "activo",
         "fecha_ingreso": dt.date(2020, 1, 1), "fecha_creacion": t0, "fecha_modificacion": t0},
    ])
    people = {
        1: ("crear", None, "B2", "900"), 2: ("editar", 3, "X", "1"), 3: ("crear", None, "C3", "333"), 4: ("editar", 3, "C3x", "333"),
        5: ("crear", None, "C3", "444"), 6: ("eliminar", 4, None, None), 7: ("eliminar", 3, None, None), 8: ("editar", 5, "Y", "2"),
    } | {seq: ("editar", 2, "B2", "222") for seq in range(10, 22)}
    requests = frame(spark, "employee_requests", [
        {"seq": seq, "accion": accion, "id_empleado": emp, "submitted_at": t0 + dt.timedelta(days=seq)}
        | ({} if accion == "eliminar" else {
            "codigo_empleado": code, "nombres": f"N{seq // 15}", "apellidos": "Paz", "dpi": dpi, "fecha_ingreso": "2024-01-02", "salario_base": "5000",
        })
        for seq, (accion, emp, code, dpi) in people.items()
    ])
    rounds = []
    one_round = maintenance._round
    monkeypatch.setattr(maintenance, "_round", lambda *a: rounds.append(1) or one_round(*a))
    after, decisions = maintenance.employee_maintenance(requests, emps, frame(spark, "puestos", [{"id_puesto": 1}]))
    results = {r.seq: (r.resultado, r.id_empleado) for r in decisions.collect()}
    assert results == {
        1: ("codigo_duplicado", None), 2: ("id_desconocido", 3), 3: ("creado", 3), 4: ("actualizado", 3), 5: ("creado", 4),
        6: ("desactivado", 4), 7: ("desactivado", 3), 8: ("id_desconocido", 5),
    } | {seq: ("actualizado", 2) for seq in range(10, 22)}
    rows = {r.id_empleado: r for r in after.collect()}
    assert (rows[3].codigo_empleado, rows[3].estado, rows[3].fecha_creacion.day, rows[3].fecha_modificacion.day) == ("C3x", "inactivo", 4, 8)
    assert (rows[4].codigo_empleado, rows[4].estado) == ("C3", "inactivo")
    assert (rows[2].nombres, rows[2].fecha_modificacion.day) == ("N1", 16)  # the first edit with the last name
    assert len(rows) == 3 and len(rounds) <= 10


def test_refused_edits_of_one_employee_share_a_round(spark, monkeypatch):
    """Made-up feed: many edits of a stored and of a new employee claim codes that others hold."""
    emps = frame(spark, "empleados", [
        {"id_empleado": i, "codigo_empleado": f"E{i}", "dpi": str(i), "nombres": "N", "apellidos": "A"} for i in range(1, 21)
    ])
    form = {"nombres": "N", "apellidos": "A", "fecha_ingreso": "2024-01-02", "salario_base": "5000", "id_puesto": "1", "submitted_at": TS}
    new = {"seq": 0, "accion": "crear", "codigo_empleado": "E21", "dpi": "21"} | form
    edits = [
        {"seq": i, "accion": "editar", "id_empleado": 1 if i % 2 else 21, "codigo_empleado": f"E{i}", "dpi": str(i)} | form
        for i in range(2, 20)
    ]
    rounds = []
    one_round = maintenance._round
    monkeypatch.setattr(maintenance, "_round", lambda *a: rounds.append(1) or one_round(*a))
    requests = frame(spark, "employee_requests", [new, *edits])
    got = maintenance.maintenance_decisions(requests, emps, frame(spark, "puestos", [{"id_puesto": 1}]))
    assert {r.seq: r.resultado for r in got.collect()} == {0: "creado"} | {e["seq"]: "codigo_duplicado" for e in edits}
    assert len(rounds) <= 4  # the feed is decided twice, as it names a new id
