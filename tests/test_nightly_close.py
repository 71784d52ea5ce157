"""The nightly close over a small made-up company, and its report over the sample tables."""

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq

from plantilla.operators import reference_sql
from plantilla.plans import nightly
from plantilla.sources.snapshots import  read_snapshot
from plantilla.sources.tables import Tables
from tests.conftest import data_dir
from tests.support import assert_same, frame

T0 = dt.datetime(2024, 5, 1, 8)


def company(spark, folder):
    """Two stored employees, one a wrong password short of the lock, and feeds that create a third."""
    person = {"codigo_empleado": "A1", "nombres": "Ana", "apellidos": "Paz", "dpi": "111", "estado": "activo",
              "fecha_ingreso": T0.date(), "salario_base": Decimal("5000.00"), "fecha_creacion": T0, "fecha_modificacion": T0}
    new = {"seq": 1, "accion": "crear", "codigo_empleado": "B2", "nombres": "Beto", "apellidos": "Ruiz", "dpi": "222",
           "id_puesto": "1", "fecha_ingreso": "2024-05-01", "salario_base": "4000", "submitted_at": T0}
    account = {"password_hash": "x", "id_rol": 1, "submitted_at": T0}
    tries = [("beto", True), ("ana", False), ("eva", True)]
    posts = [(3, "08:00", "17:30"), (2, "08:00", "12:00"), (9, "08:00", "12:00")]
    rows = {
        "empleados": [person | {"id_empleado": 1}, person | {"id_empleado": 2, "codigo_empleado": "C3", "dpi": "333", "id_puesto": 7, "estado": None}],
        "puestos": [{"id_puesto": 1, "id_departamento": 10}],
        "roles": [{"id_rol": 1, "nombre": "Empleado", "nivel_acceso": 1}],
        "usuarios": [{"id_usuario": 1, "username": "ana", "email": "ana@example.test", "id_empleado": 1, "id_rol": 1, "estado": "activo",
                      "intentos_fallidos": 3, "bloqueado": False}],
        "asistencia": [{"id_asistencia": 1, "id_empleado": 1, "fecha": dt.date(2024, 4, 30), "estado": "ausente"}],
        "employee_requests": [new, new | {"seq": 2, "codigo_empleado": "b2 "}],
        "account_requests": [
            account | {"seq": 1, "username": "beto", "email": "beto@example.test", "id_empleado": 3},
            account | {"seq": 2, "username": "eva", "email": "eva@example.test", "id_empleado": 4},
        ],
        "login_attempts": [{"seq": i, "username": u, "credential_ok": ok, "ts": T0} for i, (u, ok) in enumerate(tries)],
        "attendance_submissions": [
            {"seq": i, "id_empleado": e, "fecha": dt.date(2024, 5, 1), "hora_entrada": a, "hora_salida": z, "estado": "presente", "submitted_at": T0}
            for i, (e, a, z) in enumerate(posts)
        ],
    }
    for name, found in rows.items():
        frame(spark, name, found).write.parquet(f"{folder}/{name}.parquet")


def test_report_covers_the_written_tables(spark, scratch_dir):
    report = nightly.nightly_close(spark, data_dir("sf0.01"), scratch_dir)
    tables = {name: read_snapshot(spark, scratch_dir, name) for name in ("empleados", "usuarios", "asistencia")}
    tables["puestos"] = Tables(spark, data_dir("sf0.01")).puestos
    for name, rows in tables.items():
        pq.write_table(rows.toArrow(), f"{scratch_dir}/{name}.parquet")
    assert_same(report, reference_sql("state_by_department"), scratch_dir)
