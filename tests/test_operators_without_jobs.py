"""Operators whose input tables are not on file, and the delete rules, on
rows the tests build (all values are made up)."""

import datetime as dt

from pyspark.sql import functions as F

from plantilla.operators import integrity, reports
from tests.support import frame


def test_leave_and_vacation_counts(spark):
    permisos = frame(spark, "permisos", [{"id_permiso": i, "estado": e} for i, e in enumerate(
        ["pendiente", "aprobado", "pendiente", None])])
    vacaciones = frame(spark, "vacaciones", [{"id_vacacion": i, "estado": e} for i, e in enumerate(
        ["en_curso", "pendiente", "en_curso", "completado"])])
    assert reports.count_pending_leave(permisos).first().total == 2
    assert reports.count_current_vacations(vacaciones).first().total == 2
    assert reports.count_pending_leave(permisos.limit(0)).first().total == 0


def test_report_day_presets():
    thursday = dt.date(2024, 3, 14)
    assert reports.report_day("hoy", thursday) == thursday
    assert reports.report_day("ayer", thursday) == dt.date(2024, 3, 13)
    assert reports.report_day("lunes", thursday) == dt.date(2024, 3, 11)


def test_delete_rules_restrict_cascade_and_set_null(spark):
    ts = dt.datetime(2024, 1, 1)
    tables = {
        "empleados": frame(spark, "empleados", [{"id_empleado": i} for i in (1, 2, 3)]),
        "asistencia": frame(spark, "asistencia", [{"id_asistencia": 10, "id_empleado": 1, "fecha": dt.date(2024, 1, 2)}]),
        "usuarios": frame(spark, "usuarios", [
            {"id_usuario": 20, "id_empleado": 2, "username": "u"}, {"id_usuario": 21, "id_empleado": 3, "username": "v"},
        ]),
        "sesiones": frame(spark, "sesiones", [
            {"id_sesion": 30, "id_usuario": 20, "token_sesion": "t", "fecha_inicio": ts},
        ]),
    }
    keys = spark.createDataFrame([(1,), (2,), (9,)], "id_empleado long")
    new_tables, report = integrity.apply_delete_rules(tables, "empleados", keys)
    got = {(r.tabla, r.id_fila): r.accion for r in report.collect()}
    assert got == {("empleados", 1): "rechazado", ("empleados", 2): "eliminado", ("usuarios", 20): "anulado"}
    assert sorted(r.id_empleado for r in new_tables["empleados"].collect()) == [1, 3]
    users = {r.id_usuario: r.id_empleado for r in new_tables["usuarios"].collect()}
    assert users == {20: None, 21: 3}
    accounts_gone = spark.createDataFrame([(20,)], "id_usuario long")
    after, report2 = integrity.apply_delete_rules(new_tables, "usuarios", accounts_gone)
    assert after["sesiones"].count() == 0
    assert {(r.tabla, r.accion) for r in report2.collect()} == {("usuarios", "eliminado"), ("sesiones", "eliminado")}
    assert after["usuarios"].filter(F.col("id_usuario") == 20).count() == 0
