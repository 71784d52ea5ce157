"""Leave against attendance on small made-up tables, and the grown activity log."""

import datetime as dt

from plantilla.operators import leave
from plantilla.plans import changes
from plantilla.sources.snapshots import committed_versions, read_snapshot
from plantilla.sources.tables import Tables
from tests.conftest import data_dir
from tests.support import frame, normalized


def day(text):
    return dt.date.fromisoformat(text)


def attendance(spark, rows):
    return frame(spark, "asistencia", [
        {"id_asistencia": i, "id_empleado": e, "fecha": day(d), "estado": s} for i, (e, d, s) in enumerate(rows)
    ])


def test_leave_with_overlapping_open_and_reversed_periods(spark):
    rows = attendance(spark, [
        (1, "2024-01-31", "permiso"), (1, "2024-02-01", "permiso"), (1, "2024-02-20", "permiso"),
        (1, "2024-02-10", "presente"), (1, "2024-02-10", None), (2, "2024-02-10", "vacaciones"),
        (2, "2024-02-11", "vacaciones"), (2, "2024-02-12", "tardanza"), (3, "2024-02-29", "presente"), (3, "2024-03-01", "ausente"),
    ])
    requests = frame(spark, "permisos", [
        {"id_permiso": i, "id_empleado": e, "fecha_inicio": day(a), "fecha_fin": day(b), "estado": s}
        for i, (e, a, b, s) in enumerate([
            (1, "2024-01-31", "2024-02-12", "aprobado"), (1, "2024-02-05", "2024-02-12", "aprobado"),
            (1, "2024-02-20", "2024-02-20", "pendiente"), (3, "2024-03-05", "2024-02-01", "aprobado"),
            (3, "1900-01-01", "9999-12-31", "aprobado"),
        ])
    ])
    vacations = frame(spark, "vacaciones", [
        {"id_vacacion": 1, "id_empleado": 2, "fecha_inicio_vacacion": day("2024-02-11"), "fecha_fin_vacacion": day("2024-02-12"), "estado": "completado"},
        {"id_vacacion": 2, "id_empleado": 2, "fecha_inicio_vacacion": day("2024-02-01"), "fecha_fin_vacacion": None, "estado": "en_curso"},
    ])
    found = {r.id_asistencia: r.motivo for r in leave.leave_reconciliation(rows, requests, vacations).collect()}
    assert found == {
        2: "permiso_sin_respaldo", 3: "trabajo_en_permiso", 5: "vacaciones_sin_respaldo", 7: "trabajo_en_vacaciones", 8: "trabajo_en_permiso",
    }
    assert leave.leave_reconciliation(rows.limit(0), requests, vacations).collect() == []


def test_absence_spells_cross_weekends_and_end_at_other_days(spark):
    rows = attendance(spark, [
        (1, "2024-01-05", "ausente"), (1, "2024-01-08", "enfermedad"), (1, "2024-01-09", "presente"), (1, "2024-01-31", "ausente"),
        (1, "2024-02-01", "ausente"), (1, "2024-02-02", "ausente"), (1, "2024-02-02", "presente"), (None, "2024-01-05", "enfermedad"),
    ])
    found = {(r.id_empleado, str(r.inicio), str(r.fin), r.dias, r.dias_enfermedad) for r in leave.absence_spells(rows).collect()}
    assert found == {(1, "2024-01-05", "2024-01-08", 2, 1), (1, "2024-01-31", "2024-02-01", 2, 0), (None, "2024-01-05", "2024-01-05", 1, 1)}


def test_the_grown_log_keeps_every_row_and_gives_new_ids(spark, scratch_dir):
    location = data_dir("sf0.01")
    stored, log = Tables(spark, location).log_actividades, changes.activity_log_append(spark, location, scratch_dir)
    highest = stored.agg({"id_log": "max"}).first()[0]
    assert normalized(log.where(log.id_log <= highest).collect()) == normalized(stored.collect())
    added = log.where(log.id_log > highest)
    expected = changes.audit_log(spark, location).drop("origen", "seq")
    assert normalized(added.drop("id_log").collect()) == normalized(expected.collect())
    assert log.select("id_log").distinct().count() == log.count()
    assert committed_versions(spark, scratch_dir, "activity_log") == [0]
    assert read_snapshot(spark, scratch_dir, "activity_log").count() == log.count()
