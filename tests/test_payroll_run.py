"""The monthly payroll run on a small made-up company, and its rerun."""

import datetime as dt
from decimal import Decimal

from plantilla.operators import payroll
from plantilla.plans import catalog
from tests.conftest import data_dir
from tests.support import frame, normalized

JUNE, NOW = dt.date(2024, 6, 1), dt.datetime(2024, 6, 30, 18)


def money(text):
    return Decimal(text)


def test_payroll_run_computes_drafts_and_new_rows_only(spark):
    def person(i, estado="activo", hired=dt.date(2020, 1, 1), bonus="250.00"):
        return {"id_empleado": i, "estado": estado, "fecha_ingreso": hired, "salario_base": money("5000.01"), "bonificacion_decreto": bonus and money(bonus)}

    people = frame(spark, "empleados", [
        person(1, bonus=None), person(2), person(3), person(4, "inactivo"), person(5, hired=dt.date(2024, 7, 1)), person(6, hired=dt.date(2024, 6, 30)),
    ])

    def paid(i, employee, month, estado, **more):
        return {"id_nomina": i, "id_empleado": employee, "anio": 2024, "mes": month, "estado": estado, "salario_liquido": money("1.00")} | more

    stored = frame(spark, "nomina", [
        paid(10, 1, 6, "borrador", comisiones=money("100.00"), isr=money("20.00"), igss_patronal=money("7.00"), observaciones="kept"),
        paid(11, 2, 6, "pagado"), paid(12, 3, 5, "borrador"), paid(13, 4, 6, "borrador"),
    ])
    days = frame(spark, "asistencia", [
        {"id_asistencia": i, "id_empleado": e, "fecha": d, "estado": s, "horas_trabajadas": money(h), "horas_extra": money(x)}
        for i, (e, d, s, h, x) in enumerate([
            (1, dt.date(2024, 6, 3), "presente", "9.33", "1.33"), (1, dt.date(2024, 6, 4), "tardanza", "8.00", "0.00"),
            (1, dt.date(2024, 6, 5), "ausente", "0.00", "0.00"), (1, dt.date(2024, 5, 31), "presente", "12.00", "4.00"),
        ])
    ])
    after = payroll.payroll_run(stored, days, people, JUNE, NOW)
    rows = {r.id_nomina: r for r in after.collect()}
    assert set(rows) == {10, 11, 12, 13, 14, 15}
    r = rows[10]
    overtime, igss = money("41.56"), money("253.58")  # 1.33 x 5000.01 / 160 and 5250.01 x 0.0483, half-up
    assert (r.dias_trabajados, r.horas_trabajadas, r.horas_extra, r.horas_extra_pago, r.igss_empleado) == (2, money("17.33"), money("1.33"), overtime, igss)
    assert r.total_ingresos == money("5350.01") + overtime and r.total_deducciones == igss + 20
    assert r.salario_liquido == r.total_ingresos - r.total_deducciones
    assert (r.estado, r.igss_patronal, r.observaciones, r.bonificacion_decreto) == ("calculado", money("7.00"), "kept", money("250.00"))
    assert [(rows[i].id_empleado, rows[i].estado, rows[i].mes) for i in (11, 12, 13)] == [(2, "pagado", 6), (3, "borrador", 5), (4, "borrador", 6)]
    assert [(rows[i].id_empleado, rows[i].estado, rows[i].isr, rows[i].dias_trabajados) for i in (14, 15)] == [(3, "calculado", 0, 0), (6, "calculado", 0, 0)]
    again = payroll.payroll_run(after, days, people, JUNE, NOW + dt.timedelta(days=1))
    assert normalized(again.collect()) == normalized(after.collect())


def test_written_versions_hold_real_changes(spark, scratch_dir):
    report = {r.tabla: r for r in catalog.write_snapshot(spark, data_dir("sf0.01"), scratch_dir).collect()}
    assert set(report) == {"asistencia", "empleados", "usuarios", "bono_14"}
    assert report["asistencia"].agregadas > 0 and report["asistencia"].cambiadas > 0
    assert report["usuarios"].agregadas == 0 and report["usuarios"].cambiadas > 0
