import datetime as dt
from decimal import Decimal

from plantilla.operators import payroll
from tests.support import frame


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_payroll_cost_counts_staff_once_and_keeps_rows_without_a_department(spark):
    paid = {"anio": 2024, "mes": 1, "total_ingresos": Decimal(100), "igss_patronal": Decimal(10), "irtra": Decimal(1), "salario_liquido": Decimal(90)}
    nomina = frame(spark, "nomina", [{**paid, "id_nomina": i, "id_empleado": e} for i, e in enumerate([1, 1, 2, 9])])
    empleados = frame(spark, "empleados", [{"id_empleado": 1, "id_puesto": 5}, {"id_empleado": 2, "id_puesto": 5}])
    puestos = frame(spark, "puestos", [{"id_puesto": 5, "id_departamento": 7}])
    found = rows(payroll.payroll_cost_by_department(nomina, empleados, puestos))
    assert found == [(7, 2024, 1, 2, 300, 0, 33, 333, 270), (None, 2024, 1, 1, 100, 0, 11, 111, 90)]


def test_overtime_of_months_in_one_table_only(spark):
    asistencia = frame(spark, "asistencia", [
        {"id_asistencia": 1, "id_empleado": 1, "fecha": dt.date(2024, 1, 2), "horas_extra": Decimal("1.50")},
        {"id_asistencia": 2, "id_empleado": 1, "fecha": dt.date(2024, 1, 3), "horas_extra": None},
    ])
    nomina = frame(spark, "nomina", [{"id_nomina": 1, "id_empleado": 1, "anio": 2024, "mes": 2, "horas_extra": Decimal(2)}])
    assert rows(payroll.overtime_by_employee_month(asistencia, nomina)) == [
        (1, 2024, 1, Decimal("1.50"), None, None, Decimal("1.50")), (1, 2024, 2, None, 2, None, -2),
    ]
