"""The SQL surface: the three reporting views and the two payroll
calculations, callable from ``spark.sql``.

Views are session temporary views over the operators, so a SQL query over
them is planned by Catalyst exactly like the DataFrame form. The two
calculations are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``):
their bodies are inlined into the calling query and stay inside generated
code, unlike a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from plantilla.operators import accounts, attendance, employees

SERVICE_YEARS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION calcular_anios_servicio(fecha_ingreso DATE, fecha_calculo DATE)
RETURNS DECIMAL(4,2)
RETURN try_cast(round(CAST(datediff(fecha_calculo, fecha_ingreso) AS DECIMAL(20,10)) / 365.25, 2) AS DECIMAL(4,2))
"""

IGSS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION calcular_igss_empleado(salario_base DECIMAL(10,2), bonificacion DECIMAL(10,2))
RETURNS DECIMAL(10,2)
RETURN CAST(round((salario_base + bonificacion) * CAST(0.0483 AS DECIMAL(4,4)), 2) AS DECIMAL(10,2))
"""

VIEW_NAMES = ("v_asistencia_mensual", "v_empleados_activos", "v_usuarios_completo")


def register_sql(spark: SparkSession, tables: dict[str, DataFrame], as_of: dt.date) -> list[str]:
    """Register every table, the three views and the two functions; return the view names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    attendance.monthly_attendance(tables["asistencia"], tables["empleados"]).createOrReplaceTempView(
        "v_asistencia_mensual"
    )
    employees.active_employees(
        tables["empleados"], tables["puestos"], tables["departamentos"], as_of
    ).createOrReplaceTempView("v_empleados_activos")
    accounts.user_directory(
        tables["usuarios"], tables["roles"], tables["empleados"], tables["puestos"], tables["departamentos"]
    ).createOrReplaceTempView("v_usuarios_completo")
    spark.sql(SERVICE_YEARS_FUNCTION)
    spark.sql(IGSS_FUNCTION)
    return list(VIEW_NAMES)
