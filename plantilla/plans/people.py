"""Employee directory and listing jobs over the tables under one location."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.functions.text import fold
from plantilla.operators import employees as ops
from plantilla.sources.tables import Tables

AS_OF = dt.date(2024, 6, 30)
# Columns the directory search looks in, in the order they are joined.
SEARCH_COLUMNS = ["codigo_empleado", "nombres", "apellidos", "email", "dpi", "puesto", "departamento"]


def employee_directory(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return ops.employee_directory(t.empleados, t.puestos, t.departamentos)


def active_employees(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, location)
    return ops.active_employees(t.empleados, t.puestos, t.departamentos, as_of)


def active_positions(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return ops.active_positions(t.puestos, t.departamentos)


def active_employee_options(spark: SparkSession, location: str) -> DataFrame:
    return ops.active_employee_options(Tables(spark, location).empleados)


def employee_by_id(spark: SparkSession, location: str) -> DataFrame:
    """Employees named by the edit and deactivation requests on file."""
    t = Tables(spark, location)
    return ops.employee_by_id(t.empleados, t.employee_requests)


def search_listing(spark: SparkSession, location: str, text: str = "lucía tzul") -> DataFrame:
    t = Tables(spark, location)
    rows = ops.directory_rows(t.empleados, t.puestos, t.departamentos)
    return ops.search_listing(rows, text, SEARCH_COLUMNS).select("id_empleado")


def format_listing(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return ops.format_listing(ops.directory_rows(t.empleados, t.puestos, t.departamentos))


def page_listing(spark: SparkSession, location: str, page: int = 3, size: int = 25) -> DataFrame:
    """One page of the directory sorted by employee code."""
    t = Tables(spark, location)
    rows = ops.directory_rows(t.empleados, t.puestos, t.departamentos).select(
        "id_empleado", "codigo_empleado"
    )
    order = [fold("codigo_empleado"), F.col("id_empleado")]
    return ops.page_listing(rows, order, page, size)
