"""Dashboard and attendance report jobs over the tables under one location.

Report dates are parameters; the defaults are the reporting dates the
monthly close uses for the second quarter of 2024.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from plantilla.operators import leave
from plantilla.operators import reports as ops
from plantilla.sources.tables import Tables

REPORT_DAY = dt.date(2024, 3, 15)


def count_active_employees(spark: SparkSession, location: str) -> DataFrame:
    return ops.count_active_employees(Tables(spark, location).empleados)


def count_present(spark: SparkSession, location: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    return ops.count_present(Tables(spark, location).asistencia, as_of)


def dashboard_summary(spark: SparkSession, location: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    t = Tables(spark, location)
    return ops.dashboard_summary(t.empleados, t.asistencia, as_of)


def headcount_by_department(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return ops.headcount_by_department(t.departamentos, t.puestos, t.empleados)


def export_json(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return ops.headcount_json(t.departamentos, t.puestos, t.empleados)


def daily_attendance(spark: SparkSession, location: str, fecha: dt.date = REPORT_DAY) -> DataFrame:
    t = Tables(spark, location)
    return ops.daily_attendance(t.asistencia, t.empleados, t.puestos, fecha)


def attendance_listing(spark: SparkSession, location: str, fecha: dt.date = REPORT_DAY) -> DataFrame:
    """The day's attendance as users see it."""
    return ops.format_attendance(daily_attendance(spark, location, fecha))


def staff_turnover_by_department(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return ops.staff_turnover_by_department(t.empleados, t.puestos)


def leave_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return leave.leave_reconciliation(t.asistencia, t.permisos, t.vacaciones)


def absence_spells(spark: SparkSession, location: str) -> DataFrame:
    return leave.absence_spells(Tables(spark, location).asistencia)


def daily_attendance_count(spark: SparkSession, location: str, fecha: dt.date = REPORT_DAY) -> DataFrame:
    t = Tables(spark, location)
    return ops.daily_attendance_count(t.asistencia, t.empleados, fecha)


def latest_attendance(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    t = Tables(spark, location)
    return ops.latest_attendance(t.asistencia, t.empleados, k)


def monthly_hours_by_department(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return ops.monthly_hours_by_department(t.asistencia, t.empleados, t.puestos)


def attendance_hours_quantiles(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return ops.attendance_hours_quantiles(t.asistencia, t.empleados, t.puestos)


def count_pending_leave(spark: SparkSession, location: str) -> DataFrame:
    return ops.count_pending_leave(Tables(spark, location).permisos)


def count_current_vacations(spark: SparkSession, location: str) -> DataFrame:
    return ops.count_current_vacations(Tables(spark, location).vacaciones)


def state_by_department(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return ops.state_by_department(t.empleados, t.puestos, t.usuarios, t.asistencia)
