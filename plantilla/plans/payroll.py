"""Payroll jobs over the tables under one location."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from plantilla.operators import payroll as ops
from plantilla.plans.attendance import attendance_capture
from plantilla.session import tables_root
from plantilla.sources.snapshots import write_snapshot
from plantilla.sources.tables import Tables

AS_OF = dt.date(2024, 6, 30)
BONUS_YEAR = 2024
PAYROLL_MONTH = dt.date(2024, 6, 1)
CALCULATED_AT = dt.datetime(2024, 6, 30, 18, 0)


def service_years(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    return ops.service_years(Tables(spark, location).empleados, as_of)


def social_security_deduction(spark: SparkSession, location: str) -> DataFrame:
    return ops.social_security_deduction(Tables(spark, location).empleados)


def igss_by_department(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return ops.igss_by_department(t.empleados, t.puestos)


def annual_bonus(
    spark: SparkSession, location: str, year: int = BONUS_YEAR, output_root: str | None = None
) -> DataFrame:
    """The year's bonus for everyone with usable payroll; the others are
    written as ``annual_bonus_rejects``."""
    t = Tables(spark, location)
    rejects = ops.annual_bonus_rejects(t.empleados, t.nomina, year)
    write_snapshot(rejects, output_root or tables_root(spark), "annual_bonus_rejects")
    return ops.annual_bonus(t.empleados, t.nomina, year)


def annual_bonus_rejects(spark: SparkSession, location: str, year: int = BONUS_YEAR) -> DataFrame:
    t = Tables(spark, location)
    return ops.annual_bonus_rejects(t.empleados, t.nomina, year)


def bonus_vs_payroll_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return ops.bonus_vs_payroll_reconciliation(t.bono_14, t.empleados, t.nomina)


def upsert_annual_bonus(
    spark: SparkSession, location: str, year: int = BONUS_YEAR, calculated_on: dt.date = AS_OF
) -> DataFrame:
    t = Tables(spark, location)
    return ops.upsert_annual_bonus(t.bono_14, ops.annual_bonus(t.empleados, t.nomina, year), calculated_on)


def annual_bonus_run(
    spark: SparkSession,
    location: str,
    year: int = BONUS_YEAR,
    calculated_on: dt.date = AS_OF,
    output_root: str | None = None,
) -> DataFrame:
    """Compute the year's bonus for everyone, merge it into the bonus table
    and persist: the rejects (``annual_bonus_rejects``) and the new
    ``bono_14`` as new versions. Returns the new table as written."""
    root = output_root or tables_root(spark)
    t = Tables(spark, location)
    write_snapshot(ops.annual_bonus_rejects(t.empleados, t.nomina, year), root, "annual_bonus_rejects")
    merged = ops.merge_annual_bonus(t.bono_14, ops.annual_bonus(t.empleados, t.nomina, year), calculated_on)
    return spark.read.parquet(write_snapshot(merged, root, "bono_14", schema_name="bono_14"))


def payroll_cost_by_department(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return ops.payroll_cost_by_department(t.nomina, t.empleados, t.puestos)


def payroll_bridge(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return ops.payroll_bridge(t.nomina, t.empleados, t.puestos)


def payroll_run(
    spark: SparkSession, location: str, month: dt.date = PAYROLL_MONTH,
    calculated_at: dt.datetime = CALCULATED_AT, output_root: str | None = None,
) -> DataFrame:
    """Take in the attendance posts (which writes the refused ones and the new attendance),
    compute the month's pay and write the payroll table. Returns it as written."""
    t = Tables(spark, location)
    attendance = attendance_capture(spark, location, output_root)
    after = ops.payroll_run(t.nomina, attendance, t.empleados, month, calculated_at)
    return spark.read.parquet(write_snapshot(after, output_root or tables_root(spark), "nomina", schema_name="nomina"))


def overtime_by_employee_month(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return ops.overtime_by_employee_month(t.asistencia, t.nomina)
