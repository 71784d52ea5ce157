"""Leave and vacations against attendance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAVE_WITHOUT_BACKING = "permiso_sin_respaldo"
VACATION_WITHOUT_BACKING = "vacaciones_sin_respaldo"
WORK_DURING_LEAVE = "trabajo_en_permiso"
WORK_DURING_VACATION = "trabajo_en_vacaciones"


def month_number(day: Column) -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return (F.year(day) * 12 + F.month(day) - 1).cast("int")


def covered_days(periods: DataFrame, first: Column, last: Column) -> DataFrame:
    """The days that periods cover, by employee and month.

    ``periods`` has ``id_empleado``, ``kind``, and the first and last day of a period.
    Each is cut at the months' ends, and a month's days become the bits of a number.
    Bits add up whatever the overlap, so an employee with many periods still has one
    row a month, and whether a day is covered takes an equality join and a look at its
    bit. Only the months from that of ``first`` to that of ``last`` are kept. A period
    without an end, or one that ends before it begins, covers nothing.
    """
    start, end = F.greatest("start", F.trunc(first, "month")), F.least("end", F.last_day(last))
    cut = periods.where("start IS NOT NULL AND end IS NOT NULL").select("id_empleado", "kind", start.alias("start"), end.alias("end"))
    months = cut.where("start <= end").select(
        "*", F.explode(F.sequence(month_number(F.col("start")), month_number(F.col("end")))).alias("month")
    )
    day_before = F.when(month_number(F.col("start")) == F.col("month"), F.dayofmonth("start") - 1).otherwise(0)
    last_day = F.when(month_number(F.col("end")) == F.col("month"), F.dayofmonth("end")).otherwise(31)
    days = F.call_function("shiftleft", F.lit(1).cast("long"), last_day) - F.call_function("shiftleft", F.lit(1).cast("long"), day_before)
    each = months.withColumn("days", days)
    return each.groupBy("id_empleado", "month").agg(
        *(F.coalesce(F.bit_or(F.when(F.col("kind") == k, F.col("days"))), F.lit(0)).alias(k) for k in ("leave", "vacation"))
    )


def leave_reconciliation(asistencia: DataFrame, permisos: DataFrame, vacaciones: DataFrame) -> DataFrame:
    """Attendance that leave and vacations do not explain, with the first reason (``motivo``).

    Days of leave without an approved request, vacation days without a vacation taken,
    and days worked during either. One row for each such row of attendance.
    """
    first, last = asistencia.agg(F.min("fecha"), F.max("fecha")).first()
    leave = permisos.where("estado = 'aprobado'").select(
        "id_empleado", F.lit("leave").alias("kind"), F.col("fecha_inicio").alias("start"), F.col("fecha_fin").alias("end")
    )
    taken = vacaciones.where("estado IN ('en_curso', 'completado')").select(
        "id_empleado", F.lit("vacation").alias("kind"),
        F.col("fecha_inicio_vacacion").alias("start"), F.col("fecha_fin_vacacion").alias("end"),
    )
    covered = covered_days(leave.unionByName(taken), F.lit(first).cast("date"), F.lit(last).cast("date"))
    days = asistencia.where(F.col("estado").isin("permiso", "vacaciones", "presente", "tardanza")).select(
        "id_asistencia", "id_empleado", "fecha", "estado", month_number(F.col("fecha")).alias("month")
    )
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth("fecha") - 1)
    on_leave, on_vacation = (F.coalesce(F.col(k).bitwiseAND(bit) != 0, F.lit(False)) for k in ("leave", "vacation"))
    worked = F.col("estado").isin("presente", "tardanza")
    reason = (
        F.when((F.col("estado") == "permiso") & ~on_leave, LEAVE_WITHOUT_BACKING)
        .when((F.col("estado") == "vacaciones") & ~on_vacation, VACATION_WITHOUT_BACKING)
        .when(worked & on_leave, WORK_DURING_LEAVE)
        .when(worked & on_vacation, WORK_DURING_VACATION)
    )
    return (
        days.join(covered, ["id_empleado", "month"], "left")
        .select("id_asistencia", "id_empleado", "fecha", "estado", reason.alias("motivo"))
        .where("motivo IS NOT NULL")
    )


def absence_spells(asistencia: DataFrame) -> DataFrame:
    """Unbroken runs of recorded days on which an employee was absent or ill.

    Days without a row neither end a run nor count in it. A day with several rows is an
    absence only if all of them are. The number of other days before it is the same for
    all days of a run. An employee has at most one row a day in the window.
    """
    absent = F.coalesce(F.col("estado").isin("ausente", "enfermedad"), F.lit(False))
    days = asistencia.groupBy("id_empleado", "fecha").agg(
        F.bool_and(absent).alias("absent"), F.bool_or(F.col("estado") == "enfermedad").alias("ill")
    )
    by_day = Window.partitionBy("id_empleado").orderBy("fecha")
    present_before = F.count_if(~F.col("absent")).over(by_day)
    return (
        days.withColumn("run", present_before)
        .where("absent")
        .groupBy("id_empleado", "run")
        .agg(
            F.min("fecha").alias("inicio"), F.max("fecha").alias("fin"),
            F.count(F.lit(1)).alias("dias"), F.count_if("ill").alias("dias_enfermedad"),
        )
        .drop("run")
    )
