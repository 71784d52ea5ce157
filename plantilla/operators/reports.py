"""Dashboard counts and attendance reports.

Reports that list rows in a display order carry that order as a rank column
(``orden``/``rango``) so the order survives any later shuffle or write. Name
orders compare folded text (see ``plantilla.functions.text.fold``) and end
with the row's key, so they are total and reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantilla.functions.ranking import catalog_rank, global_rank
from plantilla.functions.text import UNASSIGNED, fold, full_name, upper_first


def report_day(preset: str, today: dt.date) -> dt.date:
    """The day a daily listing shows: ``hoy`` (today), ``ayer`` (yesterday)
    or ``lunes`` (this week's Monday, that one day, not the week)."""
    if preset == "hoy":
        return today
    if preset == "ayer":
        return today - dt.timedelta(days=1)
    if preset == "lunes":
        return today - dt.timedelta(days=today.weekday())
    raise ValueError(f"unknown day preset {preset!r}; use hoy, ayer or lunes")


def _date(value: dt.date | str) -> Column:
    return F.lit(dt.date.fromisoformat(value) if isinstance(value, str) else value)


def count_rows(df: DataFrame, name: str = "total") -> DataFrame:
    """One row holding the number of rows of ``df`` (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_active_employees(empleados: DataFrame) -> DataFrame:
    """Employees whose status is exactly ``activo``; NULL is not active."""
    return count_rows(empleados.filter(F.col("estado") == "activo"))


def count_present(asistencia: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Attendance rows of ``as_of`` marked ``presente`` (late arrivals excluded)."""
    return count_rows(asistencia.filter((F.col("fecha") == _date(as_of)) & (F.col("estado") == "presente")))


def count_pending_leave(permisos: DataFrame) -> DataFrame:
    """Leave requests whose status is ``pendiente``."""
    return count_rows(permisos.filter(F.col("estado") == "pendiente"))


def count_current_vacations(vacaciones: DataFrame) -> DataFrame:
    """Vacation periods whose status is ``en_curso``; the dates are not consulted."""
    return count_rows(vacaciones.filter(F.col("estado") == "en_curso"))


def dashboard_summary(empleados: DataFrame, asistencia: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The dashboard's headline counts in one row: active employees and
    employees present on ``as_of``.

    Both counts come from one global aggregate over a union of flags, so the
    plan needs no join between the two one-row results.
    """
    active = empleados.filter(F.col("estado") == "activo").select(
        F.lit(1).alias("a"), F.lit(0).alias("p")
    )
    present = asistencia.filter(
        (F.col("fecha") == _date(as_of)) & (F.col("estado") == "presente")
    ).select(F.lit(0).alias("a"), F.lit(1).alias("p"))
    both = active.unionByName(present)
    return both.agg(
        F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("empleados_activos"),
        F.coalesce(F.sum("p"), F.lit(0)).cast("long").alias("presentes_hoy"),
    )


def department_of_employee(empleados: DataFrame, puestos: DataFrame) -> DataFrame:
    """``(id_empleado, id_departamento)``: the department of the employee's
    position, NULL when the position is NULL, unknown or has no department."""
    positions = puestos.select("id_puesto", "id_departamento")
    return empleados.select("id_empleado", "id_puesto").join(positions, "id_puesto", "left").select(
        "id_empleado", "id_departamento"
    )


def active_by_department(departamentos: DataFrame, puestos: DataFrame, empleados: DataFrame) -> DataFrame:
    """``(id_departamento, departamento, total)`` for every department.

    Active employees are counted per position first (one partial aggregate
    over the large table), then positions are rolled up to departments; the
    department list drives a left join so empty departments show 0.
    """
    per_position = (
        empleados.filter(F.col("estado") == "activo")
        .groupBy("id_puesto")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_department = (
        per_position.join(puestos.select("id_puesto", "id_departamento"), "id_puesto")
        .groupBy("id_departamento")
        .agg(F.sum("n").alias("n"))
    )
    return departamentos.select("id_departamento", F.col("nombre").alias("departamento")).join(
        per_department, "id_departamento", "left"
    ).select("id_departamento", "departamento", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("total"))


def headcount_by_department(departamentos: DataFrame, puestos: DataFrame, empleados: DataFrame) -> DataFrame:
    """Active employees per department, zeros included, largest first (``orden``)."""
    counts = active_by_department(departamentos, puestos, empleados)
    return catalog_rank(counts, [F.col("total").desc(), F.col("id_departamento")])


def headcount_json(departamentos: DataFrame, puestos: DataFrame, empleados: DataFrame) -> DataFrame:
    """The headcount feed: one JSON object per department with its name and total."""
    counts = active_by_department(departamentos, puestos, empleados)
    payload = F.to_json(F.struct("departamento", "total"), {"ignoreNullFields": "false"})
    return counts.select("id_departamento", payload.alias("json"))


def daily_rows(asistencia: DataFrame, empleados: DataFrame, fecha: dt.date | str) -> DataFrame:
    """Attendance rows of one day whose employee exists, in any employee status."""
    day = asistencia.filter(F.col("fecha") == _date(fecha))
    return day.join(empleados.select("id_empleado"), "id_empleado", "left_semi")


def daily_attendance_count(asistencia: DataFrame, empleados: DataFrame, fecha: dt.date | str) -> DataFrame:
    return count_rows(daily_rows(asistencia, empleados, fecha))


def daily_attendance(
    asistencia: DataFrame, empleados: DataFrame, puestos: DataFrame, fecha: dt.date | str
) -> DataFrame:
    """One day's attendance with employee name, code and position, in name order."""
    day = asistencia.filter(F.col("fecha") == _date(fecha))
    people = empleados.select(
        "id_empleado",
        "codigo_empleado",
        "id_puesto",
        full_name("nombres", "apellidos").alias("empleado"),
        fold("nombres").alias("_k1"),
        fold("apellidos").alias("_k2"),
    )
    positions = puestos.select("id_puesto", F.col("nombre").alias("puesto"))
    rows = day.join(people, "id_empleado").join(positions, "id_puesto", "left")
    ranked = global_rank(rows, [F.col("_k1"), F.col("_k2"), F.col("id_asistencia")])
    return ranked.select(*asistencia.columns, "empleado", "codigo_empleado", "puesto", "orden")


def format_attendance(rows: DataFrame) -> DataFrame:
    """Rows of ``daily_attendance`` as the listing shows them: ``HH:MM`` times, ``8.50h``,
    and placeholders for what is missing."""

    def text_or(c: str, placeholder: str) -> Column:
        return F.when(F.col(c).isNull() | F.col(c).isin("", "0"), placeholder).otherwise(F.col(c))

    def clock(c: str) -> Column:
        hours, minutes = F.floor(F.col(c) / 3600), F.floor(F.col(c) % 3600 / 60)
        return F.when(F.col(c).isNull(), "-").otherwise(F.format_string("%02d:%02d", hours, minutes))

    hours = lambda c: F.concat(F.col(c).cast("decimal(4,2)").cast("string"), F.lit("h"))
    return rows.select(
        "id_asistencia", "empleado", "codigo_empleado",
        text_or("puesto", UNASSIGNED).alias("puesto_txt"),
        clock("hora_entrada").alias("entrada_txt"),
        clock("hora_salida").alias("salida_txt"),
        F.coalesce(hours("horas_trabajadas"), F.lit("-")).alias("horas_txt"),
        F.when(F.col("horas_extra") > 0, hours("horas_extra")).otherwise("-").alias("extra_txt"),
        F.coalesce(upper_first("estado"), F.lit("")).alias("estado_txt"),
        text_or("observaciones", "-").alias("observaciones_txt"),
        "orden",
    )


def staff_turnover_by_department(empleados: DataFrame, puestos: DataFrame) -> DataFrame:
    """Hires, exits and the resulting staff per department and month (a NULL department is a group).

    Every hire adds one and every exit takes one away, so the staff at the end of a
    month is a running total over the few rows of a department. An exit before the hire
    does not count.
    """
    hire = F.struct(F.trunc("fecha_ingreso", "month").alias("month"), F.lit(1).alias("in"), F.lit(0).alias("out"))
    leave = F.struct(F.trunc("fecha_salida", "month").alias("month"), F.lit(0).alias("in"), F.lit(1).alias("out"))
    events = F.array_compact(F.array(
        F.when(F.col("fecha_ingreso").isNotNull(), hire), F.when(F.col("fecha_salida") >= F.col("fecha_ingreso"), leave)
    ))
    per_position = empleados.select("id_puesto", F.explode(events).alias("e")).groupBy("id_puesto", "e.month").agg(
        F.sum("e.in").alias("altas"), F.sum("e.out").alias("bajas")
    )
    per_department = per_position.join(puestos.select("id_puesto", "id_departamento"), "id_puesto", "left").groupBy(
        "id_departamento", "month"
    ).agg(F.sum("altas").alias("altas"), F.sum("bajas").alias("bajas"))
    so_far = Window.partitionBy("id_departamento").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per_department.select(
        "id_departamento", F.year("month").alias("anio"), F.month("month").alias("mes"), "altas", "bajas",
        F.sum(F.col("altas") - F.col("bajas")).over(so_far).alias("plantilla"),
    )


def latest_attendance(asistencia: DataFrame, empleados: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most recently registered rows (by ``fecha_registro``, then
    higher ``id_asistencia``), with employee name and code; ``rango`` 1..k.

    ``orderBy().limit(k)`` plans as a distributed top-k, so only k rows per task
    move, and names are joined to those k rows alone.
    """
    people = empleados.select(
        "id_empleado", full_name("nombres", "apellidos").alias("empleado"), "codigo_empleado"
    )
    order = [F.col("fecha_registro").desc(), F.col("id_asistencia").desc()]
    top = (
        asistencia.select("id_asistencia", "id_empleado", "fecha", "estado", "horas_trabajadas", "fecha_registro")
        .join(empleados, "id_empleado", "left_semi")
        .orderBy(*order)
        .limit(k)
    )
    return top.join(people, "id_empleado").orderBy(*order).limit(k).select(
        "id_asistencia", "id_empleado", "fecha", "estado", "horas_trabajadas", "fecha_registro",
        "empleado", "codigo_empleado", F.row_number().over(Window.orderBy(*order)).cast("long").alias("rango"),
    )


def monthly_hours_by_department(asistencia: DataFrame, empleados: DataFrame, puestos: DataFrame) -> DataFrame:
    """Monthly attendance rolled up by department (NULL department is its own group).

    Attendance is first reduced to one row per employee and month, so the
    department lookup joins employee-months rather than days, and distinct
    employees are simply the employee-month rows of a group.
    """
    per_employee = asistencia.groupBy(
        "id_empleado", F.year("fecha").alias("anio"), F.month("fecha").alias("mes")
    ).agg(
        F.count(F.lit(1)).alias("dias"),
        F.count_if(F.col("estado") == "presente").alias("presentes"),
        F.sum("horas_trabajadas").alias("horas"),
        F.sum("horas_extra").alias("extra"),
    )
    depts = department_of_employee(empleados, puestos)
    return (
        per_employee.join(depts, "id_empleado")
        .groupBy("id_departamento", "anio", "mes")
        .agg(
            F.count(F.lit(1)).alias("empleados"),
            F.sum("dias").cast("long").alias("dias_registrados"),
            F.sum("presentes").cast("long").alias("dias_presente"),
            F.sum("horas").cast("decimal(26,2)").alias("total_horas_trabajadas"),
            F.sum("extra").cast("decimal(26,2)").alias("total_horas_extra"),
        )
    )


def attendance_hours_quantiles(
    asistencia: DataFrame, empleados: DataFrame, puestos: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of daily hours per department and month.

    ``percentile_approx`` is a mergeable sketch: partial sketches are built
    before the shuffle, so a large department costs no more than a small one.
    With ``accuracy`` 10,000 the rank error is at most 0.01 % of the group.
    """
    depts = department_of_employee(empleados, puestos)
    rows = asistencia.filter(F.col("horas_trabajadas").isNotNull()).select(
        "id_empleado", "fecha", F.col("horas_trabajadas").cast("double").alias("h")
    )
    q = F.percentile_approx("h", [0.5, 0.9], accuracy)
    return (
        rows.join(depts, "id_empleado")
        .groupBy("id_departamento", F.year("fecha").alias("anio"), F.month("fecha").alias("mes"))
        .agg(F.count(F.lit(1)).alias("filas"), q.alias("q"))
        .select(
            "id_departamento", "anio", "mes", "filas",
            F.col("q")[0].alias("mediana"), F.col("q")[1].alias("p90"),
        )
    )


def state_by_department(empleados: DataFrame, puestos: DataFrame, usuarios: DataFrame, asistencia: DataFrame) -> DataFrame:
    """Employees, their accounts and their attendance per department.

    Employees without a known position, or whose position has no department, form
    the group NULL. Accounts and attendance are summed per employee before they
    meet the employees, and rows of unknown employees count nowhere.
    """
    accounts = usuarios.groupBy("id_empleado").agg(
        F.count(F.lit(1)).alias("cuentas"), F.count_if(F.col("bloqueado")).alias("bloqueadas")
    )
    days = asistencia.groupBy("id_empleado").agg(
        F.count(F.lit(1)).alias("dias_registrados"), F.sum("horas_trabajadas").alias("horas_trabajadas")
    )
    people = (
        empleados.select("id_empleado", "id_puesto", "estado")
        .join(accounts, "id_empleado", "left")
        .join(days, "id_empleado", "left")
        .join(puestos.select("id_puesto", "id_departamento"), "id_puesto", "left")
    )
    totals = ("cuentas", "bloqueadas", "dias_registrados")
    hours = F.coalesce(F.sum("horas_trabajadas"), F.lit(0)).cast("decimal(26,2)")
    return people.groupBy("id_departamento").agg(
        F.count(F.lit(1)).alias("empleados"),
        F.count_if(F.col("estado") == "activo").alias("activos"),
        *(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in totals),
        hours.alias("horas_trabajadas"),
    )
