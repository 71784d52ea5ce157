"""Employee directory, pickers, the active-employee view and listings."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantilla.functions.money import quetzales
from plantilla.functions.ranking import catalog_rank, global_rank
from plantilla.functions.text import UNASSIGNED, fold, full_name, upper_first

DAYS_PER_YEAR = Decimal("365.25")


def _date(value: dt.date | str) -> Column:
    return F.lit(dt.date.fromisoformat(value) if isinstance(value, str) else value)


def service_years_expr(hired: Column | str, as_of: dt.date | str, scale: int) -> Column:
    """(days from hire to ``as_of``) / 365.25 rounded half-up to ``scale`` decimals.

    The day count is widened to ``decimal(20,10)`` before dividing so the
    quotient is exact to well beyond ``scale`` digits and is rounded once.
    """
    hired = F.col(hired) if isinstance(hired, str) else hired
    days = F.datediff(_date(as_of), hired).cast("decimal(20,10)")
    return F.round(days / F.lit(DAYS_PER_YEAR), scale)


def employee_by_id(empleados: DataFrame, ids: DataFrame) -> DataFrame:
    """Full employee rows whose ``id_empleado`` appears in ``ids``, any status.

    A semi join: an employee named many times appears once, unknown ids give
    nothing.
    """
    keys = ids.select("id_empleado").filter(F.col("id_empleado").isNotNull())
    return empleados.join(keys, "id_empleado", "left_semi")


def active_employee_options(empleados: DataFrame) -> DataFrame:
    """Active employees as picker options, in name order (``orden``)."""
    active = empleados.filter(F.col("estado") == "activo").select(
        "id_empleado",
        "codigo_empleado",
        full_name("nombres", "apellidos").alias("nombre_completo"),
        fold("nombres").alias("_k1"),
        fold("apellidos").alias("_k2"),
    )
    options = active.withColumn(
        "etiqueta", F.concat(F.col("codigo_empleado"), F.lit(" - "), F.col("nombre_completo"))
    )
    ranked = global_rank(options, [F.col("_k1"), F.col("_k2"), F.col("id_empleado")])
    return ranked.select("id_empleado", "codigo_empleado", "nombre_completo", "etiqueta", "orden")


def with_position_and_department(
    empleados: DataFrame, puestos: DataFrame, departamentos: DataFrame
) -> DataFrame:
    """Add ``puesto`` and ``departamento`` names (NULL when a link is missing).

    Both catalogs are small, so Spark broadcasts them by their size and the
    employee table is not shuffled for these lookups.
    """
    positions = puestos.select("id_puesto", F.col("nombre").alias("puesto"), F.col("id_departamento").alias("_dep"))
    departments = departamentos.select(F.col("id_departamento").alias("_dep"), F.col("nombre").alias("departamento"))
    return empleados.join(positions, "id_puesto", "left").join(departments, "_dep", "left").drop("_dep")


def directory_rows(empleados: DataFrame, puestos: DataFrame, departamentos: DataFrame) -> DataFrame:
    """Employees not settled out (a NULL status drops), with position and department names."""
    current = empleados.filter(F.col("estado") != "finiquitado")
    return with_position_and_department(current, puestos, departamentos)


def employee_directory(empleados: DataFrame, puestos: DataFrame, departamentos: DataFrame) -> DataFrame:
    """The employee directory in name order (``orden``)."""
    rows = directory_rows(empleados, puestos, departamentos).select(
        "id_empleado", "codigo_empleado", "nombres", "apellidos", "dpi", "email", "id_puesto",
        "salario_base", "estado", "puesto", "departamento",
        fold("nombres").alias("_k1"), fold("apellidos").alias("_k2"),
    )
    ranked = global_rank(rows, [F.col("_k1"), F.col("_k2"), F.col("id_empleado")])
    return ranked.drop("_k1", "_k2")


def active_employees(
    empleados: DataFrame, puestos: DataFrame, departamentos: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """The active-employee view, with years of service at ``as_of`` to 4 decimals."""
    active = empleados.filter(F.col("estado") == "activo")
    rows = with_position_and_department(active, puestos, departamentos)
    return rows.select(
        "id_empleado",
        "codigo_empleado",
        full_name("nombres", "apellidos").alias("nombre_completo"),
        "dpi",
        "numero_igss",
        "puesto",
        "departamento",
        "salario_base",
        "bonificacion_decreto",
        "fecha_ingreso",
        service_years_expr("fecha_ingreso", as_of, 4).cast("decimal(12,4)").alias("anios_servicio"),
    )


def active_positions(puestos: DataFrame, departamentos: DataFrame) -> DataFrame:
    """Active positions with a known department, ordered by department then
    position name (``orden``); the department's own status is ignored."""
    departments = departamentos.select("id_departamento", F.col("nombre").alias("departamento"))
    rows = puestos.filter(F.col("estado") == "activo").join(departments, "id_departamento").select(
        "id_puesto", "nombre", "salario_base", "id_departamento", "departamento",
        fold("departamento").alias("_k1"), fold("nombre").alias("_k2"),
    )
    ranked = catalog_rank(rows, [F.col("_k1"), F.col("_k2"), F.col("id_puesto")])
    return ranked.drop("_k1", "_k2")


def search_listing(rows: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """Keep rows where every word of ``text`` occurs, case ignored, in the
    listed columns joined by spaces (a missing value reads as empty)."""
    haystack = F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in columns]))
    cond = F.lit(True)
    for word in text.split():
        cond = cond & haystack.contains(word.lower())
    return rows.filter(cond)


def format_listing(rows: DataFrame) -> DataFrame:
    """Directory rows as the listing shows them: full name, placeholders for
    a missing position or department, ``Q 12,345.60``, ``dd/MM/yyyy`` and a
    capitalized status."""

    def placeholder(c: str) -> Column:
        return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(UNASSIGNED)).otherwise(F.col(c))

    return rows.select(
        "id_empleado",
        full_name("nombres", "apellidos").alias("nombre"),
        placeholder("puesto").alias("puesto_txt"),
        placeholder("departamento").alias("departamento_txt"),
        quetzales("salario_base").alias("salario_txt"),
        F.date_format("fecha_ingreso", "dd/MM/yyyy").alias("ingreso_txt"),
        upper_first("estado").alias("estado_txt"),
    )


def page_listing(rows: DataFrame, order: list[Column], page: int, size: int = 25) -> DataFrame:
    """One page of ``rows`` sorted by ``order``; ``posicion`` is the 1-based
    place in the whole sort. ``size`` -1 returns every row.

    A page only needs the first ``page x size`` rows, so it is cut with a
    distributed top-k (``orderBy().limit()``) and only those rows are ranked.
    """
    if size == -1:
        return global_rank(rows, order, "posicion")
    last = page * size
    top = rows.orderBy(*order).limit(last)
    ranked = top.withColumn("posicion", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.filter(F.col("posicion") > last - size)
