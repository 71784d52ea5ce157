"""Payroll calculations: years of service, the employee social-security
contribution and the annual bonus (Bono 14), with its merge into the stored
bonus table.

All money is decimal. Rounding is half-up and happens where the rules say:
the average pay is rounded to cents before it is prorated, and the bonus is
rounded once.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantilla.functions.money import IGSS_EMPLOYEE_RATE, STATUTORY_BONUS, rate_of, to_cents
from plantilla.functions.ranking import consecutive_ids
from plantilla.operators.employees import service_years_expr
from plantilla.schema import table

BONO_14_COLUMNS = table("bono_14").column_names
NO_PAYROLL = "sin_nomina"
NO_BONUS = "sin_bonificacion"


def _date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def service_years(empleados: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Years of service at ``as_of`` to two decimals, for every employee.

    Negative for a hire after ``as_of``; the exit date is ignored; NULL when
    the value does not fit ``decimal(4,2)``.
    """
    years = service_years_expr("fecha_ingreso", _date(as_of), 2).try_cast("decimal(4,2)")
    return empleados.select("id_empleado", years.alias("anios"))


def igss_deduction_expr(rate: Decimal = IGSS_EMPLOYEE_RATE) -> Column:
    """(base salary + statutory bonus) x rate, half-up to cents; NULL bonus gives NULL."""
    return rate_of(F.col("salario_base") + F.col("bonificacion_decreto"), rate)


def social_security_deduction(empleados: DataFrame, rate: Decimal = IGSS_EMPLOYEE_RATE) -> DataFrame:
    return empleados.select("id_empleado", igss_deduction_expr(rate).alias("igss_empleado"))


def igss_by_department(empleados: DataFrame, puestos: DataFrame, rate: Decimal = IGSS_EMPLOYEE_RATE) -> DataFrame:
    """Contributions of active staff summed per department (NULL department is a group)."""
    active = empleados.filter(F.col("estado") == "activo").select(
        "id_puesto", igss_deduction_expr(rate).alias("d"), F.col("bonificacion_decreto").isNull().alias("nb")
    )
    positions = puestos.select("id_puesto", "id_departamento")
    return (
        active.join(positions, "id_puesto", "left")
        .groupBy("id_departamento")
        .agg(
            F.count(F.lit(1)).alias("empleados"),
            F.coalesce(F.sum("d"), F.lit(0)).cast("decimal(20,2)").alias("total_igss"),
            F.count_if("nb").alias("sin_bonificacion"),
        )
    )


def bonus_period_pay(nomina: DataFrame, year: int) -> DataFrame:
    """Per employee with payroll in the averaging period of ``year`` (July of
    the year before through December of ``year``): rows in the period, rows
    with a bonus, and the sum of ordinary salary + bonus over the latter."""
    in_period = nomina.filter(
        (F.col("anio") == year) | ((F.col("anio") == year - 1) & (F.col("mes") >= 7))
    )
    return _period_pay(in_period, "id_empleado")


def _period_pay(rows: DataFrame, *keys: str) -> DataFrame:
    usable = F.col("bonificacion_decreto").isNotNull()
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if(usable).alias("usables"),
        F.sum(F.when(usable, F.col("salario_ordinario") + F.col("bonificacion_decreto"))).alias("suma"),
    )


def annual_bonus(empleados: DataFrame, nomina: DataFrame, year: int) -> DataFrame:
    """Bono 14 for ``year``: average pay over the period (half-up to cents)
    times months worked over twelve (half-up, rounded once).

    Months are ``13 - month(hire)`` for a hire in ``year`` and 12 otherwise,
    later hires included. Employees with no usable payroll give no row (see
    ``annual_bonus_rejects``). Payroll is aggregated per employee before the
    join with the employee table.
    """
    return _bonuses(bonus_period_pay(nomina, year).withColumn("anio", F.lit(year)), empleados)


def _bonuses(pay: DataFrame, empleados: DataFrame) -> DataFrame:
    """The bonus of each employee and year of ``pay`` with a usable payroll row."""
    hired = empleados.select("id_empleado", "fecha_ingreso")
    average = to_cents(F.col("suma").cast("decimal(30,2)") / F.col("usables").cast("decimal(20,0)"))
    months = F.when(F.year("fecha_ingreso") == F.col("anio"), 13 - F.month("fecha_ingreso")).otherwise(12).cast("int")
    rows = pay.filter(F.col("usables") > 0).join(hired, "id_empleado").select(
        "id_empleado",
        F.col("anio").cast("int").alias("anio"),
        average.alias("salario_promedio"),
        months.alias("meses_trabajados"),
    )
    amount = to_cents(F.col("salario_promedio") * F.col("meses_trabajados") / F.lit(12))
    return rows.withColumn("monto_bono", amount)


def bonus_vs_payroll_reconciliation(bono_14: DataFrame, empleados: DataFrame, nomina: DataFrame) -> DataFrame:
    """Stored bonuses beside those that payroll gives, for every year with a stored bonus.

    One pass over payroll serves all years: a row counts for the bonus of its own year,
    and from July also for that of the next.
    """
    years = bono_14.select("anio").distinct()
    bonus_years = F.array_compact(F.array(F.col("anio"), F.when(F.col("mes") >= 7, F.col("anio") + 1)))
    counted = nomina.select(
        "id_empleado", "salario_ordinario", "bonificacion_decreto", F.explode(bonus_years).alias("anio")
    ).join(years, "anio", "left_semi")
    computed = _bonuses(_period_pay(counted, "id_empleado", "anio"), empleados).select(
        "id_empleado", "anio", F.col("monto_bono").alias("monto_calculado")
    )
    stored = bono_14.select("id_empleado", "anio", F.col("monto_bono").alias("monto_registrado"), F.lit(True).alias("_stored"))
    difference = (F.col("monto_registrado") - F.col("monto_calculado")).cast("decimal(11,2)")
    result = (
        F.when(F.col("_stored").isNull(), "sin_registro")
        .when(F.col("monto_calculado").isNull(), "sin_nomina")
        .when(difference == 0, "coincide")
        .otherwise("difiere")
    )
    return stored.join(computed, ["id_empleado", "anio"], "full_outer").select(
        "id_empleado", "anio", "monto_registrado", "monto_calculado", difference.alias("diferencia"), result.alias("resultado")
    )


def annual_bonus_rejects(empleados: DataFrame, nomina: DataFrame, year: int) -> DataFrame:
    """Employees whose bonus cannot be computed: ``sin_nomina`` (no payroll
    row in the period) or ``sin_bonificacion`` (every row there lacks the bonus)."""
    pay = bonus_period_pay(nomina, year)
    rows = empleados.select("id_empleado").join(pay, "id_empleado", "left")
    reason = F.when(F.col("filas").isNull(), NO_PAYROLL).when(F.col("usables") == 0, NO_BONUS)
    return rows.select("id_empleado", F.lit(year).cast("int").alias("anio"), reason.alias("motivo")).filter(
        F.col("motivo").isNotNull()
    )


def upsert_annual_bonus(bono_14: DataFrame, computed: DataFrame, calculated_on: dt.date | str) -> DataFrame:
    """Per computed bonus: insert or update, keeping a stored status and
    payment date (a paid bonus stays paid)."""
    stored = bono_14.select(
        "id_empleado", "anio", F.col("estado").alias("_estado"), F.col("fecha_pago").alias("_pago"),
        F.lit(True).alias("_stored"),
    )
    j = computed.join(stored, ["id_empleado", "anio"], "left")
    is_stored = F.col("_stored").isNotNull()
    return j.select(
        "id_empleado",
        "anio",
        F.when(is_stored, "actualizado").otherwise("insertado").alias("accion"),
        F.when(is_stored, F.col("_estado")).otherwise(F.lit("calculado")).alias("estado"),
        F.when(is_stored, F.col("_pago")).alias("fecha_pago"),
        "monto_bono",
        F.lit(_date(calculated_on)).alias("fecha_calculo"),
    )


def merge_annual_bonus(
    bono_14: DataFrame, computed: DataFrame, calculated_on: dt.date | str, next_id_base: int | None = None
) -> DataFrame:
    """The bonus table after merging ``computed`` by ``(id_empleado, anio)``.

    A stored key keeps its id, status, payment date and notes and takes the
    new average, months, amount and calculation date; a new key gets the next
    id (in employee order), status ``calculado`` and no payment data. Other
    rows stay as stored. Reruns give the same table.
    """
    if next_id_base is None:
        next_id_base = bono_14.agg(F.max("id_bono14")).first()[0] or 0
    day = F.lit(_date(calculated_on))
    new_vals = computed.select(
        "id_empleado", "anio", "salario_promedio", "meses_trabajados", "monto_bono", F.lit(True).alias("_new")
    )
    merged = bono_14.join(new_vals.withColumnsRenamed(
        {"salario_promedio": "_sp", "meses_trabajados": "_mt", "monto_bono": "_mb"}
    ), ["id_empleado", "anio"], "full_outer")
    stored = F.col("id_bono14").isNotNull()
    fresh = F.col("_new").isNotNull()
    updated = merged.filter(stored).select(
        "id_bono14", "id_empleado", "anio",
        F.when(fresh, F.col("_sp")).otherwise(F.col("salario_promedio")).alias("salario_promedio"),
        F.when(fresh, F.col("_mt")).otherwise(F.col("meses_trabajados")).alias("meses_trabajados"),
        F.when(fresh, F.col("_mb")).otherwise(F.col("monto_bono")).alias("monto_bono"),
        F.when(fresh, day).otherwise(F.col("fecha_calculo")).alias("fecha_calculo"),
        "fecha_pago", "estado", "observaciones",
    )
    inserted = consecutive_ids(
        merged.filter(~stored), [F.col("id_empleado"), F.col("anio")], next_id_base, "id_bono14"
    ).select(
        "id_bono14", "id_empleado", "anio",
        F.col("_sp").alias("salario_promedio"), F.col("_mt").alias("meses_trabajados"),
        F.col("_mb").alias("monto_bono"), day.alias("fecha_calculo"),
        F.lit(None).cast("date").alias("fecha_pago"), F.lit("calculado").alias("estado"),
        F.lit(None).cast("string").alias("observaciones"),
    )
    return updated.unionByName(inserted).select(*BONO_14_COLUMNS)


_TOTAL = "decimal(26,2)"


def payroll_cost_by_department(nomina: DataFrame, empleados: DataFrame, puestos: DataFrame) -> DataFrame:
    """Staff paid, earnings, deductions and employer contributions per department and month.

    Payroll is summed per employee and month before the department is looked up,
    so the join carries one row for each. Amounts that are NULL count as zero;
    payroll without a department forms its own group.
    """
    amounts = {
        "total_ingresos": ["total_ingresos"],
        "total_deducciones": ["total_deducciones"],
        "aportes_patronales": ["igss_patronal", "irtra", "intecap"],
        "salario_liquido": ["salario_liquido"],
    }
    zero = F.lit(0).cast("decimal(10,2)")
    paid = nomina.groupBy("id_empleado", "anio", "mes").agg(*(
        F.sum(sum(F.coalesce(c, zero) for c in columns)).cast(_TOTAL).alias(name) for name, columns in amounts.items()
    ))
    place = empleados.select("id_empleado", "id_puesto").join(puestos.select("id_puesto", "id_departamento"), "id_puesto")
    grouped = paid.join(place, "id_empleado", "left").groupBy("id_departamento", "anio", "mes").agg(
        F.countDistinct("id_empleado").alias("empleados"), *(F.sum(a).cast(_TOTAL).alias(a) for a in amounts)
    )
    total = (F.col("total_ingresos") + F.col("aportes_patronales")).cast(_TOTAL)
    return grouped.select(
        "id_departamento", "anio", "mes", "empleados", "total_ingresos", "total_deducciones", "aportes_patronales",
        total.alias("costo_total"), "salario_liquido",
    )


def overtime_by_employee_month(asistencia: DataFrame, nomina: DataFrame) -> DataFrame:
    """Overtime hours by attendance and by payroll, and overtime pay, per employee and month.

    A month that only one table has is NULL in the other's columns.
    """
    keys = ["id_empleado", "anio", "mes"]
    worked = asistencia.groupBy("id_empleado", F.year("fecha").alias("anio"), F.month("fecha").alias("mes")).agg(
        F.sum("horas_extra").cast(_TOTAL).alias("horas_extra_asistencia")
    )
    paid = nomina.groupBy(*keys).agg(
        F.sum("horas_extra").cast(_TOTAL).alias("horas_extra_nomina"),
        F.sum("horas_extra_pago").cast(_TOTAL).alias("pago_horas_extra"),
    )
    zero = F.lit(0).cast(_TOTAL)
    apart = F.coalesce("horas_extra_asistencia", zero) - F.coalesce("horas_extra_nomina", zero)
    return worked.join(paid, keys, "full").withColumn("diferencia_horas", apart.cast(_TOTAL))


def payroll_bridge(nomina: DataFrame, empleados: DataFrame, puestos: DataFrame) -> DataFrame:
    """Each department's monthly earnings explained by the month before.

    Every payroll row counts twice: in its own month, and as the earnings before in the
    next. One aggregate then has both sides of an employee's month, so payroll is not
    joined with itself. Months without payroll are no months to explain, nor is the first.
    """
    month = (F.col("anio") * 12 + F.col("mes") - 1).cast("int")
    amounts = ["total_ingresos", "salario_ordinario", "horas_extra_pago"]
    paid = nomina.select("id_empleado", month.alias("month"), *(F.coalesce(c, F.lit(0).cast("decimal(10,2)")).alias(c) for c in amounts))
    both = paid.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1))))
    side = lambda c, later: F.coalesce(F.sum(F.when(F.col("later") == later, F.col(c))), F.lit(0)).cast(_TOTAL)
    per_employee = both.groupBy("id_empleado", (F.col("month") + F.col("later")).alias("month")).agg(
        *(side(c, 0).alias(c) for c in amounts), *(side(c, 1).alias(f"{c}_before") for c in amounts),
        F.min("later").alias("_first"), F.max("later").alias("_last"),
    )
    months = paid.select("month").distinct()
    months = months.join(months.agg(F.min("month").alias("month")), "month", "left_anti")
    here, before = F.col("_first") == 0, F.col("_last") == 1
    change = lambda c: F.when(here & before, F.col(c) - F.col(f"{c}_before")).otherwise(0)
    parts = {
        "ingresos_anterior": F.col("total_ingresos_before"),
        "entradas": F.when(~before, F.col("total_ingresos")).otherwise(0),
        "salidas": F.when(~here, F.col("total_ingresos_before")).otherwise(0),
        "cambio_salario": change("salario_ordinario"),
        "cambio_horas_extra": change("horas_extra_pago"),
        "cambio_otros": change("total_ingresos") - change("salario_ordinario") - change("horas_extra_pago"),
        "ingresos": F.col("total_ingresos"),
    }
    place = empleados.select("id_empleado", "id_puesto").join(puestos.select("id_puesto", "id_departamento"), "id_puesto")
    return (
        per_employee.join(months, "month", "left_semi")
        .join(place, "id_empleado", "left")
        .groupBy("id_departamento", F.floor(F.col("month") / 12).cast("int").alias("anio"), (F.col("month") % 12 + 1).alias("mes"))
        .agg(*(F.sum(v).cast(_TOTAL).alias(name) for name, v in parts.items()))
    )


def payroll_run(
    nomina: DataFrame, asistencia: DataFrame, empleados: DataFrame, month: dt.date, calculated_at: dt.datetime
) -> DataFrame:
    """The payroll table after computing the pay of ``month`` (its first day).

    Active employees hired by the end of the month get their draft row computed, or a new
    row if they have none. Rows already calculated or paid stay as they are, so a second
    run changes nothing. Overtime is paid at one and a half times the hour, of which a
    month has 240. Products are rounded once, half-up, to cents; NULL amounts count as 0.
    """
    spec, end = table("nomina"), F.last_day(F.lit(month))
    own_month = (F.col("anio") == month.year) & (F.col("mes") == month.month)
    worked = asistencia.where((F.col("fecha") >= F.lit(month)) & (F.col("fecha") <= end)).groupBy("id_empleado").agg(
        F.count_if(F.col("estado").isin("presente", "tardanza")).cast("int").alias("_days"),
        F.sum("horas_trabajadas").alias("_hours"), F.sum("horas_extra").alias("_extra"),
    )
    due = empleados.where((F.col("estado") == "activo") & (F.col("fecha_ingreso") <= end)).select(
        "id_empleado", F.col("salario_base").alias("_salary"),
        F.coalesce("bonificacion_decreto", F.lit(STATUTORY_BONUS)).alias("_bonus"),
    ).join(worked, "id_empleado", "left")

    rows = nomina.where(own_month).join(due, "id_empleado", "full_outer")
    is_due, is_new = F.col("_salary").isNotNull(), F.col("id_nomina").isNull()
    rows = rows.withColumn("_compute", is_due & (is_new | F.coalesce(F.col("estado") == "borrador", F.lit(False))))
    zero = F.lit(0).cast("decimal(10,2)")
    amount = lambda c: F.coalesce(F.col(c), zero)
    extra = F.coalesce(F.col("_extra"), zero).cast("decimal(6,2)")
    overtime = to_cents((extra * F.col("_salary")).cast("decimal(25,9)") / F.lit(160).cast("decimal(3,0)"))
    igss = rate_of(F.col("_salary") + F.col("_bonus"), IGSS_EMPLOYEE_RATE)
    earned = F.col("_salary") + F.col("_bonus") + overtime + amount("comisiones") + amount("bonos_adicionales")
    withheld = igss + amount("isr") + amount("otras_deducciones")
    computed = {
        "mes": F.lit(month.month), "anio": F.lit(month.year), "dias_trabajados": F.coalesce("_days", F.lit(0)),
        "horas_trabajadas": F.coalesce(F.col("_hours"), zero), "horas_extra": extra, "salario_ordinario": F.col("_salary"),
        "bonificacion_decreto": F.col("_bonus"), "horas_extra_pago": overtime, "total_ingresos": earned, "igss_empleado": igss,
        "total_deducciones": withheld, "salario_liquido": earned - withheld, "estado": F.lit("calculado"), "fecha_calculo": F.lit(calculated_at),
    }
    for c in ("comisiones", "bonos_adicionales", "isr", "otras_deducciones", "igss_patronal", "irtra", "intecap"):
        computed[c] = F.when(is_new, zero).otherwise(F.col(c))
    after = rows.select(*(
        F.when(F.col("_compute"), computed.get(c, F.col(c)).cast(kind)).otherwise(F.col(c)).alias(c) for c, kind in spec.columns
    ))
    highest = nomina.agg(F.max("id_nomina")).first()[0] or 0
    new = consecutive_ids(after.where("id_nomina IS NULL").drop("id_nomina"), [F.col("id_empleado")], highest, "id_nomina")
    others = nomina.where(~F.coalesce(own_month, F.lit(False)))
    return others.unionByName(after.where("id_nomina IS NOT NULL")).unionByName(new).select(*spec.column_names)
