"""Table access jobs: reading with declared types, bulk loading, versioned
writes and the SQL surface."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.operators import accounts, attendance, changes, payroll
from plantilla.operators.sql_surface import register_sql as register_views
from plantilla.schema import STORED_TABLES, table
from plantilla.session import tables_root
from plantilla.sources.loading import bulk_load as load_rows
from plantilla.sources.snapshots import write_snapshot as write_version
from plantilla.sources.tables import Tables

AS_OF = dt.date(2024, 6, 30)
LOAD_TIME = dt.datetime(2024, 6, 30, 12, 0, 0)


def scan_table(spark: SparkSession, location: str) -> DataFrame:
    """Read every stored table with its declared types and report, per table,
    its row count, column count and column types as read."""
    t = Tables(spark, location)
    parts = []
    for name in STORED_TABLES:
        df = t[name]
        types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("filas")).select(
                F.lit(name).alias("tabla"), "filas", F.lit(len(df.columns)).alias("columnas"),
                F.lit(types).alias("tipos"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def bulk_load(spark: SparkSession, location: str, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Bulk-load every account request as a ``usuarios`` row: requested
    columns cast to the account schema, omitted ones filled with their
    defaults, new ids continuing the current maximum in arrival order.
    Returns the loaded rows (no uniqueness checks; see ``create_users``)."""
    t = Tables(spark, location)
    rows = t.account_requests.dropDuplicates(["seq"]).drop("submitted_at")
    return load_rows("usuarios", rows, now, existing=t.usuarios, order="seq")


def write_snapshot(spark: SparkSession, location: str, output_root: str | None = None) -> DataFrame:
    """Change four tables, write each as a new version of ``<table>_snapshot`` and report
    what the version changed: rows, rows added and rows with other values.

    Attendance takes in its posts, employees their deactivations, accounts their last
    logins, and the bonus table the year's bonuses.
    """
    root = output_root or tables_root(spark)
    t = Tables(spark, location)
    off = F.struct(F.lit("inactivo").alias("estado"))
    gone = changes.deactivation_ids(t.employee_requests).withColumn("_off", off)
    last_logins = accounts.record_last_login(t.login_attempts, t.usuarios, t.roles)
    after = {
        "asistencia": attendance.attendance_capture(t.attendance_submissions, t.asistencia, t.empleados),
        "empleados": t.empleados.join(gone, "id_empleado", "left").withColumn("estado", F.coalesce("_off.estado", "estado")).drop("_off"),
        "usuarios": t.usuarios.drop("fecha_ultimo_login").join(last_logins, "id_usuario"),
        "bono_14": payroll.merge_annual_bonus(t.bono_14, payroll.annual_bonus(t.empleados, t.nomina, AS_OF.year), AS_OF),
    }
    parts = []
    for name, changed in after.items():
        spec = table(name)
        path = write_version(changed, root, f"{name}_snapshot", schema_name=name)
        mark = lambda df, side: df.select(spec.key, F.xxhash64(*spec.column_names).alias(side))
        sides = mark(spark.read.parquet(path), "_new").join(mark(t[name], "_old"), spec.key, "left")
        parts.append(sides.agg(
            F.count(F.lit(1)).alias("filas"), F.count_if(F.col("_old").isNull()).alias("agregadas"),
            F.count_if(F.col("_old") != F.col("_new")).alias("cambiadas"),
        ).select(F.lit(name).alias("tabla"), F.lit(int(path.rpartition("=")[2])).alias("version"), "*"))
    return reduce(DataFrame.unionByName, parts)


def register_sql(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Register the views and functions, then query them from SQL: every
    active employee with the view's years of service, the function's years
    of service and the social-security function."""
    t = Tables(spark, location)
    names = ["empleados", "puestos", "departamentos", "asistencia", "usuarios", "roles"]
    register_views(spark, {n: t[n] for n in names}, as_of)
    return spark.sql(
        f"""
        SELECT id_empleado, nombre_completo, anios_servicio,
               calcular_anios_servicio(fecha_ingreso, DATE'{as_of.isoformat()}') AS anios,
               calcular_igss_empleado(salario_base, bonificacion_decreto) AS igss_empleado
        FROM v_empleados_activos
        """
    )
