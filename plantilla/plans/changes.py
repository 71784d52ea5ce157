"""Jobs that apply the form feeds to the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.functions.ranking import ids_in_blocks
from plantilla.operators import changes as ops
from plantilla.operators import logins, maintenance
from plantilla.session import tables_root
from plantilla.sources.snapshots import write_snapshot
from plantilla.sources.tables import Tables


def normalize_employees(spark: SparkSession, location: str) -> DataFrame:
    return ops.normalize_employees(Tables(spark, location).employee_requests)


def insert_employees(spark: SparkSession, location: str, output_root: str | None = None) -> DataFrame:
    """Decide every creation request and write the employee table with the
    created ones appended (``employees_after_inserts``). Returns the decisions."""
    root = output_root or tables_root(spark)
    t = Tables(spark, location)
    decisions = ops.insert_employees_decisions(t.employee_requests, t.empleados, t.puestos)
    decisions = spark.read.parquet(write_snapshot(decisions, root, "insert_decisions"))
    new_table = t.empleados.unionByName(ops.created_employee_rows(decisions))
    write_snapshot(new_table, root, "employees_after_inserts", schema_name="empleados")
    return decisions.select("seq", "id_empleado", "codigo_empleado", "resultado")


def update_employees(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return ops.update_employees(t.employee_requests, t.empleados, t.puestos)


def deactivate_employees(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return ops.deactivate_employees(t.employee_requests, t.empleados)


def create_users(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return ops.create_users(t.account_requests, t.usuarios, t.roles, t.empleados)


def assign_ids(spark: SparkSession, location: str) -> DataFrame:
    """Account ids for every account request, above the current maximum."""
    t = Tables(spark, location)
    return ops.assign_ids(t.usuarios, t.account_requests, "id_usuario")


def account_provisioning(spark: SparkSession, location: str, output_root: str | None = None) -> DataFrame:
    """Create accounts from the requests in arrival order and persist: the
    refused requests with their message (``account_rejects``), one
    ``CREAR_USUARIO`` audit row per account (added to the log
    ``log_actividades``) and the new accounts (``accounts_after_provisioning``). Returns the new account table as written."""
    return provision_accounts(Tables(spark, location), output_root or tables_root(spark))


def provision_accounts(t: Tables, root: str, name: str = "accounts_after_provisioning") -> DataFrame:
    """``account_provisioning`` over given tables; the accounts become a version of ``name``."""
    decisions = ops.create_users_decisions(t.account_requests, t.usuarios, t.roles, t.empleados)
    decisions = decisions.select("seq", "username", "id_usuario", "resultado")
    decided = t.spark.read.parquet(write_snapshot(decisions, root, "account_decisions"))
    full = ops.distinct_requests(t.account_requests).join(
        decided.select("seq", "id_usuario", "resultado"), "seq"
    )
    write_snapshot(full.filter(F.col("resultado") != ops.ACCOUNT_CREATED), root, "account_rejects")
    write_snapshot(ops.account_audit_rows(full), root, "log_actividades")
    new_table = t.usuarios.unionByName(ops.created_account_rows(full))
    return t.spark.read.parquet(write_snapshot(new_table, root, name, schema_name="usuarios"))


def audit_log(spark: SparkSession, location: str) -> DataFrame:
    """The activity-log rows of the authentication procedure over all login
    attempts and of the account procedure over all account requests."""
    t = Tables(spark, location)
    login_rows = logins.login_audit_rows(logins.classify_attempts(t.login_attempts, t.usuarios))
    decisions = ops.create_users_decisions(t.account_requests, t.usuarios, t.roles, t.empleados)
    return login_rows.unionByName(ops.account_audit_rows(decisions))


def activity_log_append(spark: SparkSession, location: str, output_root: str | None = None) -> DataFrame:
    """The stored activity log with the rows of ``audit_log`` added, written as a new
    version of ``activity_log``. Added rows get ids above the stored ones."""
    stored = Tables(spark, location).log_actividades
    highest = stored.agg(F.max("id_log")).first()[0] or 0
    added = ids_in_blocks(audit_log(spark, location).drop("origen", "seq"), highest, "id_log")
    path = write_snapshot(stored.unionByName(added), output_root or tables_root(spark), "activity_log", schema_name="log_actividades")
    return spark.read.parquet(path)


def employee_maintenance(spark: SparkSession, location: str, output_root: str | None = None) -> DataFrame:
    """Apply every employee request in arrival order and persist: the
    decisions with refusal reasons (``employee_decisions``) and the new
    ``empleados``. Returns the new employee table as written."""
    return maintain_employees(Tables(spark, location), output_root or tables_root(spark))


def maintain_employees(t: Tables, root: str) -> DataFrame:
    """``employee_maintenance`` over given tables."""
    new_table, decisions = maintenance.employee_maintenance(t.employee_requests, t.empleados, t.puestos)
    write_snapshot(decisions, root, "employee_decisions")
    return t.spark.read.parquet(write_snapshot(new_table, root, "empleados", schema_name="empleados"))
