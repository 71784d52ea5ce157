"""Integrity jobs over the stored tables under one location."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.operators import integrity as ops
from plantilla.schema import STORED_TABLES
from plantilla.session import tables_root
from plantilla.sources.snapshots import write_snapshot
from plantilla.sources.tables import Tables


def stored_tables(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    t = Tables(spark, location)
    return {name: t[name] for name in STORED_TABLES}


def check_unique(spark: SparkSession, location: str) -> DataFrame:
    return ops.check_unique_all(stored_tables(spark, location))


def check_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    return ops.check_foreign_keys(stored_tables(spark, location))


def check_domains(spark: SparkSession, location: str) -> DataFrame:
    tables = stored_tables(spark, location)
    return reduce(DataFrame.unionByName, [ops.check_domains(n, df) for n, df in tables.items()])


def integrity_audit(spark: SparkSession, location: str, output_root: str | None = None) -> DataFrame:
    """Write the integrity report as a table version and return it as written."""
    root = output_root or tables_root(spark)
    report = ops.integrity_audit(stored_tables(spark, location))
    return spark.read.parquet(write_snapshot(report, root, "integrity_audit"))


def apply_delete_rules(spark: SparkSession, location: str) -> DataFrame:
    """Purge settled-out employees (status ``finiquitado``) under the declared
    rules and report, per affected row, whether it was deleted, refused (a
    restricting reference, such as attendance or payroll, still points at
    it) or had its reference set to NULL (accounts)."""
    tables = stored_tables(spark, location)
    settled = tables["empleados"].filter(F.col("estado") == "finiquitado").select("id_empleado")
    _, report = ops.apply_delete_rules(tables, "empleados", settled)
    return report
