"""The nightly close: all feeds of the day in one chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantilla.operators import reports
from plantilla.plans.access import process_logins
from plantilla.plans.attendance import capture_posts
from plantilla.plans.changes import maintain_employees, provision_accounts
from plantilla.session import tables_root
from plantilla.sources.tables import Tables


def nightly_close(spark: SparkSession, location: str, output_root: str | None = None) -> DataFrame:
    """Take in employee requests, account requests, login attempts and attendance
    posts, in this order, and report the state of each department.

    Each feed sees the tables as the earlier ones left them, so an employee created
    tonight can get an account and attendance tonight. Every step writes what its own
    job does: refused requests and posts with their reason, sessions, activity-log
    rows, and new versions of ``empleados``, ``usuarios`` and ``asistencia``. The
    steps read the written versions, so none computes an earlier one again.
    """
    root = output_root or tables_root(spark)
    t = Tables(spark, location)
    t = t.replaced(empleados=maintain_employees(t, root))
    t = t.replaced(usuarios=provision_accounts(t, root, "usuarios"))
    t = t.replaced(usuarios=process_logins(t, root, "usuarios"))
    t = t.replaced(asistencia=capture_posts(t, root))
    return reports.state_by_department(t.empleados, t.puestos, t.usuarios, t.asistencia)
