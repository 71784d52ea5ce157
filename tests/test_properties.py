"""Properties: idempotent reruns, independence from partitioning, plans free
of Python UDFs, and the time parser against a plain-Python reading."""

import re
from hypothesis import strategies as st
from pyspark.sql import functions as F
from plantilla.operators import logins, reports
from plantilla.sources.tables import Tables
from tests.conftest import data_dir
from tests.support import normalized


def test_lockout_does_not_depend_on_partitioning(spark):
    t = Tables(spark, data_dir("sf0.01"))
    base = logins.classify_attempts(t.login_attempts, t.usuarios).collect()
    shuffled = logins.classify_attempts(t.login_attempts.repartition(13, "ip_address"), t.usuarios, chunk=64)
    assert normalized(base) == normalized(shuffled.collect())


def test_report_day_filter_reaches_the_scan(spark):
    t = Tables(spark, data_dir("sf0.01"))
    plan = reports.count_present(t.asistencia, "2024-03-15")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(fecha,2024-03-15)" in plan and "EqualTo(estado,presente)" in plan


_TIME = re.compile(r"^(\d{1,2}):(\d{2})(?::(\d{2}))?$")


def _python_seconds(raw):
    if raw is None:
        return None
    t = raw.strip(" \t\n\r\x0b\x0c")
    if t in ("", "0"):
        return None
    m = _TIME.match(t)
    if not m or not t.isascii():
        return None
    h, mi, s = int(m.group(1)), int(m.group(2)), int(m.group(3) or 0)
    if h > 23 or mi > 59 or s > 59:
        return None
    return h * 3600 + mi * 60 + s


_pieces = st.sampled_from(["", "0", "7", "07", "23", "24", "25", ":", "00", "5", "59", "60", " ", "\t", "x", "1:2"])
