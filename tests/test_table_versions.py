"""What jobs leave behind in the stored tables."""

import os

from plantilla.operators import changes as ops
from plantilla.plans import changes, payroll
from plantilla.sources.snapshots import claim_version, read_snapshot


def test_created_employees_are_appended_as_active(spark, tmp_path):
    root, location = str(tmp_path), f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    ids = [r.id_empleado for r in changes.insert_employees(spark, location, root).collect() if r.resultado == ops.CREATED]
    stored = read_snapshot(spark, root, "employees_after_inserts").where("fecha_creacion IS NOT NULL")
    found = stored.where(stored.id_empleado.isin(ids)).select("id_empleado", "estado").collect()
    assert ids and sorted(map(tuple, found)) == [(i, "activo") for i in sorted(ids)]


def test_the_bonus_leaves_its_rejects(spark, tmp_path):
    location = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    payroll.annual_bonus(spark, location, output_root=str(tmp_path))
    written = read_snapshot(spark, str(tmp_path), "annual_bonus_rejects")
    assert written.count() == payroll.annual_bonus_rejects(spark, location).count()


def test_two_writers_never_claim_one_version(spark, tmp_path):
    assert [claim_version(spark, str(tmp_path), "t") for _ in range(3)] == [0, 1, 2]
