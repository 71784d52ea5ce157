from plantilla.operators.changes import normalize_employees
from tests.support import frame


def test_values_that_end_in_a_line_break_are_not_read(spark):
    form = {
        "seq": 1, "accion": "crear", "codigo_empleado": "E1", "nombres": "Ana", "apellidos": "Paz", "dpi": "1",
        "fecha_ingreso": "2024-01-02", "salario_base": "5000.00", "id_puesto": "1",
    }
    bad = {"fecha_ingreso": "2024-01-02\n", "salario_base": "5000.00\n", "id_puesto": "1\n"}
    requests = [form, *({**form, "seq": i, field: value} for i, (field, value) in enumerate(bad.items(), 2))]
    rows = {r["seq"]: r for r in normalize_employees(frame(spark, "employee_requests", requests)).collect()}
    assert rows[1]["valido"]
    for i, field in enumerate(bad, 2):
        assert rows[i][field] is None and not rows[i]["valido"]
