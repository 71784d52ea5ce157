"""Hand-computed cases for the exact rules, on rows the tests build.

Names, codes, identity numbers and attempts below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from plantilla.operators import  changes, employees, logins, payroll, reports
from tests.support import frame

D = dt.date
TS = dt.datetime


def _post(seq, emp, day, entry, exit_, estado="presente", notes=None, at=None):
    return {
        "seq": seq, "id_empleado": emp, "fecha": day, "hora_entrada": entry, "hora_salida": exit_,
        "estado": estado, "observaciones": notes, "submitted_at": at or TS(2024, 4, 1, 8, 0, seq % 60),
    }


def test_headcount_includes_empty_departments(spark):
    deps = frame(spark, "departamentos", [
        {"id_departamento": 1, "nombre": "Ventas"}, {"id_departamento": 2, "nombre": "Vacío"},
        {"id_departamento": 3, "nombre": "Ventas"},
    ])
    pos = frame(spark, "puestos", [
        {"id_puesto": 10, "id_departamento": 1}, {"id_puesto": 30, "id_departamento": 3},
    ])
    emps = frame(spark, "empleados", [
        {"id_empleado": 1, "id_puesto": 10, "estado": "activo"},
        {"id_empleado": 2, "id_puesto": 10, "estado": "activo"},
        {"id_empleado": 3, "id_puesto": 30, "estado": "inactivo"},
        {"id_empleado": 4, "id_puesto": None, "estado": "activo"},
    ])
    got = {r.id_departamento: (r.total, r.orden) for r in reports.headcount_by_department(deps, pos, emps).collect()}
    assert got == {1: (2, 1), 2: (0, 2), 3: (0, 3)}


def test_service_years_exact_rounding(spark):
    emps = frame(spark, "empleados", [
        {"id_empleado": n, "fecha_ingreso": D(2024, 6, 30) - dt.timedelta(days=n)} for n in (70, 365, 1461, 36600)
    ])
    two = {r.id_empleado: r.anios for r in payroll.service_years(emps, D(2024, 6, 30)).collect()}
    assert two == {70: Decimal("0.19"), 365: Decimal("1.00"), 1461: Decimal("4.00"), 36600: None}
    four = {
        r.id_empleado: r.v for r in emps.select(
            "id_empleado", employees.service_years_expr("fecha_ingreso", D(2024, 6, 30), 4).alias("v")
        ).collect()
    }
    assert (four[70], four[365], four[1461]) == (Decimal("0.1916"), Decimal("0.9993"), Decimal("4.0000"))


def test_social_security_half_cent_ties(spark):
    emps = frame(spark, "empleados", [
        {"id_empleado": 1, "salario_base": Decimal("5000.00"), "bonificacion_decreto": Decimal("250.00")},
        {"id_empleado": 2, "salario_base": Decimal("3700.00"), "bonificacion_decreto": Decimal("250.00")},
        {"id_empleado": 3, "salario_base": Decimal("3700.00"), "bonificacion_decreto": None},
    ])
    got = {r.id_empleado: r.igss_empleado for r in payroll.social_security_deduction(emps).collect()}
    assert got == {1: Decimal("253.58"), 2: Decimal("190.79"), 3: None}


def test_annual_bonus_period_and_proration(spark):
    emps = frame(spark, "empleados", [
        {"id_empleado": 1, "fecha_ingreso": D(2020, 3, 1)},
        {"id_empleado": 2, "fecha_ingreso": D(2024, 10, 5)},
        {"id_empleado": 3, "fecha_ingreso": D(2020, 1, 1)},
        {"id_empleado": 4, "fecha_ingreso": D(2020, 1, 1)},
    ])

    def pay(i, e, y, m, s, b):
        return {"id_nomina": i, "id_empleado": e, "anio": y, "mes": m, "salario_ordinario": Decimal(s),
                "bonificacion_decreto": None if b is None else Decimal(b)}

    nomina = frame(spark, "nomina", [
        pay(1, 1, 2023, 6, "750.00", "250.00"), pay(2, 1, 2023, 7, "3750.00", "250.00"),
        pay(3, 1, 2024, 12, "5750.00", "250.00"), pay(4, 2, 2024, 11, "6000.00", "250.00"),
        pay(5, 3, 2024, 1, "4000.00", None),
    ])
    got = {r.id_empleado: (r.salario_promedio, r.meses_trabajados, r.monto_bono)
           for r in payroll.annual_bonus(emps, nomina, 2024).collect()}
    assert got == {1: (Decimal("5000.00"), 12, Decimal("5000.00")), 2: (Decimal("6250.00"), 3, Decimal("1562.50"))}
    rejects = {r.id_empleado: r.motivo for r in payroll.annual_bonus_rejects(emps, nomina, 2024).collect()}
    assert rejects == {3: "sin_bonificacion", 4: "sin_nomina"}


def test_paid_bonus_keeps_status_on_rerun(spark):
    stored = frame(spark, "bono_14", [
        {"id_bono14": 7, "id_empleado": 1, "anio": 2024, "salario_promedio": Decimal("1.00"),
         "meses_trabajados": 12, "monto_bono": Decimal("1.00"), "fecha_calculo": D(2024, 1, 1),
         "fecha_pago": D(2024, 7, 15), "estado": "pagado", "observaciones": "ok"},
    ])
    computed = spark.createDataFrame(
        [(1, 2024, Decimal("5000.00"), 12, Decimal("5000.00")), (2, 2024, Decimal("10.00"), 12, Decimal("10.00"))],
        "id_empleado long, anio int, salario_promedio decimal(10,2), meses_trabajados int, monto_bono decimal(10,2)",
    )
    rows = {r.id_empleado: r for r in payroll.merge_annual_bonus(stored, computed, D(2024, 6, 30)).collect()}
    assert (rows[1].id_bono14, rows[1].estado, rows[1].fecha_pago, rows[1].monto_bono) == (
        7, "pagado", D(2024, 7, 15), Decimal("5000.00"))
    assert (rows[2].id_bono14, rows[2].estado, rows[2].fecha_pago) == (8, "calculado", None)


def _account(i, name, estado="activo", count=0, locked=False, rol=1, emp=None):
    return {"id_usuario": i, "username": name, "email": f"{name}@example.test", "password_hash": "x",
            "id_empleado": emp, "id_rol": rol, "primer_login": True, "intentos_fallidos": count,
            "bloqueado": locked, "estado": estado, "fecha_creacion": TS(2024, 1, 1), "fecha_modificacion": TS(2024, 1, 1)}


def _attempt(seq, name, ok):
    return {"seq": seq, "username": name, "credential_ok": ok, "ts": TS(2024, 5, 1, 9, 0, seq), "ip_address": "10.0.0.1"}


def test_lockout_on_fourth_failure_and_reset_on_success(spark):
    users = frame(spark, "usuarios", [_account(1, "ana"), _account(2, "beto"), _account(3, "ciro", estado="inactivo")])
    attempts = frame(spark, "login_attempts", [
        _attempt(1, "ana", False), _attempt(2, "ANA", False), _attempt(3, "ana ", False), _attempt(4, "ana", None),
        _attempt(5, "ana", True),
        _attempt(10, "beto", False), _attempt(11, "beto", False), _attempt(12, "beto", False),
        _attempt(13, "beto", True), _attempt(14, "beto", False),
        _attempt(20, "ciro", True), _attempt(21, "nadie", True), _attempt(22, None, True), _attempt(23, " ana", True),
    ])
    out = {r.seq: (r.resultado, r.intentos_fallidos, r.bloqueado)
           for r in logins.classify_attempts(attempts, users, chunk=2).collect()}
    assert [out[s][1] for s in (1, 2, 3, 4)] == [1, 2, 3, 4]
    assert out[4] == ("Contraseña incorrecta", 4, True)
    assert out[5] == ("Usuario bloqueado", 4, True)
    assert out[13] == ("Login exitoso", 0, False) and out[14] == ("Contraseña incorrecta", 1, False)
    assert out[20][0] == "Usuario inactivo"
    assert out[21][0] == out[22][0] == out[23][0] == "Usuario no encontrado"
    classified = logins.classify_attempts(attempts, users, chunk=2)
    assert logins.login_sessions(classified).count() == 1
    assert logins.login_audit_rows(classified).count() == 9
    final = {r.id_usuario: (r.intentos_fallidos, r.bloqueado, r.primer_login)
             for r in logins.apply_login_attempts(users, classified).collect()}
    assert final[1] == (4, True, True) and final[2] == (1, False, False) and final[3] == (0, False, True)


def test_bonus_field_defaults(spark):
    reqs = frame(spark, "employee_requests", [
        {"seq": i, "accion": "crear", "codigo_empleado": f"E{i}", "nombres": "A", "apellidos": "B", "dpi": f"{i}",
         "fecha_ingreso": "2024-01-02", "salario_base": "5000", "bonificacion_decreto": b, "submitted_at": TS(2024, 1, 1)}
        for i, b in enumerate(["", "0", "0.00", None, "5,500.00"])
    ])
    got = {r.seq: (r.bonificacion_decreto, r.valido) for r in changes.normalize_employees(reqs).collect()}
    assert got == {0: (Decimal("250.00"), True), 1: (Decimal("250.00"), True), 2: (Decimal("0.00"), True),
                   3: (Decimal("250.00"), True), 4: (None, False)}


def test_refused_account_never_blocks_a_later_one(spark):
    users = frame(spark, "usuarios", [_account(5, "zoe")])
    roles = frame(spark, "roles", [{"id_rol": 1, "nombre": "admin", "nivel_acceso": 5}])
    emps = frame(spark, "empleados", [{"id_empleado": 1}])
    reqs = frame(spark, "account_requests", [
        {"seq": 1, "username": "a", "email": "x", "password_hash": "h", "id_rol": 1, "submitted_at": TS(2024, 1, 1)},
        {"seq": 2, "username": "A ", "email": "y", "password_hash": "h", "id_rol": 1, "submitted_at": TS(2024, 1, 1)},
        {"seq": 3, "username": "b", "email": "y", "password_hash": "h", "id_rol": 1, "submitted_at": TS(2024, 1, 1)},
        {"seq": 4, "username": "Zoé", "email": "z", "password_hash": "h", "id_rol": 1, "submitted_at": TS(2024, 1, 1)},
        {"seq": 5, "username": "c", "email": "w", "password_hash": "h", "id_rol": 9, "submitted_at": TS(2024, 1, 1)},
    ])
    got = {r.seq: (r.resultado, r.id_usuario) for r in changes.create_users(reqs, users, roles, emps).collect()}
    assert got[1] == ("Usuario creado exitosamente", 6)
    assert got[2][0] == "ERROR: Ya existe un usuario con ese username"
    assert got[3] == ("Usuario creado exitosamente", 7)
    assert got[4][0] == "ERROR: Ya existe un usuario con ese username"
    assert got[5][0] == "ERROR: referencia invalida"


def test_name_order_ignores_case_and_accents(spark):
    emps = frame(spark, "empleados", [
        {"id_empleado": 1, "codigo_empleado": "E1", "nombres": "Zoila", "apellidos": "A", "estado": "activo"},
        {"id_empleado": 2, "codigo_empleado": "E2", "nombres": "beatriz", "apellidos": "A", "estado": "activo"},
        {"id_empleado": 3, "codigo_empleado": "E3", "nombres": "Álvaro", "apellidos": "A", "estado": "activo"},
    ])
    got = [r.id_empleado for r in employees.active_employee_options(emps).orderBy("orden").collect()]
    assert got == [3, 2, 1]
