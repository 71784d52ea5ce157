"""Table changes from form feeds: employee create/edit/deactivate requests and
account creation requests, with ids, refusal reasons and new table states.

Requests arrive with a unique ``seq`` (arrival order); a request delivered
twice counts once. Unique keys compare in folded form (case, accents and
trailing spaces ignored).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantilla.functions.admission import admit_in_order, conflicts_before
from plantilla.functions.money import STATUTORY_BONUS
from plantilla.functions.ranking import consecutive_ids
from plantilla.functions.text import fold, trim_form
from plantilla.schema import MARITAL_STATUSES, SEXES, table

TEXT_FIELDS = [
    "codigo_empleado", "nombres", "apellidos", "dpi", "nit", "telefono", "email", "direccion",
    "numero_igss", "numero_irtra", "numero_cuenta_bancaria", "banco",
]
FORM_FIELDS = [
    "codigo_empleado", "nombres", "apellidos", "dpi", "nit", "telefono", "email", "direccion",
    "fecha_nacimiento", "sexo", "estado_civil", "numero_igss", "numero_irtra", "numero_cuenta_bancaria",
    "banco", "id_puesto", "fecha_ingreso", "salario_base", "bonificacion_decreto",
]
REQUIRED_FIELDS = ["codigo_empleado", "nombres", "apellidos", "dpi", "fecha_ingreso", "salario_base"]
EMPLEADOS_COLUMNS = table("empleados").column_names
USUARIOS_COLUMNS = table("usuarios").column_names

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DIGITS_PATTERN = r"^[0-9]+\z"
AMOUNT_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"

# Outcomes of employee requests.
INVALID = "dato_invalido"
DUPLICATE_CODE = "codigo_duplicado"
DUPLICATE_DPI = "dpi_duplicado"
UNKNOWN_POSITION = "puesto_desconocido"
UNKNOWN_ID = "id_desconocido"
CREATED = "creado"
UPDATED = "actualizado"

# Outcomes of account requests, as the account procedure words them.
USERNAME_TAKEN = "ERROR: Ya existe un usuario con ese username"
EMAIL_TAKEN = "ERROR: Ya existe un usuario con ese email"
EMPLOYEE_HAS_ACCOUNT = "ERROR: El empleado ya tiene un usuario asignado"
BAD_REFERENCE = "ERROR: referencia invalida"
ACCOUNT_CREATED = "Usuario creado exitosamente"


def distinct_requests(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates(["seq"])


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def _parsed_date(raw: Column) -> Column:
    return F.when(raw.rlike(DATE_PATTERN), raw.try_cast("date"))


def _parsed_amount(raw: Column) -> Column:
    return F.when(raw.rlike(AMOUNT_PATTERN), raw.try_cast("decimal(10,2)"))


def _canonical(raw: Column, allowed: tuple[str, ...]) -> Column:
    expr = F.lit(None).cast("string")
    for value in reversed(allowed):
        expr = F.when(F.lower(raw) == value.lower(), F.lit(value)).otherwise(expr)
    return expr


def normalize_employees(requests: DataFrame) -> DataFrame:
    """Typed employee fields of each ``crear``/``editar`` request, and ``valido``.

    Twelve text fields are trimmed (spaces, tabs, line breaks, NUL, vertical
    tab; NULL becomes ''). Dates must read ``yyyy-mm-dd``; ``sexo`` and
    ``estado_civil`` match their allowed values ignoring case; ``id_puesto``
    must be digits; amounts are digits with up to two decimals. The statutory
    bonus defaults to 250.00 when blank, NULL or ``0`` (``0.00`` stays zero).
    A request is invalid when a given field cannot be read or a required one
    is blank.
    """
    r = distinct_requests(requests).filter(F.col("accion").isin("crear", "editar"))
    out = {c: F.coalesce(trim_form(c), F.lit("")) for c in TEXT_FIELDS}
    out["fecha_nacimiento"] = _parsed_date(F.col("fecha_nacimiento"))
    out["fecha_ingreso"] = _parsed_date(F.col("fecha_ingreso"))
    out["sexo"] = _canonical(F.col("sexo"), SEXES)
    out["estado_civil"] = _canonical(F.col("estado_civil"), MARITAL_STATUSES)
    out["id_puesto"] = F.when(F.col("id_puesto").rlike(DIGITS_PATTERN), F.col("id_puesto").try_cast("long"))
    out["salario_base"] = _parsed_amount(F.col("salario_base"))
    bonus = F.col("bonificacion_decreto")
    out["bonificacion_decreto"] = F.when(
        bonus.isNull() | bonus.isin("", "0"), F.lit(STATUTORY_BONUS).cast("decimal(10,2)")
    ).otherwise(_parsed_amount(bonus))

    unreadable = F.lit(False)
    for c in ["fecha_nacimiento", "fecha_ingreso", "sexo", "estado_civil", "id_puesto", "salario_base"]:
        unreadable = unreadable | (~_blank(F.col(c)) & out[c].isNull())
    unreadable = unreadable | out["bonificacion_decreto"].isNull()
    missing = F.lit(False)
    for c in REQUIRED_FIELDS:
        missing = missing | (out[c] == "" if c in TEXT_FIELDS else out[c].isNull())
    return r.select(
        "seq",
        *[out[c].alias(c) for c in FORM_FIELDS],
        (~(unreadable | missing)).alias("valido"),
    )


def _with_request_columns(normalized: DataFrame, requests: DataFrame, columns: list[str]) -> DataFrame:
    extra = distinct_requests(requests).select("seq", *columns)
    return normalized.join(extra, "seq")


def _stored_keys(empleados: DataFrame) -> tuple[DataFrame, DataFrame]:
    codes = empleados.select(fold("codigo_empleado").alias("_code"), F.col("id_empleado").alias("_code_owner"))
    dpis = empleados.select(fold("dpi").alias("_dpi"), F.col("id_empleado").alias("_dpi_owner"))
    return codes, dpis


def _mark(rows: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's ``key`` occurs in ``keys`` (a mark join)."""
    present = keys.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return rows.join(present, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def insert_employees_decisions(
    requests: DataFrame, empleados: DataFrame, puestos: DataFrame, next_id_base: int | None = None
) -> DataFrame:
    """Every ``crear`` request with its normalized fields, ``resultado`` and the
    new ``id_empleado`` (NULL when refused). See ``admit_in_order``."""
    crear = _with_request_columns(
        normalize_employees(requests.filter(F.col("accion") == "crear")), requests, ["submitted_at"]
    ).withColumn("_code", fold("codigo_empleado")).withColumn("_dpi", fold("dpi"))
    codes, dpis = _stored_keys(empleados)
    positions = puestos.select(F.col("id_puesto").alias("_pos")).withColumn("_pos_ok", F.lit(True))
    rows = _mark(_mark(crear, codes, "_code", "_code_taken"), dpis, "_dpi", "_dpi_taken")
    rows = rows.join(positions, rows["id_puesto"] == positions["_pos"], "left").drop("_pos")
    pos_bad = F.col("id_puesto").isNotNull() & F.col("_pos_ok").isNull()
    eligible = F.col("valido") & ~F.col("_code_taken") & ~F.col("_dpi_taken") & ~pos_bad
    rows = rows.withColumn("_eligible", eligible)
    accepted = admit_in_order(rows.filter("_eligible").select("seq", "_code", "_dpi"), ["_code", "_dpi"])
    if next_id_base is None:
        next_id_base = empleados.agg(F.max("id_empleado")).first()[0] or 0
    ids = consecutive_ids(accepted.select("seq"), [F.col("seq")], next_id_base, "_new_id")
    rows = conflicts_before(rows, accepted, "_code")
    rows = conflicts_before(rows, accepted, "_dpi")
    rows = rows.join(ids, "seq", "left")
    result = (
        F.when(~F.col("valido"), INVALID)
        .when(F.col("_new_id").isNotNull(), CREATED)
        .when(F.col("_code_taken") | F.col("_clash__code"), DUPLICATE_CODE)
        .when(F.col("_dpi_taken") | F.col("_clash__dpi"), DUPLICATE_DPI)
        .when(pos_bad, UNKNOWN_POSITION)
    )
    return rows.withColumn("resultado", result).withColumn("id_empleado", F.col("_new_id"))


def insert_employees(requests: DataFrame, empleados: DataFrame, puestos: DataFrame) -> DataFrame:
    """``(seq, id_empleado, codigo_empleado, resultado)`` per ``crear`` request."""
    return insert_employees_decisions(requests, empleados, puestos).select(
        "seq", "id_empleado", "codigo_empleado", "resultado"
    )


def created_employee_rows(decisions: DataFrame) -> DataFrame:
    """New ``empleados`` rows for accepted creations: status ``activo``, no
    exit date or photo, created and modified at submission time."""
    return decisions.filter(F.col("resultado") == CREATED).select(
        *[
            F.col(c) if c in FORM_FIELDS or c == "id_empleado" else
            F.lit("activo").alias(c) if c == "estado" else
            F.col("submitted_at").alias(c) if c in ("fecha_creacion", "fecha_modificacion") else
            F.lit(None).cast(table("empleados").type_of(c)).alias(c)
            for c in EMPLEADOS_COLUMNS
        ]
    )


def _owned_by_other(owners: str, smallest_owner: str) -> Column:
    """The key value belongs to an employee other than the row's own."""
    several = F.coalesce(F.col(owners) > 1, F.lit(False))
    return several | (F.col(smallest_owner).isNotNull() & (F.col(smallest_owner) != F.col("id_empleado")))


def update_employees_decisions(requests: DataFrame, empleados: DataFrame, puestos: DataFrame) -> DataFrame:
    """The latest ``editar`` request per employee, judged against the stored
    table: ``resultado`` and ``cambio`` (a value really changed)."""
    edits = (
        distinct_requests(requests)
        .filter((F.col("accion") == "editar") & F.col("id_empleado").isNotNull())
        .groupBy("id_empleado")
        .agg(F.max("seq").alias("seq"))
    )
    fields = normalize_employees(requests).join(edits, "seq")
    fields = _with_request_columns(fields, requests, ["submitted_at"])
    stored = empleados.select(
        "id_empleado", F.lit(True).alias("_known"), *[F.col(c).alias(f"_old_{c}") for c in FORM_FIELDS]
    )
    rows = fields.join(stored, "id_empleado", "left")
    codes, dpis = _stored_keys(empleados)
    rows = rows.withColumn("_code", fold("codigo_empleado")).withColumn("_dpi", fold("dpi"))
    # Per key value: owners and the smallest owner id, so a value owned by many
    # employees is one row and the join never pairs requests with owners.
    code_owners = codes.groupBy("_code").agg(F.count(F.lit(1)).alias("_cn"), F.min("_code_owner").alias("_co"))
    dpi_owners = dpis.groupBy("_dpi").agg(F.count(F.lit(1)).alias("_dn"), F.min("_dpi_owner").alias("_do"))
    rows = rows.join(code_owners, "_code", "left").join(dpi_owners, "_dpi", "left")
    rows = rows.withColumn("_cc", F.when(_owned_by_other("_cn", "_co"), F.lit(True))).withColumn(
        "_dc", F.when(_owned_by_other("_dn", "_do"), F.lit(True))
    )
    positions = puestos.select(F.col("id_puesto").alias("_pos")).withColumn("_pos_ok", F.lit(True))
    rows = rows.join(positions, rows["id_puesto"] == positions["_pos"], "left").drop("_pos")
    pos_bad = F.col("id_puesto").isNotNull() & F.col("_pos_ok").isNull()
    result = (
        F.when(F.col("_known").isNull(), UNKNOWN_ID)
        .when(~F.col("valido"), INVALID)
        .when(F.col("_cc").isNotNull(), DUPLICATE_CODE)
        .when(F.col("_dc").isNotNull(), DUPLICATE_DPI)
        .when(pos_bad, UNKNOWN_POSITION)
        .otherwise(UPDATED)
    )
    differs = F.lit(False)
    for c in FORM_FIELDS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    return rows.withColumn("resultado", result).withColumn("cambio", (result == UPDATED) & differs)


def update_employees(requests: DataFrame, empleados: DataFrame, puestos: DataFrame) -> DataFrame:
    return update_employees_decisions(requests, empleados, puestos).select(
        "id_empleado", "seq", "resultado", "cambio"
    )


def deactivation_ids(requests: DataFrame) -> DataFrame:
    return (
        requests.filter((F.col("accion") == "eliminar") & F.col("id_empleado").isNotNull())
        .select("id_empleado")
        .distinct()
    )


def deactivate_employees(requests: DataFrame, empleados: DataFrame) -> DataFrame:
    """Soft delete: ``estado`` becomes ``inactivo`` from any status."""
    named = empleados.join(deactivation_ids(requests), "id_empleado", "left_semi")
    return named.select(
        "id_empleado", F.col("estado").alias("estado_anterior"), F.lit("inactivo").alias("estado")
    )


def create_users_decisions(
    requests: DataFrame, usuarios: DataFrame, roles: DataFrame, empleados: DataFrame,
    next_id_base: int | None = None,
) -> DataFrame:
    """Every account request with ``resultado`` and its new ``id_usuario``.

    Conflicts are tested in the order username, email, employee (a NULL
    employee never conflicts) against the stored accounts and the accounts
    created by earlier requests; then the references are checked.
    """
    r = distinct_requests(requests).withColumn("_user", fold("username")).withColumn("_mail", fold("email"))
    r = _mark(r, usuarios.select(fold("username").alias("_user")), "_user", "_user_taken")
    r = _mark(r, usuarios.select(fold("email").alias("_mail")), "_mail", "_mail_taken")
    linked = usuarios.select(F.col("id_empleado").alias("_emp")).filter(F.col("_emp").isNotNull()).distinct()
    r = r.withColumn("_emp", F.col("id_empleado"))
    r = r.join(linked.withColumn("_emp_taken", F.lit(True)), "_emp", "left").withColumn(
        "_emp_taken", F.coalesce(F.col("_emp_taken"), F.lit(False))
    )
    known_roles = roles.select(F.col("id_rol").alias("_rol")).withColumn("_rol_ok", F.lit(True))
    people = empleados.select(F.col("id_empleado").alias("_person")).withColumn("_person_ok", F.lit(True))
    r = r.join(known_roles, r["id_rol"] == known_roles["_rol"], "left").drop("_rol")
    r = r.join(people, r["id_empleado"] == people["_person"], "left").drop("_person")
    bad_ref = (
        F.col("username").isNull() | F.col("email").isNull() | F.col("password_hash").isNull()
        | F.col("id_rol").isNull() | F.col("_rol_ok").isNull()
        | (F.col("id_empleado").isNotNull() & F.col("_person_ok").isNull())
    )
    eligible = ~F.col("_user_taken") & ~F.col("_mail_taken") & ~F.col("_emp_taken") & ~bad_ref
    keys = ["_user", "_mail", "_emp"]
    accepted = admit_in_order(r.filter(eligible).select("seq", *keys), keys)
    if next_id_base is None:
        next_id_base = usuarios.agg(F.max("id_usuario")).first()[0] or 0
    ids = consecutive_ids(accepted.select("seq"), [F.col("seq")], next_id_base, "_new_id")
    for k in keys:
        r = conflicts_before(r, accepted, k)
    r = r.join(ids, "seq", "left")
    result = (
        F.when(F.col("_new_id").isNotNull(), ACCOUNT_CREATED)
        .when(F.col("_user_taken") | F.col("_clash__user"), USERNAME_TAKEN)
        .when(F.col("_mail_taken") | F.col("_clash__mail"), EMAIL_TAKEN)
        .when(F.col("_emp_taken") | F.col("_clash__emp"), EMPLOYEE_HAS_ACCOUNT)
        .otherwise(BAD_REFERENCE)
    )
    return r.withColumn("resultado", result).withColumn("id_usuario", F.col("_new_id"))


def create_users(requests: DataFrame, usuarios: DataFrame, roles: DataFrame, empleados: DataFrame) -> DataFrame:
    return create_users_decisions(requests, usuarios, roles, empleados).select(
        "seq", "username", "id_usuario", "resultado"
    )


def created_account_rows(decisions: DataFrame) -> DataFrame:
    """New ``usuarios`` rows: pending, first login and password change due,
    no failures, not locked, created and modified at submission time."""
    values = {
        "primer_login": F.lit(True),
        "debe_cambiar_password": F.lit(True),
        "intentos_fallidos": F.lit(0),
        "bloqueado": F.lit(False),
        "estado": F.lit("pendiente"),
        "fecha_creacion": F.col("submitted_at"),
        "fecha_modificacion": F.col("submitted_at"),
    }
    spec = table("usuarios")
    return decisions.filter(F.col("resultado") == ACCOUNT_CREATED).select(
        *[
            (values[c] if c in values else F.col(c) if c in decisions.columns and c not in (
                "fecha_ultimo_login", "token_recuperacion", "fecha_expiracion_token") else F.lit(None))
            .cast(spec.type_of(c)).alias(c)
            for c in USUARIOS_COLUMNS
        ]
    )


def account_audit_rows(decisions: DataFrame) -> DataFrame:
    """One ``CREAR_USUARIO`` activity-log row per created account."""
    return decisions.filter(F.col("resultado") == ACCOUNT_CREATED).select(
        F.lit("account_requests").alias("origen"),
        "seq",
        "id_usuario",
        F.lit("CREAR_USUARIO").alias("accion"),
        F.lit("usuarios").alias("modulo"),
        F.concat(F.lit("Usuario creado: "), F.col("username")).alias("detalle"),
        F.lit(None).cast("string").alias("ip_address"),
        F.col("submitted_at").alias("fecha_accion"),
    )


def assign_ids(existing: DataFrame, requests: DataFrame, id_col: str, order: str = "seq") -> DataFrame:
    """``(seq, id_col)``: consecutive ids above the current maximum, one per
    distinct request, in arrival order."""
    base = existing.agg(F.max(id_col)).first()[0] or 0
    return consecutive_ids(requests.select(order).distinct(), [F.col(order)], base, id_col)
