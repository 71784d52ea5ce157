"""Single registry of the human-resources tables: column types, required
columns, enum domains, text lengths, defaults, unique keys and references.

Every reader, loader and integrity check takes its rules from here, so a
table's contract is written down exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
DATE = T.DateType()
TS = T.TimestampNTZType()
BIN = T.BinaryType()
MONEY = T.DecimalType(10, 2)
HOURS = T.DecimalType(4, 2)
MONTH_HOURS = T.DecimalType(6, 2)
PERCENT = T.DecimalType(5, 2)


class _Now:
    """Default of a timestamp column filled with the load time."""

    def __repr__(self) -> str:
        return "NOW"


NOW = _Now()


@dataclass(frozen=True)
class Reference:
    """A declared foreign key and what deleting a parent does to the child."""

    column: str
    parent: str
    parent_column: str
    on_delete: str = "restrict"  # restrict | cascade | set_null


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    required: tuple[str, ...] = ()
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    lengths: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    unique: tuple[tuple[str, ...], ...] = ()
    references: tuple[Reference, ...] = ()

    @property
    def key(self) -> str:
        """The surrogate primary key is always the first column."""
        return self.columns[0][0]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]


ACTIVE_INACTIVE = ("activo", "inactivo")
EMPLOYEE_STATUSES = ("activo", "inactivo", "suspendido", "finiquitado")
ACCOUNT_STATUSES = ("activo", "inactivo", "bloqueado", "pendiente")
ATTENDANCE_STATUSES = ("presente", "ausente", "tardanza", "permiso", "vacaciones", "enfermedad")
PAYROLL_STATUSES = ("borrador", "calculado", "pagado")
BONUS_STATUSES = ("calculado", "pagado")
SEXES = ("M", "F")
MARITAL_STATUSES = ("soltero", "casado", "divorciado", "viudo", "union_hecho")

_TABLES = [
    Table(
        "departamentos",
        (
            ("id_departamento", LONG), ("nombre", STR), ("descripcion", STR),
            ("jefe_departamento", LONG), ("estado", STR), ("fecha_creacion", TS),
        ),
        required=("fecha_creacion", "id_departamento", "nombre"),
        enums={"estado": ACTIVE_INACTIVE},
        lengths={"nombre": 100},
        defaults={"estado": "activo", "fecha_creacion": NOW},
    ),
    Table(
        "puestos",
        (
            ("id_puesto", LONG), ("nombre", STR), ("descripcion", STR), ("salario_base", MONEY),
            ("id_departamento", LONG), ("estado", STR), ("fecha_creacion", TS),
        ),
        required=("fecha_creacion", "id_puesto", "nombre", "salario_base"),
        enums={"estado": ACTIVE_INACTIVE},
        lengths={"nombre": 100},
        defaults={"estado": "activo", "fecha_creacion": NOW},
        references=(Reference("id_departamento", "departamentos", "id_departamento"),),
    ),
    Table(
        "roles",
        (
            ("id_rol", LONG), ("nombre", STR), ("descripcion", STR), ("nivel_acceso", INT),
            ("estado", STR), ("fecha_creacion", TS),
        ),
        required=("fecha_creacion", "id_rol", "nivel_acceso", "nombre"),
        enums={"estado": ACTIVE_INACTIVE},
        lengths={"nombre": 50},
        defaults={"estado": "activo", "fecha_creacion": NOW},
        unique=(("nombre",),),
    ),
    Table(
        "empleados",
        (
            ("id_empleado", LONG), ("codigo_empleado", STR), ("nombres", STR), ("apellidos", STR),
            ("dpi", STR), ("nit", STR), ("telefono", STR), ("email", STR), ("direccion", STR),
            ("fecha_nacimiento", DATE), ("sexo", STR), ("estado_civil", STR), ("numero_igss", STR),
            ("numero_irtra", STR), ("numero_cuenta_bancaria", STR), ("banco", STR),
            ("id_puesto", LONG), ("fecha_ingreso", DATE), ("fecha_salida", DATE),
            ("salario_base", MONEY), ("bonificacion_decreto", MONEY), ("estado", STR),
            ("foto", BIN), ("fecha_creacion", TS), ("fecha_modificacion", TS),
        ),
        required=(
            "apellidos", "codigo_empleado", "dpi", "fecha_creacion", "fecha_ingreso",
            "fecha_modificacion", "id_empleado", "nombres", "salario_base",
        ),
        enums={"estado": EMPLOYEE_STATUSES, "sexo": SEXES, "estado_civil": MARITAL_STATUSES},
        lengths={
            "codigo_empleado": 20, "dpi": 20, "numero_igss": 20, "numero_irtra": 20,
            "nit": 15, "telefono": 15, "numero_cuenta_bancaria": 30, "banco": 50,
            "email": 100, "nombres": 100, "apellidos": 100,
        },
        defaults={
            "bonificacion_decreto": Decimal("250.00"), "estado": "activo",
            "fecha_creacion": NOW, "fecha_modificacion": NOW,
        },
        unique=(("codigo_empleado",), ("dpi",)),
        references=(Reference("id_puesto", "puestos", "id_puesto"),),
    ),
    Table(
        "usuarios",
        (
            ("id_usuario", LONG), ("username", STR), ("email", STR), ("password_hash", STR),
            ("id_empleado", LONG), ("id_rol", LONG), ("primer_login", BOOL),
            ("debe_cambiar_password", BOOL), ("intentos_fallidos", INT), ("bloqueado", BOOL),
            ("fecha_ultimo_login", TS), ("fecha_creacion", TS), ("fecha_modificacion", TS),
            ("estado", STR), ("token_recuperacion", STR), ("fecha_expiracion_token", TS),
        ),
        required=(
            "email", "fecha_creacion", "fecha_modificacion", "id_rol", "id_usuario",
            "password_hash", "username",
        ),
        enums={"estado": ACCOUNT_STATUSES},
        lengths={"username": 50, "email": 100, "password_hash": 255},
        defaults={
            "primer_login": True, "debe_cambiar_password": True, "intentos_fallidos": 0,
            "bloqueado": False, "estado": "pendiente", "fecha_creacion": NOW, "fecha_modificacion": NOW,
        },
        unique=(("username",), ("email",), ("id_empleado",)),
        references=(
            Reference("id_empleado", "empleados", "id_empleado", "set_null"),
            Reference("id_rol", "roles", "id_rol"),
        ),
    ),
    Table(
        "asistencia",
        (
            ("id_asistencia", LONG), ("id_empleado", LONG), ("fecha", DATE),
            ("hora_entrada", INT), ("hora_salida", INT), ("horas_trabajadas", HOURS),
            ("horas_extra", HOURS), ("observaciones", STR), ("estado", STR),
            ("fecha_registro", TS),
        ),
        required=("fecha", "fecha_registro", "id_asistencia", "id_empleado"),
        enums={"estado": ATTENDANCE_STATUSES},
        defaults={"horas_extra": Decimal("0.00"), "estado": "presente", "fecha_registro": NOW},
        unique=(("id_empleado", "fecha"),),
        references=(Reference("id_empleado", "empleados", "id_empleado"),),
    ),
    Table(
        "nomina",
        (
            ("id_nomina", LONG), ("id_empleado", LONG), ("mes", INT), ("anio", INT),
            ("dias_trabajados", INT), ("horas_trabajadas", MONTH_HOURS), ("horas_extra", MONTH_HOURS),
            ("salario_ordinario", MONEY), ("bonificacion_decreto", MONEY), ("horas_extra_pago", MONEY),
            ("comisiones", MONEY), ("bonos_adicionales", MONEY), ("total_ingresos", MONEY),
            ("igss_empleado", MONEY), ("isr", MONEY), ("otras_deducciones", MONEY),
            ("total_deducciones", MONEY), ("igss_patronal", MONEY), ("irtra", MONEY),
            ("intecap", MONEY), ("salario_liquido", MONEY), ("estado", STR),
            ("fecha_calculo", TS), ("fecha_pago", TS), ("observaciones", STR),
        ),
        required=(
            "anio", "dias_trabajados", "fecha_calculo", "id_empleado", "id_nomina", "mes",
            "salario_liquido", "salario_ordinario", "total_ingresos",
        ),
        enums={"estado": PAYROLL_STATUSES},
        defaults={
            "horas_extra": Decimal("0.00"), "bonificacion_decreto": Decimal("250.00"),
            "horas_extra_pago": Decimal("0.00"), "comisiones": Decimal("0.00"),
            "bonos_adicionales": Decimal("0.00"), "estado": "borrador",
        },
        unique=(("id_empleado", "mes", "anio"),),
        references=(Reference("id_empleado", "empleados", "id_empleado"),),
    ),
    Table(
        "bono_14",
        (
            ("id_bono14", LONG), ("id_empleado", LONG), ("anio", INT), ("salario_promedio", MONEY),
            ("meses_trabajados", INT), ("monto_bono", MONEY), ("fecha_calculo", DATE),
            ("fecha_pago", DATE), ("estado", STR), ("observaciones", STR),
        ),
        required=(
            "anio", "fecha_calculo", "id_bono14", "id_empleado", "meses_trabajados",
            "monto_bono", "salario_promedio",
        ),
        enums={"estado": BONUS_STATUSES},
        defaults={"estado": "calculado"},
        unique=(("id_empleado", "anio"),),
        references=(Reference("id_empleado", "empleados", "id_empleado"),),
    ),
    Table(
        "aguinaldo",
        (
            ("id_aguinaldo", LONG), ("id_empleado", LONG), ("anio", INT), ("salario_promedio", MONEY),
            ("meses_trabajados", INT), ("monto_aguinaldo", MONEY), ("fecha_calculo", DATE),
            ("fecha_pago", DATE), ("estado", STR), ("observaciones", STR),
        ),
        required=(
            "id_aguinaldo", "id_empleado", "anio", "salario_promedio", "meses_trabajados",
            "monto_aguinaldo", "fecha_calculo",
        ),
        enums={"estado": BONUS_STATUSES},
        defaults={"estado": "calculado"},
        unique=(("id_empleado", "anio"),),
        references=(Reference("id_empleado", "empleados", "id_empleado"),),
    ),
    Table(
        "indemnizaciones",
        (
            ("id_indemnizacion", LONG), ("id_empleado", LONG), ("tipo_indemnizacion", STR),
            ("anios_servicio", HOURS), ("salario_base", MONEY), ("monto_indemnizacion", MONEY),
            ("fecha_calculo", DATE), ("fecha_pago", DATE), ("motivo", STR), ("estado", STR),
        ),
        required=(
            "id_indemnizacion", "id_empleado", "tipo_indemnizacion", "anios_servicio",
            "salario_base", "monto_indemnizacion", "fecha_calculo",
        ),
        enums={
            "tipo_indemnizacion": ("despido_injustificado", "renuncia_indirecta", "muerte", "incapacidad"),
            "estado": ("calculada", "pagada"),
        },
        defaults={"estado": "calculada"},
        references=(Reference("id_empleado", "empleados", "id_empleado"),),
    ),
    Table(
        "log_actividades",
        (
            ("id_log", LONG), ("id_usuario", LONG), ("accion", STR), ("modulo", STR),
            ("detalle", STR), ("ip_address", STR), ("fecha_accion", TS),
        ),
        required=("id_log", "accion", "modulo", "fecha_accion"),
        lengths={"accion": 100, "modulo": 50, "ip_address": 45},
        defaults={"fecha_accion": NOW},
        references=(Reference("id_usuario", "usuarios", "id_usuario", "set_null"),),
    ),
    Table(
        "permisos",
        (
            ("id_permiso", LONG), ("id_empleado", LONG), ("id_tipo_permiso", LONG),
            ("fecha_solicitud", DATE), ("fecha_inicio", DATE), ("fecha_fin", DATE),
            ("dias_solicitados", INT), ("motivo", STR), ("documento_respaldo", STR),
            ("estado", STR), ("aprobado_por", LONG), ("fecha_aprobacion", TS),
            ("observaciones", STR), ("fecha_creacion", TS),
        ),
        required=(
            "id_permiso", "id_empleado", "id_tipo_permiso", "fecha_solicitud", "fecha_inicio",
            "fecha_fin", "dias_solicitados", "motivo", "fecha_creacion",
        ),
        enums={"estado": ("pendiente", "aprobado", "rechazado")},
        lengths={"documento_respaldo": 255},
        defaults={"estado": "pendiente", "fecha_creacion": NOW},
        references=(
            Reference("id_empleado", "empleados", "id_empleado"),
            Reference("id_tipo_permiso", "tipos_permisos", "id_tipo_permiso"),
            Reference("aprobado_por", "empleados", "id_empleado"),
        ),
    ),
    Table(
        "vacaciones",
        (
            ("id_vacacion", LONG), ("id_empleado", LONG), ("periodo_inicio", DATE),
            ("periodo_fin", DATE), ("dias_ganados", INT), ("dias_tomados", INT),
            ("dias_pendientes", INT), ("fecha_inicio_vacacion", DATE), ("fecha_fin_vacacion", DATE),
            ("estado", STR), ("observaciones", STR), ("fecha_creacion", TS),
        ),
        required=(
            "id_vacacion", "id_empleado", "periodo_inicio", "periodo_fin", "dias_ganados",
            "dias_pendientes", "fecha_creacion",
        ),
        enums={"estado": ("pendiente", "en_curso", "completado", "cancelado")},
        defaults={
            "dias_ganados": 15, "dias_tomados": 0, "dias_pendientes": 15, "estado": "pendiente",
            "fecha_creacion": NOW,
        },
        references=(Reference("id_empleado", "empleados", "id_empleado"),),
    ),
    Table(
        "sesiones",
        (
            ("id_sesion", LONG), ("id_usuario", LONG), ("token_sesion", STR), ("ip_address", STR),
            ("user_agent", STR), ("fecha_inicio", TS), ("fecha_ultimo_acceso", TS), ("activa", BOOL),
        ),
        required=("id_sesion", "id_usuario", "token_sesion", "fecha_inicio", "fecha_ultimo_acceso"),
        lengths={"token_sesion": 255, "ip_address": 45},
        defaults={"activa": True, "fecha_inicio": NOW, "fecha_ultimo_acceso": NOW},
        unique=(("token_sesion",),),
        references=(Reference("id_usuario", "usuarios", "id_usuario", "cascade"),),
    ),
    Table(
        "rol_permisos",
        (("id_rol_permiso", LONG), ("id_rol", LONG), ("id_permiso", LONG), ("fecha_asignacion", TS)),
        required=("id_rol_permiso", "id_rol", "id_permiso", "fecha_asignacion"),
        defaults={"fecha_asignacion": NOW},
        unique=(("id_rol", "id_permiso"),),
        references=(
            Reference("id_rol", "roles", "id_rol", "cascade"),
            Reference("id_permiso", "permisos", "id_permiso", "cascade"),
        ),
    ),
    Table(
        "suspensiones",
        (
            ("id_suspension", LONG), ("id_empleado", LONG), ("tipo_suspension", STR),
            ("fecha_inicio", DATE), ("fecha_fin", DATE), ("motivo", STR),
            ("numero_documento_igss", STR), ("porcentaje_pago", PERCENT), ("estado", STR),
            ("observaciones", STR), ("fecha_creacion", TS),
        ),
        required=("id_suspension", "id_empleado", "tipo_suspension", "fecha_inicio", "motivo", "fecha_creacion"),
        enums={
            "tipo_suspension": ("igss_enfermedad", "igss_maternidad", "disciplinaria", "administrativa"),
            "estado": ("activo", "finalizado", "cancelado"),
        },
        lengths={"numero_documento_igss": 50},
        defaults={"porcentaje_pago": Decimal("0.00"), "estado": "activo", "fecha_creacion": NOW},
        references=(Reference("id_empleado", "empleados", "id_empleado"),),
    ),
    Table(
        "tipos_bonificaciones",
        (
            ("id_tipo_bonificacion", LONG), ("nombre", STR), ("descripcion", STR),
            ("formula_calculo", STR), ("periodo", STR), ("obligatoria", BOOL),
        ),
        required=("id_tipo_bonificacion", "nombre"),
        enums={"periodo": ("mensual", "anual", "unico")},
        lengths={"nombre": 50},
        defaults={"periodo": "mensual", "obligatoria": True},
    ),
    Table(
        "tipos_deducciones",
        (
            ("id_tipo_deduccion", LONG), ("nombre", STR), ("descripcion", STR),
            ("porcentaje", PERCENT), ("monto_fijo", MONEY), ("base_calculo", STR), ("obligatoria", BOOL),
        ),
        required=("id_tipo_deduccion", "nombre"),
        enums={"base_calculo": ("salario_ordinario", "salario_total", "monto_fijo")},
        lengths={"nombre": 50},
        defaults={"base_calculo": "salario_ordinario", "obligatoria": True},
    ),
    Table(
        "tipos_permisos",
        (
            ("id_tipo_permiso", LONG), ("nombre", STR), ("descripcion", STR),
            ("requiere_justificacion", BOOL), ("dias_maximos", INT), ("remunerado", BOOL),
        ),
        required=("id_tipo_permiso", "nombre"),
        lengths={"nombre": 50},
        defaults={"requiere_justificacion": False, "remunerado": True},
    ),
]

# Raw feeds the jobs take in: form posts, authentication attempts and access grants.
_FEEDS = [
    Table(
        "attendance_submissions",
        (
            ("seq", LONG), ("id_empleado", LONG), ("fecha", DATE), ("hora_entrada", STR),
            ("hora_salida", STR), ("estado", STR), ("observaciones", STR), ("submitted_at", TS),
        ),
        required=("seq", "submitted_at"),
    ),
    Table(
        "login_attempts",
        (("seq", LONG), ("username", STR), ("credential_ok", BOOL), ("ts", TS), ("ip_address", STR)),
        required=("seq", "ts"),
    ),
    Table(
        "employee_requests",
        (
            ("seq", LONG), ("accion", STR), ("id_empleado", LONG), ("codigo_empleado", STR),
            ("nombres", STR), ("apellidos", STR), ("dpi", STR), ("nit", STR), ("telefono", STR),
            ("email", STR), ("direccion", STR), ("fecha_nacimiento", STR), ("sexo", STR),
            ("estado_civil", STR), ("numero_igss", STR), ("numero_irtra", STR),
            ("numero_cuenta_bancaria", STR), ("banco", STR), ("id_puesto", STR),
            ("fecha_ingreso", STR), ("salario_base", STR), ("bonificacion_decreto", STR),
            ("submitted_at", TS),
        ),
        required=("accion", "seq", "submitted_at"),
        enums={"accion": ("crear", "editar", "eliminar")},
    ),
    Table(
        "account_requests",
        (
            ("seq", LONG), ("username", STR), ("email", STR), ("password_hash", STR),
            ("id_empleado", LONG), ("id_rol", LONG), ("submitted_at", TS),
        ),
        required=("seq", "submitted_at"),
    ),
    Table("grants", (("username", STR), ("modulo", STR), ("accion", STR)), required=("username", "modulo", "accion")),
]

TABLES: dict[str, Table] = {t.name: t for t in _TABLES + _FEEDS}

# The stored tables the integrity checks cover (those with data on file).
STORED_TABLES = (
    "departamentos", "puestos", "roles", "empleados", "usuarios", "asistencia", "nomina", "bono_14",
)


def table(name: str) -> Table:
    try:
        return TABLES[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}; known: {sorted(TABLES)}") from None
