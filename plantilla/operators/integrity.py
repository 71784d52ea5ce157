"""Integrity checks over Parquet tables, which enforce no keys or references
themselves, and bulk deletes under the declared referential actions.

Every check takes its rules from ``plantilla.schema``. Reports identify a row
by the table's first column (``id_fila``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantilla.functions.text import fold
from plantilla.schema import STORED_TABLES, TABLES, table
from plantilla.session import scratch_table

UNIQUE = "unico"
FOREIGN = "foranea"
DOMAIN = "dominio"
RULE_NULL = "nulo"
RULE_ENUM = "enum"
RULE_LENGTH = "longitud"


def _union(frames: list[DataFrame], empty: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, frames) if frames else empty


def _empty(df: DataFrame, schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame([], schema)


def unique_keys(name: str) -> list[tuple[str, ...]]:
    """The primary key (first column) and every declared unique key of ``name``."""
    spec = table(name)
    return [(spec.key,), *spec.unique]


def _key_part(spec, column: str) -> Column:
    if isinstance(spec.type_of(column), T.StringType):
        return fold(column)
    return F.col(column)


def key_values(name: str, df: DataFrame) -> DataFrame:
    """``(tabla, clave, id_fila, valor)``: one row per row and declared key of
    table ``name``, the key in comparison form as an array of strings (text
    folded). Keys with a NULL part are left out."""
    spec = table(name)
    entries = []
    for key in unique_keys(name):
        parts = [_key_part(spec, c) for c in key]
        complete = F.lit(True)
        for c in key:
            complete = complete & F.col(c).isNotNull()
        value = F.array(*[p.cast("string") for p in parts])
        entries.append(F.when(complete, F.struct(F.lit(",".join(key)).alias("clave"), value.alias("valor"))))
    return df.select(
        F.col(spec.key).cast("long").alias("id_fila"), F.explode(F.array_compact(F.array(*entries))).alias("k")
    ).select(F.lit(name).alias("tabla"), F.col("k.clave").alias("clave"), "id_fila", F.col("k.valor").alias("valor"))


def check_unique_all(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose key value also occurs in another row of the same table, for
    every declared key of every table.

    First only hashes of the values are counted, with partial aggregation, so a value
    that many rows share costs one counter per task. Hashes found more than once are few.
    They are written, so that Spark knows their size and picks their rows without
    shuffling the tables again; those rows alone are compared by value.
    """
    everything = reduce(DataFrame.unionByName, [key_values(n, df) for n, df in tables.items()]).withColumn("_h", F.xxhash64("valor"))
    place = ["tabla", "clave", "_h"]
    repeated = everything.groupBy(*place).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(*place)
    values = everything.join(scratch_table(repeated), place, "left_semi").drop("_h")
    dups = (
        values.groupBy("tabla", "clave", "valor")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .drop("_n")
    )
    return values.join(dups, ["tabla", "clave", "valor"], "left_semi").select("tabla", "clave", "id_fila")


def check_unique(name: str, df: DataFrame) -> DataFrame:
    """Rows of table ``name`` whose key value also occurs in another row.

    Text keys compare folded; keys with a NULL part are exempt.
    """
    return check_unique_all({name: df})


def stored_references(names: tuple[str, ...] = STORED_TABLES):
    """Declared references whose child and parent are both among ``names``."""
    return [
        (child, ref)
        for child in names
        for ref in TABLES[child].references
        if ref.parent in names
    ]


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key.

    All references are checked with one anti join: distinct child values tagged
    with their parent table against the union of parent keys tagged the same way.
    Child rows then meet only the values without a parent.
    """
    refs = stored_references(tuple(tables))
    if not refs:
        return _empty(next(iter(tables.values())), "tabla string, columna string, id_fila bigint, valor bigint")
    children = reduce(DataFrame.unionByName, [
        tables[child].select(
            F.lit(ref.parent).alias("_parent"), F.lit(child).alias("tabla"), F.lit(ref.column).alias("columna"),
            F.col(table(child).key).cast("long").alias("id_fila"), F.col(ref.column).cast("long").alias("valor"),
        ).filter(F.col("valor").isNotNull())
        for child, ref in refs
    ])
    parents = reduce(DataFrame.unionByName, [
        tables[p].select(F.lit(p).alias("_parent"), F.col(pc).cast("long").alias("valor"))
        for p, pc in sorted({(ref.parent, ref.parent_column) for _, ref in refs})
    ])
    orphans = children.select("_parent", "valor").distinct().join(parents, ["_parent", "valor"], "left_anti")
    return children.join(orphans, ["_parent", "valor"], "left_semi").select("tabla", "columna", "id_fila", "valor")


def check_domains(name: str, df: DataFrame) -> DataFrame:
    """Missing required values, enum values outside their set (compared
    exactly) and texts longer than allowed, in one pass over the table."""
    spec = table(name)
    checks = []
    for c in spec.required:
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("columna"), F.lit(RULE_NULL).alias("regla"))))
    for c, allowed in spec.enums.items():
        bad = F.col(c).isNotNull() & ~F.col(c).isin(*allowed)
        checks.append(F.when(bad, F.struct(F.lit(c).alias("columna"), F.lit(RULE_ENUM).alias("regla"))))
    for c, limit in spec.lengths.items():
        bad = F.char_length(F.col(c)) > limit
        checks.append(F.when(bad, F.struct(F.lit(c).alias("columna"), F.lit(RULE_LENGTH).alias("regla"))))
    if not checks:
        return _empty(df, "tabla string, id_fila bigint, columna string, regla string")
    found = df.select(
        F.col(spec.key).cast("long").alias("id_fila"), F.explode(F.array_compact(F.array(*checks))).alias("v")
    )
    return found.select(F.lit(name).alias("tabla"), "id_fila", F.col("v.columna").alias("columna"), F.col("v.regla").alias("regla"))


def integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One report of duplicate keys, orphan references and domain violations."""
    parts = [
        check_unique_all(tables).select(
            "tabla", F.lit(UNIQUE).alias("tipo"), F.col("clave").alias("columna"), "id_fila",
            F.lit(None).cast("string").alias("regla"),
        )
    ]
    for name, df in tables.items():
        parts.append(
            check_domains(name, df).select(
                "tabla", F.lit(DOMAIN).alias("tipo"), "columna", "id_fila", "regla"
            )
        )
    parts.append(
        check_foreign_keys(tables).select(
            "tabla", F.lit(FOREIGN).alias("tipo"), "columna", "id_fila", F.lit(None).cast("string").alias("regla")
        )
    )
    return reduce(DataFrame.unionByName, parts).distinct()


def _children(parent: str, tables: dict[str, DataFrame]):
    return [
        (child, ref)
        for child in tables
        for ref in TABLES[child].references
        if ref.parent == parent
    ]


def apply_delete_rules(
    tables: dict[str, DataFrame], name: str, keys: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete the rows of ``name`` whose key is in ``keys`` under the declared
    referential actions, each key on its own.

    A key referenced by a child row under a ``restrict`` reference is refused
    and stays. Otherwise the row goes, its ``cascade`` children go with it
    (and their own children are handled the same way, without a further
    restrict check: no cascaded table of the declared schema has restricted
    children), and ``set_null``
    children keep their row with the reference set to NULL. Returns the new
    state of every affected table and a report ``(tabla, id_fila, accion,
    motivo)`` with ``accion`` in ``eliminado``, ``rechazado``, ``anulado``.
    """
    spec = table(name)
    wanted = keys.select(F.col(spec.key).alias("_key")).distinct()
    parent_rows = tables[name].select(F.col(spec.key).alias("_key")).join(wanted, "_key", "left_semi")

    refusals = []
    for child, ref in _children(name, tables):
        if ref.on_delete != "restrict":
            continue
        referenced = tables[child].select(F.col(ref.column).alias("_key")).filter(F.col("_key").isNotNull())
        refusals.append(
            parent_rows.join(referenced.distinct(), "_key", "left_semi").withColumn(
                "motivo", F.lit(f"{child}.{ref.column}")
            )
        )
    refused = (
        _union(refusals, _empty(keys, "_key bigint, motivo string"))
        .groupBy("_key")
        .agg(F.min("motivo").alias("motivo"))
    )
    deleted = parent_rows.join(refused, "_key", "left_anti")

    new_tables = dict(tables)
    report = [
        refused.select(F.lit(name).alias("tabla"), F.col("_key").cast("long").alias("id_fila"),
                       F.lit("rechazado").alias("accion"), "motivo"),
        deleted.select(F.lit(name).alias("tabla"), F.col("_key").cast("long").alias("id_fila"),
                       F.lit("eliminado").alias("accion"), F.lit(None).cast("string").alias("motivo")),
    ]
    new_tables[name] = tables[name].join(
        deleted.withColumnRenamed("_key", spec.key), spec.key, "left_anti"
    )
    for child, ref in _children(name, tables):
        child_spec = table(child)
        gone = deleted.select(F.col("_key").alias(ref.column))
        if ref.on_delete == "cascade":
            victims = new_tables[child].join(gone, ref.column, "left_semi").select(child_spec.key)
            sub_tables, sub_report = apply_delete_rules(new_tables, child, victims)
            new_tables.update(sub_tables)
            report.append(sub_report)
        elif ref.on_delete == "set_null":
            marked = new_tables[child].join(gone.withColumn("_gone", F.lit(True)), ref.column, "left")
            new_tables[child] = marked.select(
                *[
                    (F.when(F.col("_gone"), F.lit(None)).otherwise(F.col(c)).cast(child_spec.type_of(c)).alias(c)
                     if c == ref.column else F.col(c))
                    for c in tables[child].columns
                ]
            )
            report.append(
                marked.filter(F.col("_gone")).select(
                    F.lit(child).alias("tabla"), F.col(child_spec.key).cast("long").alias("id_fila"),
                    F.lit("anulado").alias("accion"), F.lit(ref.column).alias("motivo"),
                )
            )
    return new_tables, reduce(DataFrame.unionByName, report)
