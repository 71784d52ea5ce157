"""Employee maintenance: create, edit and deactivate requests applied one at a
time in arrival order, each seeing every earlier accepted change.

Creations and edits interact through the unique employee code and identity
number (``dpi``): an edit can free a code that a later creation takes, or take
one that an earlier creation claimed. The job decides requests in rounds
instead of one by one, with the table state ``E`` (who holds which code and
``dpi`` right now) kept as a DataFrame:

- a request *touches* the keys it claims and its own employee, and an edit also the
  code and ``dpi`` it would give up;
- a request is decidable when it is the earliest undecided request on every
  key it touches: every earlier request that could change those keys is then
  decided, so ``E`` shows exactly the state it would see;
- decidable requests never share a key, so a round decides all of them at
  once and applies the accepted ones to ``E``;
- a request whose code is held by another employee with no undecided earlier edit
  is refused at once, so neither requests piling onto one hot code nor refused edits
  piling onto one employee wait for each other;
- edits of an employee whose creation was refused are refused at once too;
- edits that leave their employee's code and ``dpi`` as they are change no key. All of
  them up to the employee's first edit that does are decided at once, so many edits of
  one employee take no more rounds than one.

The earliest undecided request is always decidable, so the rounds end. ``E`` holds only
the employees that the requests name or whose code or ``dpi`` they claim, so a round
costs as much as the feed, not as the employee table. Requests
that cannot change any key (invalid data, unknown employee, deactivations) are
settled outside them.

**Ids of new employees.** A new employee's id follows from the number of creations
accepted before, and later requests of the feed may name it. The rounds therefore run
on an assumption about the new ids, first that there are none. Their result gives
new ids, and they run again while an id that the feed names changes hands. When none
does, the assumption was right: up to the first request that it could have misled,
all decisions, and so all ids given before that request, are as one by one. Each
run gets at least one more such request right. A feed that names no new ids takes one run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantilla.functions.ranking import consecutive_ids
from plantilla.functions.text import fold
from plantilla.operators.changes import (
    CREATED, DUPLICATE_CODE, DUPLICATE_DPI, EMPLEADOS_COLUMNS, FORM_FIELDS, INVALID, UNKNOWN_ID,
    UNKNOWN_POSITION, UPDATED, created_employee_rows, distinct_requests, normalize_employees,
)
from plantilla.session import checkpoint_dir

DEACTIVATED = "desactivado"


NEW_IDS = "seq long, _new_id long"


def _holder(kind: str, number: str) -> Column:
    return F.concat(F.lit(kind), F.col(number).cast("string"))


def _events(requests: DataFrame, empleados: DataFrame, puestos: DataFrame) -> DataFrame:
    """Every distinct request with its normalized fields and folded keys."""
    raw = distinct_requests(requests).select("seq", "accion", "id_empleado", "submitted_at")
    stored = empleados.select(F.col("id_empleado").alias("_sid")).withColumn("_known", F.lit(True))
    positions = puestos.select(F.col("id_puesto").alias("_pos")).withColumn("_pos_ok", F.lit(True))
    ev = (
        raw.join(normalize_employees(requests), "seq", "left")
        .join(stored, F.col("id_empleado") == F.col("_sid"), "left")
        .join(positions, F.col("id_puesto") == F.col("_pos"), "left")
    )
    return ev.select(
        *raw.columns, *FORM_FIELDS, "valido",
        F.coalesce(F.col("_known"), F.lit(False)).alias("_known"),
        (F.col("id_puesto").isNotNull() & F.col("_pos_ok").isNull()).alias("_pos_bad"),
        fold("codigo_empleado").alias("_code"), fold("dpi").alias("_dpi"),
    )


def _concerned(state: DataFrame, pending: DataFrame) -> DataFrame:
    """The rows of ``state`` that ``pending`` requests are about or whose code or ``dpi`` they claim."""
    keys = {"_holder": "_target", "_code": "_code", "_dpi": "_dpi"}
    marked = state
    for key, claimed in keys.items():
        named = pending.select(F.col(claimed).alias(key)).distinct().withColumn(f"_by{key}", F.lit(True))
        marked = marked.join(named, key, "left")
    return marked.filter(F.coalesce(*(f"_by{key}" for key in keys))).select(*keys)


def _decide(events: DataFrame, state: DataFrame, new_ids: DataFrame) -> DataFrame:
    """``(seq, resultado)`` of every event, if creations get the ids ``new_ids``."""
    created = new_ids.select(F.col("seq").alias("_made"), F.col("_new_id").alias("_nid"))
    ev = events.join(created, F.col("id_empleado") == F.col("_nid"), "left")
    is_create, is_edit = F.col("accion") == "crear", F.col("accion") == "editar"
    known = F.col("_known") | F.coalesce(F.col("_made") < F.col("seq"), F.lit(False))
    settled = (
        F.when(F.col("accion") == "eliminar", F.when(known, DEACTIVATED).otherwise(UNKNOWN_ID))
        .when(is_edit & ~known, UNKNOWN_ID)
        .when(~F.col("valido"), INVALID)
    )
    target = (
        F.when(is_create, _holder("n", "seq")).when(F.col("_known"), _holder("e", "id_empleado")).otherwise(_holder("n", "_made"))
    )
    ev = ev.select("seq", "accion", target.alias("_target"), "_code", "_dpi", "_pos_bad", settled.alias("_settled")).checkpoint()
    decided = [ev.filter(F.col("_settled").isNotNull()).select("seq", F.col("_settled").alias("resultado"))]
    pending = ev.filter(F.col("_settled").isNull()).drop("_settled")
    state = _concerned(state, pending).checkpoint()
    while not pending.isEmpty():
        state, pending, now = _round(state, pending)
        if now.isEmpty():
            raise RuntimeError("employee maintenance made no progress in a round")
        decided.append(now)
    return reduce(DataFrame.unionByName, decided).checkpoint()


def maintenance_decisions(
    requests: DataFrame, empleados: DataFrame, puestos: DataFrame, next_id_base: int | None = None
) -> DataFrame:
    """Every distinct request with its normalized fields, its ``resultado`` and the employee it is about.

    ``id_empleado`` of an accepted creation is the new employee's id, above the current
    maximum and in arrival order; of a refused one it is NULL.
    """
    spark = requests.sparkSession
    checkpoint_dir(spark)
    if next_id_base is None:
        next_id_base = empleados.agg(F.max("id_empleado")).first()[0] or 0
    events = _events(requests, empleados, puestos).checkpoint()
    state = empleados.select(
        _holder("e", "id_empleado").alias("_holder"), fold("codigo_empleado").alias("_code"), fold("dpi").alias("_dpi")
    ).checkpoint()
    named = events.where(~F.col("_known") & (F.col("accion") != "crear") & (F.col("id_empleado") > next_id_base))
    named = named.select(F.col("id_empleado").alias("_new_id")).distinct()
    new_ids = spark.createDataFrame([], NEW_IDS)
    while True:
        decided = _decide(events, state, new_ids)
        assumed = new_ids.join(named, "_new_id", "left_semi").select("_new_id", "seq")
        created = decided.where(F.col("resultado") == CREATED).select("seq")
        new_ids = consecutive_ids(created, [F.col("seq")], next_id_base, "_new_id").select("seq", "_new_id")
        found = new_ids.join(named, "_new_id", "left_semi").select("_new_id", "seq")
        if found.exceptAll(assumed).isEmpty() and assumed.exceptAll(found).isEmpty():
            break
    final_id = F.when(F.col("accion") == "crear", F.col("_new_id")).otherwise(F.col("id_empleado"))
    return events.join(decided, "seq").join(new_ids, "seq", "left").select(
        "seq", "accion", final_id.alias("id_empleado"), "submitted_at", *FORM_FIELDS, "resultado"
    )


def _round(state: DataFrame, pending: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decide every decidable request; return the new state, the requests
    still pending and the decisions ``(seq, resultado)``."""
    # One row per key value: how many employees hold it and, when one does,
    # which (dirty tables can repeat a code up to case or trailing spaces).
    code_holder = state.groupBy("_code").agg(
        F.count(F.lit(1)).alias("_code_n"), F.min("_holder").alias("_code_holder")
    )
    dpi_holder = state.groupBy("_dpi").agg(
        F.count(F.lit(1)).alias("_dpi_n"), F.min("_holder").alias("_dpi_holder")
    )
    target_now = state.select(
        F.col("_holder").alias("_target"), F.lit(True).alias("_present"),
        F.col("_code").alias("_old_code"), F.col("_dpi").alias("_old_dpi"),
    )
    p = (
        pending.join(target_now, "_target", "left")
        .join(code_holder, "_code", "left")
        .join(dpi_holder, "_dpi", "left")
    )
    is_edit = F.col("accion") == "editar"

    # Requests refused at once: the code is held by another employee with no
    # undecided earlier edit, so it stays held until the request's turn. An edit
    # needs its employee first: one still to be created may yet be refused.
    first_edit = pending.filter(is_edit).groupBy(F.col("_target").alias("_code_holder")).agg(
        F.min("seq").alias("_first_edit")
    )
    awaited = pending.filter(F.col("accion") == "crear").select("_target", F.lit(True).alias("_awaited"))
    p = p.join(first_edit, "_code_holder", "left").join(awaited, "_target", "left")
    never_created = is_edit & F.col("_present").isNull() & F.col("_awaited").isNull()
    eager = never_created | F.coalesce(
        (~is_edit | F.col("_present"))
        & (F.col("_code_n") == 1)
        & (F.col("_code_holder") != F.col("_target"))
        & (F.col("_first_edit").isNull() | (F.col("_first_edit") > F.col("seq"))),
        F.lit(False),
    )

    # Edits accepted at once: they keep the code and dpi that their employee alone holds,
    # and so does every undecided edit of the employee before them that is not refused at once.
    keeps = F.coalesce(
        is_edit & (F.col("_code") == F.col("_old_code")) & (F.col("_dpi") == F.col("_old_dpi"))
        & (F.col("_code_n") == 1) & (F.col("_dpi_n") == 1),
        F.lit(False),
    )
    p = p.withColumn("_keeps", keeps)
    p = p.withColumn("_eager", eager)
    first_move = p.filter(~F.col("_keeps") & ~F.col("_eager")).groupBy("_target").agg(F.min("seq").alias("_first_move"))
    p = p.join(first_move, "_target", "left").withColumn(
        "_keeps", F.col("_keeps") & F.coalesce(F.col("seq") < F.col("_first_move"), F.lit(True))
    ).checkpoint()

    touched = p.filter(~F.col("_eager") & ~F.col("_keeps")).select(
        "seq",
        F.explode(
            F.array_compact(
                F.array(
                    F.concat(F.lit("c|"), F.col("_code")),
                    F.concat(F.lit("d|"), F.col("_dpi")),
                    F.concat(F.lit("i|"), F.col("_target")),
                    F.when(is_edit, F.concat(F.lit("c|"), F.col("_old_code"))),
                    F.when(is_edit, F.concat(F.lit("d|"), F.col("_old_dpi"))),
                )
            )
        ).alias("_key"),
    )
    first_on_key = touched.groupBy("_key").agg(F.min("seq").alias("_min"))
    ready = (
        touched.join(first_on_key, "_key")
        .groupBy("seq")
        .agg(F.bool_and(F.col("_min") == F.col("seq")).alias("_ready"))
        .filter("_ready")
        .select("seq")
    )
    code_clash = F.coalesce(F.col("_code_n") > 1, F.lit(False)) | (
        F.col("_code_holder").isNotNull() & (F.col("_code_holder") != F.col("_target"))
    )
    dpi_clash = F.coalesce(F.col("_dpi_n") > 1, F.lit(False)) | (
        F.col("_dpi_holder").isNotNull() & (F.col("_dpi_holder") != F.col("_target"))
    )
    verdict = (
        F.when(is_edit & F.col("_present").isNull(), UNKNOWN_ID)  # its creation was refused
        .when(code_clash, DUPLICATE_CODE)
        .when(dpi_clash, DUPLICATE_DPI)
        .when(F.col("_pos_bad"), UNKNOWN_POSITION)
        .when(F.col("accion") == "crear", CREATED)
        .otherwise(UPDATED)
    )
    now = p.join(ready, "seq", "left_semi").unionByName(p.filter("_keeps")).withColumn("resultado", verdict)
    refusal = F.when(is_edit & F.col("_present").isNull(), UNKNOWN_ID).otherwise(DUPLICATE_CODE)
    eager_rows = p.filter("_eager").withColumn("resultado", refusal)
    decided = now.unionByName(eager_rows).select(
        "seq", "_target", "_code", "_dpi", "_keeps", "resultado"
    ).checkpoint(eager=True)

    applied = decided.filter(~F.col("_keeps") & F.col("resultado").isin(CREATED, UPDATED)).select(
        F.col("_target").alias("_holder"), "_code", "_dpi"
    )
    new_state = state.join(applied.select("_holder"), "_holder", "left_anti").unionByName(applied).checkpoint(
        eager=True
    )
    still = pending.join(decided.select("seq"), "seq", "left_anti").checkpoint(eager=True)
    return new_state, still, decided.select("seq", "resultado")


def _last_changes(edits: DataFrame, before: DataFrame) -> DataFrame:
    """Per edited employee the last values, and when and by which request they last changed.

    Values last changed at the first edit after the last one that left other values.
    These are plain aggregates, so an employee with many edits is not one task's work.
    """
    last = edits.groupBy("id_empleado").agg(F.max_by("_v", "seq").alias("_last"))
    first = F.lit(-(1 << 62)).alias("seq")  # the values before all edits
    values = edits.select("id_empleado", "seq", "_v").unionByName(before.select("id_empleado", first, "_v"))
    other = values.join(last, "id_empleado").where(~F.col("_v").eqNullSafe(F.col("_last")))
    other = other.groupBy("id_empleado").agg(F.max("seq").alias("_other"))
    changed = edits.join(other, "id_empleado").where(F.col("seq") > F.col("_other")).groupBy("id_empleado").agg(
        F.min("seq").alias("_edit_seq"), F.min_by("submitted_at", "seq").alias("_edit_ts")
    )
    return last.join(changed, "id_empleado", "left")


def employee_maintenance(
    requests: DataFrame, empleados: DataFrame, puestos: DataFrame, next_id_base: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """The employee table after every request, and the decisions.

    Creations get ids above the current maximum in arrival order, status
    ``activo``, no exit date or photo, and creation and modification times
    of their submission. An accepted edit overwrites the 19 form fields and
    keeps status, exit date, photo and creation time; a deactivation sets
    ``inactivo``. ``fecha_modificacion`` takes the submission time of the
    last request that really changed a value of the employee. Requests may edit or
    deactivate employees that the same feed created.
    """
    decisions = maintenance_decisions(requests, empleados, puestos, next_id_base).checkpoint()
    people = empleados.select(*EMPLEADOS_COLUMNS).unionByName(created_employee_rows(decisions))
    edits = decisions.filter(F.col("resultado") == UPDATED).select(
        "id_empleado", "seq", "submitted_at", F.struct(*FORM_FIELDS).alias("_v")
    )
    edited = _last_changes(edits, people.select("id_empleado", F.struct(*FORM_FIELDS).alias("_v")))
    offs = decisions.filter(F.col("resultado") == DEACTIVATED).groupBy("id_empleado").agg(
        F.min_by("submitted_at", "seq").alias("_off_ts"), F.min("seq").alias("_off_seq")
    )
    j = people.join(edited, "id_empleado", "left").join(offs, "id_empleado", "left")
    off_seq = F.when(~F.col("estado").eqNullSafe(F.lit("inactivo")), F.col("_off_seq"))
    last_change = (
        F.when(F.col("_edit_seq").isNull() & off_seq.isNull(), F.col("fecha_modificacion"))
        .when(off_seq.isNull() | (F.col("_edit_seq") > off_seq), F.col("_edit_ts"))
        .otherwise(F.col("_off_ts"))
    )
    values = {c: F.when(F.col("_last").isNotNull(), F.col(f"_last.{c}")).otherwise(F.col(c)) for c in FORM_FIELDS}
    values["estado"] = F.when(F.col("_off_seq").isNotNull(), F.lit("inactivo")).otherwise(F.col("estado"))
    values["fecha_modificacion"] = last_change
    table_after = j.select(*(values.get(c, F.col(c)).alias(c) for c in EMPLEADOS_COLUMNS))
    return table_after, decisions.select("seq", "accion", "id_empleado", "resultado")
