"""The authentication procedure over a table of login attempts.

Attempts ``(seq, username, credential_ok, ts, ip_address)`` are matched to
accounts by username (case, accents and trailing spaces ignored) and labelled,
per account in ``seq`` order, with the first outcome that holds:

- ``Usuario no encontrado``: no account matches (or the name is NULL);
- ``error``: several accounts match;
- ``Usuario inactivo``: the account's status is not ``activo``;
- ``Usuario bloqueado``: the account is locked, stored or by an earlier attempt;
- ``Contraseña incorrecta``: the failure counter rises by one and the account
  locks when it reaches ``lock_after``;
- ``Login exitoso``: the counter returns to 0.

Only the last two change state, and nothing ever unlocks an account.

The lockout is a sequential rule, but it reduces to running counts, so it runs
as a parallel prefix scan rather than a per-account loop: with ``s`` the number
of successes so far and ``f`` the failures so far, the counter after a failure
is ``f`` minus the failures seen at the last success (plus the stored counter
while there has been no success). The account locks at its first failure whose
counter reaches ``lock_after``; every later attempt is locked out.

Scale notes: one busy shared account can hold a large share of all attempts.
The scan therefore never puts one name in one task: attempts are cut into
chunks of at most ``chunk`` consecutive sequence numbers, and the feed is
shuffled by name and chunk. A first pass over three columns sums up each chunk
in one row. Accounts are matched to these rows, and running totals over them
give the counter with which each chunk starts and where its account locks. A
second pass over the feed joins that row to the chunk and labels its attempts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantilla.functions.text import fold

NOT_FOUND = "Usuario no encontrado"
AMBIGUOUS = "error"
INACTIVE = "Usuario inactivo"
LOCKED = "Usuario bloqueado"
WRONG_PASSWORD = "Contraseña incorrecta"
SUCCESS = "Login exitoso"

LOCK_AFTER = 4
CHUNK = 1 << 16


def accounts_by_name(usuarios: DataFrame) -> DataFrame:
    """One row per folded username: how many accounts carry it and, when
    exactly one does, that account's id, status, counter and lock flag."""
    return usuarios.groupBy(fold("username").alias("_name")).agg(
        F.count(F.lit(1)).alias("_matches"),
        F.first("id_usuario").alias("_id"),
        F.first("estado").alias("_estado"),
        F.first("intentos_fallidos").alias("_stored_count"),
        F.first("bloqueado").alias("_stored_lock"),
    )


def _in_chunks(attempts: DataFrame, chunk: int) -> DataFrame:
    """Distinct attempts with their folded name, chunk and running counts within the chunk.

    The feed may deliver an attempt twice (same ``seq``, same row); one is kept.
    ``_fails`` counts the failures since the last success, ``_fresh`` says that the
    chunk had no success yet. One shuffle serves all steps.
    """
    number = F.floor(F.col("seq") / F.lit(chunk)).cast("long")
    keys = ["_name", "_chunk"]
    rows = attempts.withColumn("_name", fold("username")).withColumn("_chunk", number).repartition(*keys)
    rows = rows.dropDuplicates([*keys, "seq"]).withColumn("_ok", F.coalesce(F.col("credential_ok"), F.lit(False)))
    so_far = Window.partitionBy(*keys).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_all_fails", F.count(F.when(~F.col("_ok"), 1)).over(so_far))
    rows = rows.withColumn("_at_success", F.max(F.when(F.col("_ok"), F.col("_all_fails"))).over(so_far))
    return rows.withColumn("_fresh", F.col("_at_success").isNull()).withColumn(
        "_fails", F.col("_all_fails") - F.coalesce(F.col("_at_success"), F.lit(0))
    )


def _chunk_states(rows: DataFrame, usuarios: DataFrame, lock_after: int) -> DataFrame:
    """One row per name and chunk: the account, the counter ``_start`` before the chunk, and
    where (``_lock_seq``) and with what counter (``_lock_count``) the account locks, if it does.

    A chunk that starts with counter ``c`` locks at its failure number ``lock_after - c``
    (at the first if that is less) when no success comes before it, else where
    ``lock_after`` failures follow a success.
    """
    failed = ~F.col("_ok")
    leading = [F.min(F.when(failed & F.col("_fresh") & (F.col("_fails") == n), F.col("seq"))) for n in range(1, lock_after + 1)]
    chunks = rows.groupBy("_name", "_chunk").agg(
        F.max_by("_fails", "seq").alias("_tail"),
        F.bool_and("_fresh").alias("_no_success"),
        F.array(*leading).alias("_leading"),
        F.min(F.when(failed & ~F.col("_fresh") & (F.col("_fails") >= lock_after), F.col("seq"))).alias("_inner"),
    )
    chunks = chunks.join(accounts_by_name(usuarios), "_name", "left")
    before = Window.partitionBy("_name").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    # Tails add up from the last chunk with a success on; the stored counter counts until there is one.
    chunks = chunks.withColumn("_sum", F.coalesce(F.sum("_tail").over(before), F.lit(0)))
    chunks = chunks.withColumn("_reset", F.max(F.when(~F.col("_no_success"), F.col("_sum"))).over(before))
    stored = F.coalesce(F.col("_stored_count"), F.lit(0))
    chunks = chunks.withColumn("_start", F.col("_sum") - F.coalesce(F.col("_reset"), -stored))
    needed = F.greatest(F.lit(lock_after) - F.col("_start"), F.lit(1)).cast("int")
    early = F.when(needed <= lock_after, F.get("_leading", needed - 1))
    lock = F.when(early.isNotNull(), F.struct(early.alias("seq"), (F.col("_start") + needed).alias("n"))).when(
        F.col("_inner").isNotNull(), F.struct(F.col("_inner").alias("seq"), F.lit(lock_after).cast("long").alias("n"))
    )
    first = F.min(lock).over(Window.partitionBy("_name"))
    return chunks.withColumn("_lock", first).select(
        "_name", "_chunk", "_matches", "_id", "_estado", "_stored_count", "_stored_lock", "_start",
        F.col("_lock.seq").alias("_lock_seq"), F.col("_lock.n").alias("_lock_count"),
    )


def classify_attempts(
    attempts: DataFrame, usuarios: DataFrame, lock_after: int = LOCK_AFTER, chunk: int = CHUNK
) -> DataFrame:
    """Every distinct attempt with its label and the account state after it.

    Columns: seq, username, credential_ok, ts, ip_address, id_usuario,
    resultado, intentos_fallidos, bloqueado.
    """
    narrow = _in_chunks(attempts.select("seq", "username", "credential_ok"), chunk)
    states = _chunk_states(narrow, usuarios, lock_after)
    columns = ["seq", "username", "credential_ok", "ts", "ip_address"]
    rows = _in_chunks(attempts.select(*columns), chunk).join(states, ["_name", "_chunk"], "left")

    matches = F.coalesce(F.col("_matches"), F.lit(0))
    stored_count = F.coalesce(F.col("_stored_count"), F.lit(0))
    stored_lock = F.coalesce(F.col("_stored_lock"), F.lit(False))
    fixed = (
        F.when(matches == 0, F.lit(NOT_FOUND))
        .when(matches > 1, F.lit(AMBIGUOUS))
        .when(F.col("_estado").isNull() | (F.col("_estado") != "activo"), F.lit(INACTIVE))
        .when(stored_lock, F.lit(LOCKED))
    )
    locked = F.coalesce(F.col("seq") >= F.col("_lock_seq"), F.lit(False))
    after_lock = F.coalesce(F.col("seq") > F.col("_lock_seq"), F.lit(False))
    label = F.when(after_lock, LOCKED).when(F.col("_ok"), SUCCESS).otherwise(WRONG_PASSWORD)
    counter = (
        F.when(F.col("_fixed").isNotNull(), stored_count)
        .when(after_lock, F.col("_lock_count"))
        .when(F.col("_ok"), 0)
        .otherwise(F.col("_fails") + F.when(F.col("_fresh"), F.col("_start")).otherwise(0))
    )
    one = matches == 1
    return rows.withColumn("_fixed", fixed).select(
        *columns,
        F.when(one, F.col("_id")).alias("id_usuario"),
        F.coalesce(F.col("_fixed"), label).alias("resultado"),
        F.when(one, counter).cast("int").alias("intentos_fallidos"),
        F.when(one, F.when(F.col("_fixed").isNotNull(), stored_lock).otherwise(locked)).alias("bloqueado"),
    )


def classify_login_attempts(
    attempts: DataFrame, usuarios: DataFrame, lock_after: int = LOCK_AFTER
) -> DataFrame:
    return classify_attempts(attempts, usuarios, lock_after).select(
        "seq", "username", "id_usuario", "resultado", "intentos_fallidos", "bloqueado"
    )


def account_changes(classified: DataFrame) -> DataFrame:
    """Per account with a state-changing attempt: counter and lock after the
    last one, last successful login and whether any login succeeded.

    ``max_by`` and ``max`` aggregate partially before the shuffle, so a busy
    account costs one row per task.
    """
    changing = classified.filter(F.col("resultado").isin(WRONG_PASSWORD, SUCCESS))
    ok = F.col("resultado") == SUCCESS
    return changing.groupBy("id_usuario").agg(
        F.max_by(F.struct("intentos_fallidos", "bloqueado"), "seq").alias("_after"),
        F.max_by(F.when(ok, F.col("ts")), F.when(ok, F.col("seq"))).alias("_last_login"),
        F.max(ok).alias("_any_success"),
        F.max("ts").alias("_last_change"),
    )


def apply_login_attempts(usuarios: DataFrame, classified: DataFrame) -> DataFrame:
    """Final counter, lock flag, last login and first-login flag of every account."""
    return _accounts_after(usuarios, classified).select(
        "id_usuario", "intentos_fallidos", "bloqueado", "fecha_ultimo_login", "primer_login"
    )


def _accounts_after(usuarios: DataFrame, classified: DataFrame) -> DataFrame:
    changes = account_changes(classified)
    j = usuarios.join(changes, "id_usuario", "left")
    changed = F.col("_after").isNotNull()
    values = {
        "intentos_fallidos": F.when(changed, F.col("_after.intentos_fallidos")).otherwise(F.col("intentos_fallidos")),
        "bloqueado": F.when(changed, F.col("_after.bloqueado")).otherwise(F.col("bloqueado")),
        "fecha_ultimo_login": F.coalesce(F.col("_last_login"), F.col("fecha_ultimo_login")),
        "primer_login": F.when(F.coalesce(F.col("_any_success"), F.lit(False)), F.lit(False)).otherwise(
            F.col("primer_login")
        ),
    }
    differs = F.lit(False)
    for name, value in values.items():
        differs = differs | ~value.eqNullSafe(F.col(name))
    values["fecha_modificacion"] = F.when(changed & differs, F.col("_last_change")).otherwise(
        F.col("fecha_modificacion")
    )
    return j.select(*[values.get(c, F.col(c)).alias(c) for c in usuarios.columns])


def accounts_after_attempts(usuarios: DataFrame, classified: DataFrame) -> DataFrame:
    """Every account with all columns after the attempts; ``fecha_modificacion``
    moves to the last state-changing attempt when a value changed."""
    return _accounts_after(usuarios, classified)


def login_sessions(classified: DataFrame) -> DataFrame:
    """One active session per successful login; the token is a random UUID
    (seeded per task, so a retried task produces the same tokens)."""
    return classified.filter(F.col("resultado") == SUCCESS).select(
        "seq",
        "id_usuario",
        F.expr("uuid()").alias("token_sesion"),
        "ip_address",
        F.col("ts").alias("fecha_inicio"),
        F.lit(True).alias("activa"),
    )


def login_audit_rows(classified: DataFrame) -> DataFrame:
    """Activity-log rows of the authentication procedure: one per failed and
    per successful password check."""
    failed = F.col("resultado") == WRONG_PASSWORD
    return classified.filter(F.col("resultado").isin(WRONG_PASSWORD, SUCCESS)).select(
        F.lit("login_attempts").alias("origen"),
        "seq",
        "id_usuario",
        F.when(failed, "LOGIN_FALLIDO").otherwise("LOGIN_EXITOSO").alias("accion"),
        F.lit("autenticacion").alias("modulo"),
        F.when(failed, "Intento de login fallido").otherwise("Login exitoso").alias("detalle"),
        "ip_address",
        F.col("ts").alias("fecha_accion"),
    )


def failures_by_ip(classified: DataFrame) -> DataFrame:
    """Wrong-password attempts per source address (NULL is its own group)."""
    return (
        classified.filter(F.col("resultado") == WRONG_PASSWORD)
        .groupBy("ip_address")
        .agg(
            F.count(F.lit(1)).alias("fallos"),
            F.count_distinct("id_usuario").alias("cuentas"),
            F.min("ts").alias("primero"),
            F.max("ts").alias("ultimo"),
        )
    )


def approx_distinct_usernames_by_ip(attempts: DataFrame) -> DataFrame:
    """Distinct login names (raw text) tried from each address.

    Nearly all addresses try one or two names, so an exact count costs less than
    a sketch for each. Names are made distinct first, which splits a busy address
    over many tasks.
    """
    return (
        attempts.filter(F.col("ip_address").isNotNull())
        .select("ip_address", "username")
        .distinct()
        .groupBy("ip_address")
        .agg(F.count("username").cast("double").alias("usuarios_aprox"))
    )
