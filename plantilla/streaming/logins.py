"""Failed-login counters and locks as a Structured Streaming job.

Attempts are read as a stream, and each micro-batch is classified with the batch
lockout scan (``plantilla.operators.logins``) against the accounts as the batch before
left them:

- accounts are kept in buckets by a hash of the login name. A batch reads the buckets of
  the names it brings and rewrites those in which an account changed; attempts on names
  that do not exist rewrite nothing;
- counters and locks carry from batch to batch with no time limit, because locks never
  expire;
- each account remembers the highest ``seq`` applied to it (``_last_seq``); attempts at
  or below it are replays and change nothing;
- a batch writes its sessions and audit rows first and the accounts' next version last,
  so a batch that is stopped is applied once after the restart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantilla.functions.text import fold
from plantilla.operators import logins as ops
from plantilla.schema import table
from plantilla.session import checkpoint_dir
from plantilla.sources.parts import PartedTable
from plantilla.sources.snapshots import read_log, write_snapshot
from plantilla.streaming.batches import apply_stream

STATE = "usuarios_stream"
SESSIONS = "sesiones_stream"
AUDIT = "log_actividades_stream"
STATE_COLUMNS = ["id_usuario", "intentos_fallidos", "bloqueado", "fecha_ultimo_login", "primer_login"]
# What an attempt needs of an account, and what it changes.
ACCOUNT_COLUMNS = [*STATE_COLUMNS, "username", "estado", "fecha_modificacion"]
BUCKET = "_bucket"
BUCKETS = 64


def account_table(spark: SparkSession, root: str) -> PartedTable:
    spec = table("usuarios")
    struct = StructType()
    for c in ACCOUNT_COLUMNS:
        struct = struct.add(c, spec.type_of(c))
    return PartedTable(spark, root, STATE, struct.add("_last_seq", "long"), BUCKET, "id_usuario")


def bucket_of(username: Column | str) -> Column:
    """Names that are compared as equal share a bucket."""
    return F.pmod(F.xxhash64(fold(username)), F.lit(BUCKETS)).cast("int")


def apply_batch(attempts: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Classify one micro-batch against the current account state.

    Returns the classified attempts and the accounts that they changed.
    """
    last = state.where("_last_seq IS NOT NULL").groupBy(fold("username").alias("_name")).agg(F.max("_last_seq").alias("_hw"))
    fresh = (
        attempts.withColumn("_name", fold("username"))
        .join(last, "_name", "left")
        .filter(F.col("_hw").isNull() | (F.col("seq") > F.col("_hw")))
        .drop("_name", "_hw")
    )
    accounts = state.drop("_last_seq")
    classified = ops.classify_attempts(fresh, accounts).checkpoint()
    applied = classified.filter(F.col("id_usuario").isNotNull()).groupBy("id_usuario").agg(F.max("seq").alias("_last_seq"))
    return classified, ops.accounts_after_attempts(accounts, classified).join(applied, "id_usuario")


def stream_login_lockout(
    spark: SparkSession,
    source: str,
    root: str,
    usuarios: DataFrame,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the lockout stream over every attempt available at ``source`` and
    return the account state ``(id_usuario, intentos_fallidos, bloqueado,
    fecha_ultimo_login, primer_login)`` after them."""
    state = account_table(spark, root)
    if not state.versions():
        first = usuarios.select(*ACCOUNT_COLUMNS, F.lit(None).cast("long").alias("_last_seq"), bucket_of("username").alias(BUCKET))
        state.write(first, 0)
    reader = spark.readStream.schema(table("login_attempts").struct)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def process(batch: DataFrame, base: int, version: int) -> None:
        checkpoint_dir(spark)
        named = {r[0] for r in batch.select(bucket_of("username")).distinct().collect()}  # at most BUCKETS
        accounts = state.read(base, named)
        classified, changed = apply_batch(batch, accounts)
        write_snapshot(ops.login_sessions(classified), root, SESSIONS, version=version)
        write_snapshot(ops.login_audit_rows(classified), root, AUDIT, version=version)
        changed = changed.checkpoint()
        touched = {r[0] for r in changed.select(bucket_of("username")).distinct().collect()}
        stay = accounts.where(bucket_of("username").isin(touched)).join(changed, "id_usuario", "left_anti")
        state.write(stay.unionByName(changed).withColumn(BUCKET, bucket_of("username")), version, base)

    apply_stream(reader.parquet(source), state, checkpoint, process)
    return current_accounts(spark, root)


def current_accounts(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    return account_table(spark, root).read(version).select(*STATE_COLUMNS)


def stream_sessions(spark: SparkSession, root: str) -> DataFrame:
    """One session for each successful login of all batches."""
    return read_log(spark, root, SESSIONS, account_table(spark, root).versions()[-1])
