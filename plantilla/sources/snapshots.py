"""Table versions: every insert, update or upsert writes a new version.

Parquet files cannot be updated in place, and a path must never be
overwritten while it is being read. A table therefore lives under
``<root>/<name>/v=<n>/``; a version counts once Spark's commit marker
(``_SUCCESS``) is there, and readers take the highest committed version.
Writing is atomic per version because the marker is written last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantilla.sources.tables import conform

_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def file_state(spark: SparkSession, path: str) -> str | None:
    """Length and modification time when ``path`` is one file, else None."""
    fs, p = _fs(spark, path)
    status = fs.getFileStatus(p)
    return f"{status.getLen()}-{status.getModificationTime()}" if status.isFile() else None


def committed_versions(spark: SparkSession, root: str, name: str) -> list[int]:
    fs, base = _fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(base):
        return []
    versions = []
    for status in fs.listStatus(base):
        leaf = status.getPath().getName()
        if status.isDirectory() and leaf.startswith("v=") and leaf[2:].isdigit():
            if fs.exists(status.getPath().suffix(f"/{_MARKER}")):
                versions.append(int(leaf[2:]))
    return sorted(versions)


def latest_version(spark: SparkSession, root: str, name: str) -> int | None:
    versions = committed_versions(spark, root, name)
    return versions[-1] if versions else None


def version_path(root: str, name: str, version: int) -> str:
    return f"{root.rstrip('/')}/{name}/v={version}"


def claim_version(spark: SparkSession, root: str, name: str) -> int:
    """A version number above all committed ones that no other writer holds."""
    latest = latest_version(spark, root, name)
    version = 0 if latest is None else latest + 1
    while True:
        fs, claim = _fs(spark, f"{root.rstrip('/')}/{name}/_claim-{version}")
        if fs.createNewFile(claim):
            return version
        version += 1


def write_snapshot(
    df: DataFrame,
    root: str,
    name: str,
    version: int | None = None,
    partition_by: list[str] | None = None,
    schema_name: str | None = None,
) -> str:
    """Write ``df`` as a new version of table ``name`` and return its path.

    ``version`` defaults to the next number, claimed so that two writers never
    share one; read back the returned path to see exactly these rows. A caller
    that needs idempotent retries (a streaming batch) passes its own number,
    and rewriting the same number replaces that version's files only.
    ``schema_name`` conforms the columns to a registered table first.
    """
    spark = df.sparkSession
    if version is None:
        version = claim_version(spark, root, name)
    if schema_name:
        df = conform(df, schema_name)
    path = version_path(root, name, version)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_snapshot(spark: SparkSession, root: str, name: str, version: int | None = None) -> DataFrame:
    """Read a committed version (the latest by default)."""
    if version is None:
        version = latest_version(spark, root, name)
        if version is None:
            raise FileNotFoundError(f"no committed version of {name!r} under {root}")
    return spark.read.parquet(version_path(root, name, version))


def read_log(spark: SparkSession, root: str, name: str, last: int | None = None) -> DataFrame:
    """All rows of a table that only grows: each of its versions, up to ``last``, holds the rows one job added."""
    versions = [v for v in committed_versions(spark, root, name) if last is None or v <= last]
    if not versions:
        raise FileNotFoundError(f"no committed version of {name!r} under {root}")
    return spark.read.parquet(*(version_path(root, name, v) for v in versions))
