"""Reading the workforce tables with their declared column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.schema import table


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    return f"{location.rstrip('/')}/{name}.{fmt}"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared columns of ``name``, in declared order.

    Columns of another type are converted with ``try_cast`` (unreadable values
    become NULL rather than failing the job); absent columns are NULL.
    """
    spec = table(name)
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for col_name, dtype in spec.columns:
        if col_name not in present:
            cols.append(F.lit(None).cast(dtype).alias(col_name))
        elif present[col_name] == dtype:
            cols.append(F.col(col_name))
        else:
            cols.append(F.col(col_name).try_cast(dtype).alias(col_name))
    return df.select(cols)


def scan_table(
    spark: SparkSession,
    name: str,
    location: str,
    fmt: str = "parquet",
    path: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read table ``name`` from ``location`` with its declared types.

    ``fmt`` is ``parquet`` (default), ``orc``, ``csv``, ``json`` or ``jdbc``.
    File formats read ``<location>/<name>.<fmt>`` unless ``path`` is given;
    text formats are read with the declared schema, never inferred. For
    ``jdbc``, ``location`` is the JDBC URL and ``options`` carries the
    driver, user and password.
    """
    spec = table(name)
    options = dict(options or {})
    if fmt == "jdbc":
        df = spark.read.format("jdbc").options(url=location, dbtable=name, **options).load()
    elif fmt in ("csv", "json"):
        reader = spark.read.format(fmt).schema(spec.struct).options(**options)
        if fmt == "csv":
            reader = reader.option("header", options.get("header", "true"))
        df = reader.load(path or table_path(location, name, fmt))
    else:
        df = spark.read.format(fmt).options(**options).load(path or table_path(location, name, fmt))
    return conform(df, name)


class Tables:
    """Lazy access to every table under one location: ``Tables(spark, loc).empleados``."""

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet"):
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}

    def replaced(self, **frames: DataFrame) -> Tables:
        """The same tables, with some of them as a job left them."""
        after = Tables(self.spark, self.location, self.fmt)
        after._frames = self._frames | frames
        return after

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = scan_table(self.spark, name, self.location, self.fmt)
        return self._frames[name]
