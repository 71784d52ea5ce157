"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from plantilla.session import shared_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps read the files instead of computing the rows again, and a lost
    executor costs only the tasks it was running.
    """
    path = f"{shared_folder(df.sparkSession)}/llm-tables/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
