"""Helpers for inspecting query plans and temporarily overriding Spark configuration."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame, SparkSession


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def configured(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
