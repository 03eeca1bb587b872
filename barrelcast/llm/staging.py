"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from barrelcast.session import checkpoint_root


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps read the stored rows, so a lost executor costs a re-read and not a
    recomputation, and the plan behind ``df`` doesn't run twice.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/barrelcast/staged/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
