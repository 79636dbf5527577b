"""Intermediate tables that cut lineage.

They go to the shared folder that the session names in ``spark.checkpoint.dir``
(see ``vitrina.sources.files.work_root``), one new folder per table, so a lost
executor repeats at most the step that reads them, and no run touches the
tables of another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from vitrina.sources.files import work_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and read it back."""
    spark = df.sparkSession
    path = f"{work_root(spark)}/vitrina-corpus/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
