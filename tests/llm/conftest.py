import pytest
from pyspark.sql import types as T

DOCUMENT = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
])


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text[, lang, source]) rows made up for a test."""

    def build(*rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "en", r[3] if len(r) > 3 else "s", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENT)

    return build


@pytest.fixture
def as_folder(scratch):
    """Write tables into a new data folder and return its path."""

    def write(**tables):
        for name, df in tables.items():
            df.write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write
