"""CSV and Parquet sources and sinks, and the storage layout of written tables.

Written tables live under one work root taken from the session: the shared
folder named by ``spark.checkpoint.dir``. Only a local session may leave that
unset; its tables then go to a folder under the SQL warehouse.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Stands for an empty field while a CSV file is read, so that a pair of quotes stays empty text.
NO_VALUE = "\0"


def read_csv(spark: SparkSession, path: str, schema: StructType | str, columns: list[str] | None = None) -> DataFrame:
    """Typed scan of a headed CSV file, or of a folder of them, that changes no value.

    An empty field is NULL and a pair of quotes is empty text; words such as ``NA`` stay text. Quotes are escaped by
    doubling them. A value that doesn't fit its column's type fails the query. Files are split over tasks unless quoted
    text holds line breaks, which leaves an odd number of quotes on a line; then a task reads a whole file.
    ``columns`` optionally keeps a subset.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    has_breaks = not spark.read.text(path).where(quotes % 2 == 1).isEmpty()
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", NO_VALUE)
        .option("emptyValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .option("multiLine", has_breaks)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return df.select(*columns) if columns else df


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite a stage output as Parquet or headed CSV.

    The output committer publishes the folder whole, with a ``_SUCCESS`` marker,
    or not at all.
    """
    writer = df.write.mode("overwrite")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def decimal_comma(col: str, scale: int) -> F.Column:
    """A number as text with a decimal comma (0.5 becomes '0,5'); NULL stays NULL."""
    as_text = F.regexp_replace(F.format_number(F.col(col).cast("double"), scale), ",", "")
    trimmed = F.regexp_replace(F.regexp_replace(as_text, r"0+$", ""), r"\.$", "")
    return F.translate(F.when(F.col(col).isNotNull(), trimmed), ".", ",")


def write_metrics_csv(metrics: DataFrame, path: str, scale: int = 5) -> None:
    """Write a leaderboard as one CSV file with decimal commas and quoted numbers.

    The field delimiter is also a comma, so every number is quoted.
    """
    cols = []
    for field in metrics.schema.fields:
        if field.dataType.typeName() in ("double", "float", "decimal"):
            cols.append(decimal_comma(field.name, scale).alias(field.name))
        else:
            cols.append(F.col(field.name).cast("string").alias(field.name))
    (
        metrics.select(*cols)
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .csv(path)
    )


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints, the same for every call and session.

    It is the folder named by ``spark.checkpoint.dir``. Without that setting a
    local session uses a folder under its SQL warehouse; on a cluster, where
    executors may not share the warehouse's disk, the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_vitrina_checkpoints"


RUN_NAME_CONF = "vitrina.runName"


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Per-input output folder under the work root, stable across reruns.

    Setting ``vitrina.runName`` on the session gives a run its own folder, so
    stored stages and stream checkpoints of other runs are not reused.
    """
    place = qualified(spark, data_dir)
    name = place.rpartition("/")[2] or "data"
    tag = hashlib.sha1(place.encode()).hexdigest()[:10]
    run = spark.conf.get(RUN_NAME_CONF, "") or ""
    run_dir = f"runs/{run}/" if run else ""
    return f"{work_root(spark)}/vitrina/{run_dir}{name}-{tag}"


def run_folder(spark: SparkSession, data_dir: str, job: str) -> str:
    """A new folder for the tables of one run of ``job``, so results of earlier runs stay readable."""
    return f"{dataset_root(spark, data_dir)}/{job}/{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and host, wherever the session was started."""
    fs, p = _fs_path(spark, path)
    return fs.makeQualified(p).toString().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A written table is complete when its committer left ``_SUCCESS``."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (overwriting any older one)."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def publish(spark: SparkSession, folder: str) -> None:
    """Make ``folder`` the current one among its siblings.

    Each call adds an empty marker whose name has the time and the folder's name, so nothing is overwritten, and a
    marker is either there or not.
    """
    place, _, name = folder.rpartition("/")
    write_marker(spark, f"{place}/_published/{time.time_ns():020d}-{name}")


def published(spark: SparkSession, place: str) -> str | None:
    """The folder in ``place`` that was published last."""
    fs, p = _fs_path(spark, f"{place}/_published")
    names = [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
    return f"{place}/{max(names).split('-', 1)[1]}" if names else None


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
