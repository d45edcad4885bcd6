"""Session-level helpers: where jobs write their tables, and how they write them.

Every job that "writes" a stage table writes Parquet under the folder named by
``spark.checkpoint.dir`` (the shared folder a cluster configures for reliable
checkpoints).  Reading the written table back cuts the lineage, gives the
optimizer real file sizes for its broadcast decisions, and means a lost
executor only recomputes the current stage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tells the rows of a table apart where ids may be missing or repeated.
ROW_KEY = "_row_key"


def work_dir(spark: SparkSession) -> str:
    """Root folder for job outputs and checkpoints.

    Uses the session's checkpoint folder.  When none is configured, a
    local-mode session gets a fresh temporary folder; a cluster session must
    configure ``spark.checkpoint.dir`` because a machine-local folder is not
    visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fundcast-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job``."""
    return f"{work_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_partitions(df: DataFrame, path: str, by: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` into the table at ``path``, replacing only the partitions that it has rows for; the whole table read back."""
    df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", True).partitionBy(by).save(path)
    return df.sparkSession.read.format(fmt).schema(df.schema).option("header", True).load(path).select(*df.columns)


def with_row_key(df: DataFrame) -> DataFrame:
    """``df`` with a unique ``ROW_KEY`` for every row; written if it had none, so that every later read sees the same keys."""
    if ROW_KEY in df.columns:
        return df
    return write_table(df.withColumn(ROW_KEY, F.monotonically_increasing_id()), run_dir(df.sparkSession, "keyed"))


def whole_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """The ``ROW_KEY`` of every row and its ``columns`` in one struct ``row``, so that a join can add columns of any name."""
    return df.select(ROW_KEY, F.struct(*[df[c] for c in columns]).alias("row"))


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"
