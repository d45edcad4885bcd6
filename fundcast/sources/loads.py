"""Typed loads of published files: CSV files of monthly series and JSON lists of fund schemes.

Files lie in one folder each, named after what they are: ``source_file=<name>/``
or ``file_no=<n>/``.  A record that cannot be typed is kept, with a ``reason``
and as much of it as can be read.  Loaded tables have the same folders, and a
load replaces only those of the files that it reads; accepted and rejected
records of a file lie together, so both are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.runtime import replace_partitions

SERIES_RECORD = "region_id long, series_key string, period string, value double, unit string, loaded_at timestamp"
#: Quotes inside quoted text are doubled; times keep their microseconds.
CSV_OPTIONS = {"quote": '"', "escape": '"', "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def load_series_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Load the headed CSV files below ``folder`` into ``table``, one row per record.

    ``reason`` is 'fields' for a record with too few or too many fields, 'value'
    for one with a field that does not have its type, else NULL; a rejected
    record also keeps its ``original`` text.  Text may hold line breaks, so each
    file is read by one task, record by record.
    """
    read = (spark.read.schema(f"{SERIES_RECORD}, original string, source_file string").options(**CSV_OPTIONS)
            .option("header", True).option("multiLine", True).option("columnNameOfCorruptRecord", "original")
            .option("emptyValue", "").option("nullValue", "\0")  # quoted empty text stays text
            .csv(folder))
    text = ", ".join(f"{field.split()[0]} string" for field in SERIES_RECORD.split(", "))
    counted = F.from_csv("original", f"{text}, miscounted string", {**CSV_OPTIONS, "columnNameOfCorruptRecord": "miscounted"})
    bad = F.col("original").isNotNull() | F.isnan("value")
    return replace_partitions(read.withColumn("reason", F.when(counted["miscounted"].isNotNull(), "fields").when(bad, "value")).withColumn(
        "value", F.when(~F.isnan("value"), F.col("value"))), table, "source_file")


def _text(value: Column) -> Column:
    """The text of a JSON value, or of the first element of an array."""
    return F.when(F.schema_of_variant(value).startswith("ARRAY"), F.try_variant_get(value, "$[0]", "string")).otherwise(
        F.try_variant_get(value, "$", "string"))


def read_scheme_files(spark: SparkSession, folder: str) -> DataFrame:
    """The objects of the JSON arrays below ``folder``, whose fields keep whatever type they have in their file."""
    return spark.read.schema("schemeCode variant, schemeName variant, isinGrowth variant, isinDivReinvestment variant, file_no int").option(
        "multiLine", True).json(folder)


def load_scheme_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Load the scheme lists below ``folder`` into ``table``, one row per object, whatever the types of its fields.

    ``reason`` is 'scheme_code' where the code is not a whole number.
    """
    code = _text(F.col("schemeCode"))
    typed = read_scheme_files(spark, folder).select(
        "file_no", F.when(code.rlike(r"^-?[0-9]+$"), code.try_cast("long")).alias("scheme_code"), _text(F.col("schemeName")).alias("scheme_name"),
        _text(F.col("isinGrowth")).alias("isin_growth"), _text(F.col("isinDivReinvestment")).alias("isin_div_reinvestment"))
    return replace_partitions(typed.withColumn("reason", F.when(F.col("scheme_code").isNull(), "scheme_code")), table, "file_no")


def changed_types(objects: DataFrame, by: str) -> DataFrame:
    """Fields of ``objects`` that have more than one type: one row per ``field``, type and value of ``by`` with it."""
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.schema_of_variant(c).alias("type")) for c in objects.columns if c != by])
    types = objects.select(by, F.inline(fields)).where("type IS NOT NULL AND type != 'VOID'").distinct()
    several = types.groupBy("field").agg(F.count_distinct("type").alias("n")).where("n > 1")
    return types.join(several.select("field"), "field", "left_semi")
