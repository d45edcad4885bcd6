"""Landed NAV history responses: parse, flatten and classify failures.

A response body is JSON ``{"meta": {..., "scheme_code"}, "data": [{"date",
"nav"}, ...], "status"}``.  Parsing uses ``from_json`` with a declared schema
(JVM-side, per row, no shuffle): a malformed body yields NULL fields for that
fetch only.  The parse runs once: rows are told apart by their position in the
exploded response, which the optimizer cannot test before parsing, whereas a
filter on the reason would parse the body again for itself.  ``stage_nav_rows`` emits the NAV rows and
one classified row per failed fetch in the same pass, so the NAV table and
the error table come from a single scan of the (large) bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundcast.functions.dates import DAY_FIRST
from fundcast.operators.relational import order_key

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("meta", T.StructType([T.StructField("scheme_code", T.LongType())])),
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("date", T.StringType()),
        T.StructField("nav", T.StringType()),
    ]))),
])

FLAT_COLUMNS = ["fetch_id", "requested_code", "scheme_code", "nav_date", "nav", "fetched_at"]
ERROR_COLUMNS = ["fetch_id", "scheme_code", "fetched_at", "http_status", "error", "reason"]


def fetch_order() -> Column:
    """Order of fetches: by time, then by id."""
    return order_key(F.unix_micros("fetched_at"), F.col("fetch_id"))


def nav_value(text: Column) -> Column:
    """NAV text as a number; NULL unless it is a finite number above zero."""
    v = text.try_cast("double")
    return F.when((v > 0) & ~F.isnan(v) & (v < F.lit(float("inf"))), v)


def failure_reason(http_status: Column, body: Column, parsed: Column) -> Column:
    """Why a fetch yields no NAV rows (first match wins); NULL when it yields rows."""
    return (
        F.when(http_status.isNull(), F.lit("transport"))
        .when(http_status != 200, F.lit("http_status"))
        .when(body.isNull() | parsed.isNull() | parsed["meta"]["scheme_code"].isNull() | parsed["data"].isNull(),
              F.lit("malformed"))
        .when(F.size(parsed["data"]) == 0, F.lit("empty"))
    )


def parse_fetches(fetches: DataFrame) -> DataFrame:
    """Per fetch: the parsed payload (only when HTTP 200) and its failure reason."""
    parsed = F.when(F.col("http_status") == 200, F.from_json(F.col("body"), PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"}))
    return (
        fetches.select("fetch_id", "scheme_code", "fetched_at", "http_status", "error", parsed.alias("p"), "body")
        .withColumn("reason", failure_reason(F.col("http_status"), F.col("body"), F.col("p")))
        .drop("body")
    )


def stage_nav_rows(fetches: DataFrame) -> DataFrame:
    """One pass over the bodies giving NAV rows (reason NULL) and failed fetches (reason set).

    Columns: fetch_id, requested_code, scheme_code, nav_date, nav, fetched_at,
    http_status, error, reason, item_no.  A failed fetch contributes one row
    with NULL NAV fields and item_no; a usable fetch contributes one row per
    ``data`` element.
    """
    parsed = parse_fetches(fetches)
    items = F.when(F.col("reason").isNull(), F.col("p.data"))
    exploded = parsed.select(
        "fetch_id", F.col("scheme_code").alias("requested_code"),
        F.col("p.meta.scheme_code").alias("meta_code"),
        "fetched_at", "http_status", "error", "reason", F.posexplode_outer(items).alias("item_no", "item"),
    )
    return exploded.select(
        "fetch_id", "requested_code",
        F.when(F.col("item_no").isNotNull(), F.col("meta_code")).alias("scheme_code"),
        F.try_to_date(F.col("item.date"), DAY_FIRST).alias("nav_date"),
        nav_value(F.col("item.nav")).alias("nav"),
        "fetched_at", "http_status", "error", "reason", "item_no",
    )


def nav_rows(staged: DataFrame) -> DataFrame:
    """The NAV rows of a staged table."""
    return staged.filter(F.col("item_no").isNotNull()).select(*FLAT_COLUMNS)


def fetch_errors(staged: DataFrame) -> DataFrame:
    """The failed fetches of a staged table, one row each."""
    return staged.filter(F.col("reason").isNotNull()).select(
        "fetch_id", F.col("requested_code").alias("scheme_code"), "fetched_at", "http_status", "error", "reason")


def flatten_nav_payloads(fetches: DataFrame) -> DataFrame:
    """One row per published NAV of every usable fetch."""
    return nav_rows(stage_nav_rows(fetches))


def classify_fetch_errors(fetches: DataFrame) -> DataFrame:
    """One row per fetch that yields no NAV rows, with its reason.

    Only the per-fetch parse is needed (no explode of the NAV items).
    """
    parsed = parse_fetches(fetches)
    return parsed.filter(F.col("reason").isNotNull()).select(*ERROR_COLUMNS)


def latest_nav_per_fetch(fetches: DataFrame) -> DataFrame:
    """Per usable fetch, without items too: the greatest date with a NAV, and that NAV.

    Row-local (higher-order array functions over the parsed items), so it can
    run on a stream before any stateful operator.
    """
    parsed = parse_fetches(fetches).filter(F.col("reason").isNull() | (F.col("reason") == "empty"))
    items = F.transform(
        F.col("p.data"),
        lambda e: F.struct(F.try_to_date(e["date"], DAY_FIRST).alias("d"), nav_value(e["nav"]).alias("v")),
    )
    valid = F.filter(items, lambda e: e["d"].isNotNull() & e["v"].isNotNull())
    best = F.array_max(valid)
    return parsed.select(
        "fetch_id", F.col("p.meta.scheme_code").alias("scheme_code"), "fetched_at",
        best["d"].alias("last_nav_date"), best["v"].alias("last_nav"),
    )
