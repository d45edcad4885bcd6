"""Fund jobs: scheme master, NAV history, daily returns and annual metrics.

Data flow (one lazy plan per job, written tables between stages):

    scheme_catalog + broker_funds --match by growth ISIN--> scheme master
    nav_fetches (semi-joined to the master) --parse once--> NAV rows
    NAV rows --latest fetch per (scheme, date)--> NAV history
    NAV history --lag over scheme, date--> daily returns
    daily returns --group by scheme, year--> annual metrics (+ attributes)

Scale notes.  The bodies of ``nav_fetches`` dominate the bytes; they are
parsed once, map-side.  One popular scheme is refetched constantly, so the
raw rows are skewed; de-duplication to one row per (scheme, date) is an
aggregation keyed by (scheme, date), which combines copies map-side and
spreads a hot scheme over many reducers.  After it, each scheme holds at most
one row per business day, so the per-scheme window of the return step is
bounded by the calendar, not by how often a scheme was fetched.  Attributes
are joined after aggregation (one row per scheme and year) rather than being
carried on every daily row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fundcast.functions.returns import log_return, simple_return
from fundcast.operators.aggregates import annual_measures, safe_corr
from fundcast.operators.relational import latest_by, one_row_per_key
from fundcast.operators.windows import serial_number, series_window
from fundcast.runtime import run_dir, table_path, write_table
from fundcast.sources import nav_payloads as P
from fundcast.sources.tables import read_table

BASE_URL = "https://navfeed.example.org/mf"

MASTER_COLUMNS = ["scheme_code", "scheme_name", "isin_growth", "isin_div_reinvestment", "tradingsymbol", "amc",
                  "name", "dividend_type", "scheme_type", "plan", "request_url"]
ATTRIBUTES = ["tradingsymbol", "isin_growth", "isin_div_reinvestment", "amc", "name", "scheme_name",
              "dividend_type", "scheme_type", "plan"]
#: Fetched histories whose schemes share a task, roughly.
FETCHES_PER_TASK = 40
HISTORY_COLUMNS = ["scheme_code", "nav_date", "nav", "fetch_id", *ATTRIBUTES]


# --------------------------------------------------------------------------- transforms

def with_isin(catalog: DataFrame) -> DataFrame:
    """Catalog rows that carry at least one ISIN."""
    return catalog.filter(F.col("isin_growth").isNotNull() | F.col("isin_div_reinvestment").isNotNull())


def match_funds(catalog: DataFrame, funds: DataFrame) -> DataFrame:
    """Left join of ISIN-bearing catalog rows to every broker row with the same growth ISIN."""
    cat = with_isin(catalog).alias("c")
    fund = funds.select("tradingsymbol", "amc", "name", "dividend_type", "scheme_type", "plan").alias("f")
    return cat.join(fund, F.col("c.isin_growth") == F.col("f.tradingsymbol"), "left")


def request_url(base_url: str, code) -> F.Column:
    return F.concat(F.lit(base_url), F.lit("/"), code.cast("string"))


def scheme_master(catalog: DataFrame, funds: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Schemes known to the broker, with the NAV request URL of each.

    One row per matching catalog and broker pair; a symbol listed twice by
    the broker yields two rows.  Rows with neither amc nor name (no broker
    match) drop out.
    """
    joined = match_funds(catalog, funds)
    kept = joined.filter(F.col("f.amc").isNotNull() | F.col("f.name").isNotNull())
    return kept.select(
        F.col("c.scheme_code").alias("scheme_code"), F.col("c.scheme_name").alias("scheme_name"),
        F.col("c.isin_growth").alias("isin_growth"), F.col("c.isin_div_reinvestment").alias("isin_div_reinvestment"),
        F.col("f.tradingsymbol").alias("tradingsymbol"), F.col("f.amc").alias("amc"), F.col("f.name").alias("name"),
        F.col("f.dividend_type").alias("dividend_type"), F.col("f.scheme_type").alias("scheme_type"),
        F.col("f.plan").alias("plan"), request_url(base_url, F.col("c.scheme_code")).alias("request_url"),
    )


def fund_list_rejects(catalog: DataFrame, funds: DataFrame) -> DataFrame:
    """Every distinct rule failure of the two lists: (source, row_ref, rule)."""
    no_isin = catalog.filter(F.col("isin_growth").isNull() & F.col("isin_div_reinvestment").isNull()).select(
        F.lit("scheme_catalog").alias("source"), F.col("scheme_code").cast("string").alias("row_ref"),
        F.lit("no_isin").alias("rule"))
    no_house = funds.filter(F.col("amc").isNull() & F.col("name").isNull()).select(
        F.lit("broker_funds").alias("source"), F.col("tradingsymbol").alias("row_ref"), F.lit("no_fund_house").alias("rule"))
    dup = funds.groupBy("tradingsymbol").count().filter(F.col("count") > 1).select(
        F.lit("broker_funds").alias("source"), F.col("tradingsymbol").alias("row_ref"), F.lit("duplicate_symbol").alias("rule"))
    return no_isin.unionByName(no_house).unionByName(dup).distinct()


def passing_rows(catalog: DataFrame, funds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of each list that break no rule."""
    good_catalog = with_isin(catalog)
    dup_symbols = funds.groupBy("tradingsymbol").count().filter(F.col("count") > 1).select("tradingsymbol")
    good_funds = funds.filter(F.col("amc").isNotNull() | F.col("name").isNotNull()).join(dup_symbols, "tradingsymbol", "left_anti")
    return good_catalog, good_funds


def master_fetches(fetches: DataFrame, master: DataFrame) -> DataFrame:
    """Fetches whose requested scheme is in the master (a semi join on the small master's codes)."""
    codes = master.select("scheme_code").distinct()
    return fetches.join(codes, "scheme_code", "left_semi")


def master_attributes(master: DataFrame, cols: list[str] = ATTRIBUTES) -> DataFrame:
    """One attribute row per scheme_code (deterministic pick when the master repeats a scheme)."""
    return one_row_per_key(master, ["scheme_code"], cols)


def latest_nav_rows(rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per (scheme_code, nav_date): the row of the latest fetch (fetched_at, then fetch_id)."""
    dated = rows.filter(F.col("nav_date").isNotNull() & F.col("scheme_code").isNotNull())
    cols = ["nav", "fetch_id", *(extra or [])]
    return latest_by(dated, ["scheme_code", "nav_date"], P.fetch_order(), cols)


def nav_history(master: DataFrame, rows: DataFrame) -> DataFrame:
    """De-duplicated daily NAV history with the master's attributes attached (left join)."""
    latest = latest_nav_rows(rows)
    return latest.join(master_attributes(master), "scheme_code", "left").select(*HISTORY_COLUMNS)


def daily_returns(history: DataFrame) -> DataFrame:
    """Simple and log returns per scheme in date order; rows without a return drop out."""
    w = series_window(["scheme_code"], "nav_date")
    ret = simple_return(F.col("nav"), F.lag("nav", 1).over(w))
    out = history.select("scheme_code", "nav_date", ret.alias("simple_return")).filter(F.col("simple_return").isNotNull())
    return out.select("scheme_code", "nav_date", F.year("nav_date").alias("year"), "simple_return",
                      log_return(F.col("simple_return")).alias("log_return"))


def annual_metrics(returns: DataFrame, master: DataFrame) -> DataFrame:
    """Annualised return and volatility per scheme and year, attributes joined after the aggregation."""
    per_year = returns.groupBy("scheme_code", "year").agg(*annual_measures("log_return", "simple_return"))
    attrs = master_attributes(master, ["tradingsymbol", "amc", "name", "scheme_name"])
    return per_year.join(attrs, "scheme_code", "left").select(
        "scheme_code", F.col("year").cast("int").alias("year"), "n_returns", "annual_return", "annual_volatility",
        "tradingsymbol", "amc", "name", "scheme_name")


def coverage_report(history: DataFrame) -> DataFrame:
    """Span, density and longest gap of each scheme's NAV history."""
    w = series_window(["scheme_code"], "nav_date")
    gaps = history.withColumn("_gap", F.datediff("nav_date", F.lag("nav_date", 1).over(w)))
    return gaps.groupBy("scheme_code").agg(
        F.min("nav_date").alias("first_date"), F.max("nav_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_dates"), F.count_if(F.col("nav").isNull()).alias("n_null_nav"),
        F.max("_gap").cast("int").alias("max_gap_days"), F.max("fetch_id").alias("last_fetch_id"))


def pending_requests(master: DataFrame, fetches: DataFrame, errors: DataFrame) -> DataFrame:
    """Master schemes with no usable fetch, with attempt count and the latest attempt's reason."""
    urls = one_row_per_key(master, ["scheme_code"], ["request_url"])
    attempts = fetches.select("fetch_id", "scheme_code", "fetched_at").join(
        errors.select("fetch_id", "reason"), "fetch_id", "left")
    per_scheme = attempts.groupBy("scheme_code").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("reason").isNull()).alias("_usable"),
        F.max_by(F.struct("reason", "fetched_at"), F.struct("fetched_at", "fetch_id")).alias("_last"),
    )
    joined = urls.join(per_scheme, "scheme_code", "left")
    return joined.filter(F.coalesce(F.col("_usable"), F.lit(0)) == 0).select(
        "scheme_code", "request_url", F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.col("_last.reason").alias("last_reason"), F.col("_last.fetched_at").alias("last_attempt_at"))


def return_quantiles(annual: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of annual returns per year.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    n / accuracy) and always returns one of the input values.
    """
    valid = annual.filter(F.col("annual_return").isNotNull())
    q = F.percentile_approx("annual_return", [0.1, 0.5, 0.9], accuracy)
    return valid.groupBy("year").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "year", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def fund_house_summary(annual: DataFrame, master: DataFrame) -> DataFrame:
    """Schemes, mean return and volatility, and best scheme per fund house and year."""
    houses = master.groupBy("scheme_code").agg(F.min(F.lower(F.trim(F.col("amc")))).alias("fund_house"))
    rows = annual.select("scheme_code", "year", "annual_return", "annual_volatility").join(houses, "scheme_code", "left")
    best_key = F.struct(F.col("annual_return"), -F.col("scheme_code"))
    return rows.groupBy("fund_house", "year").agg(
        F.count_distinct("scheme_code").alias("schemes"),
        F.avg("annual_return").alias("avg_return"),
        F.avg("annual_volatility").alias("avg_volatility"),
        F.max_by("scheme_code", F.when(F.col("annual_return").isNotNull(), best_key)).alias("best_scheme"),
    )


def rolling_volatility(returns: DataFrame, size: int = 252) -> DataFrame:
    """Trailing ``size``-row annualised volatility and compounded return per scheme and date.

    Rows are cut into blocks of ``size``.  A window of that many rows is the end
    of one block and the start of the next, whose moments are running aggregates;
    merging the two costs the same for any window size, and a jump outside the
    window leaves no trace in it.
    """
    series = series_window(["scheme_code"], "nav_date")
    block = Window.partitionBy("scheme_code", "block")
    blocks = returns.select("scheme_code", "nav_date", "simple_return", "log_return", (F.row_number().over(series) - 1).alias("at")).withColumn(
        "block", F.expr(f"at div {size}"))

    def moments(frame: WindowSpec) -> Column:
        return F.struct(F.count("*").over(frame).cast("double").alias("n"), F.avg("simple_return").over(frame).alias("mean"),
                        F.var_pop("simple_return").over(frame).alias("var"), F.sum("log_return").over(frame).alias("log"))

    halves = blocks.withColumn("rest", moments(block.orderBy(F.desc("nav_date")))).withColumn("head", moments(block.orderBy("nav_date")))
    # The block of the window's first row, from that row on; none of it is left where the window is a whole block.
    tail = F.when((F.col("at") + 1) % size != 0, F.lag("rest", size - 1).over(series))
    both = halves.withColumn("tail", tail)
    n, m = F.coalesce("tail.n", F.lit(0.0)), F.col("head.n")
    apart = F.coalesce(F.col("head.mean") - F.col("tail.mean"), F.lit(0.0))
    squares = m * F.col("head.var") + n * F.coalesce("tail.var", F.lit(0.0)) + apart * apart * n * m / (n + m)
    full = F.col("at") >= size - 1
    return both.select("scheme_code", "nav_date",
                       F.when(full, F.sqrt(squares / (size - 1)) * F.lit(size ** 0.5)).alias("vol_252"),
                       F.when(full, F.expm1(F.col("head.log") + F.coalesce("tail.log", F.lit(0.0)))).alias("ret_252"))


def index_correlation(returns: DataFrame, index_returns: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Yearly correlation and beta of each scheme's daily returns against one index's returns.

    The index side has one row per trading day (bounded by the calendar),
    so the equi-join on date is broadcastable; Spark decides from its size.
    """
    idx = index_returns.select(F.col("trade_date").alias("nav_date"), F.col("pct_change").alias("_m"))
    pairs = returns.select("scheme_code", "nav_date", "year", F.col("simple_return").alias("_f")).join(idx, "nav_date")
    agg = pairs.groupBy("scheme_code", "year").agg(
        F.count(F.lit(1)).alias("n_pairs"), safe_corr("_f", "_m").alias("correlation"),
        F.try_divide(F.covar_samp("_f", "_m"), F.nullif(F.var_samp("_m"), F.lit(0.0))).alias("beta"))
    return agg.filter(F.col("n_pairs") >= min_pairs).select(
        "scheme_code", F.col("year").cast("int").alias("year"), "n_pairs", "correlation", "beta")


# --------------------------------------------------------------------------- jobs

def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "scheme_catalog"), read_table(spark, data_dir, "broker_funds"),
            read_table(spark, data_dir, "nav_fetches"))


def _master_and_rows(spark: SparkSession, data_dir: str):
    catalog, funds, fetches = _inputs(spark, data_dir)
    master = scheme_master(catalog, funds)
    rows = P.flatten_nav_payloads(master_fetches(fetches, master))
    return master, rows


def build_scheme_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scheme master; stage counts are observed during the same write."""
    from pyspark.sql import Observation

    catalog, funds, _ = _inputs(spark, data_dir)
    stages = [Observation(f"stage_{i}") for i in range(3)]
    listed = with_isin(catalog).observe(stages[0], F.count(F.lit(1)).alias("rows"))
    joined = match_funds(listed, funds).observe(stages[1], F.count(F.lit(1)).alias("rows"))
    kept = joined.filter(F.col("f.amc").isNotNull() | F.col("f.name").isNotNull())
    master = kept.select(
        F.col("c.scheme_code").alias("scheme_code"), F.col("c.scheme_name").alias("scheme_name"),
        F.col("c.isin_growth").alias("isin_growth"), F.col("c.isin_div_reinvestment").alias("isin_div_reinvestment"),
        F.col("f.tradingsymbol").alias("tradingsymbol"), F.col("f.amc").alias("amc"), F.col("f.name").alias("name"),
        F.col("f.dividend_type").alias("dividend_type"), F.col("f.scheme_type").alias("scheme_type"),
        F.col("f.plan").alias("plan"), request_url(BASE_URL, F.col("c.scheme_code")).alias("request_url"),
    ).observe(stages[2], F.count(F.lit(1)).alias("rows"))
    out = run_dir(spark, "scheme_master")
    written = write_table(master, table_path(out, "scheme_master"))
    counts = [("with_isin", stages[0]), ("joined", stages[1]), ("master", stages[2])]
    spark.createDataFrame([(name, int(o.get["rows"])) for name, o in counts], "stage string, rows bigint").write.mode(
        "overwrite").parquet(table_path(out, "stage_counts"))
    return written


def validate_fund_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejects table and the passing rows of both lists; return the rejects."""
    catalog, funds, _ = _inputs(spark, data_dir)
    out = run_dir(spark, "validate_fund_lists")
    good_catalog, good_funds = passing_rows(catalog, funds)
    write_table(good_catalog, table_path(out, "scheme_catalog_valid"))
    write_table(good_funds, table_path(out, "broker_funds_valid"))
    return write_table(fund_list_rejects(catalog, funds), table_path(out, "rejects"))


def flatten_nav_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.flatten_nav_payloads(read_table(spark, data_dir, "nav_fetches"))


def nav_fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    errors = P.classify_fetch_errors(read_table(spark, data_dir, "nav_fetches"))
    return write_table(errors, table_path(run_dir(spark, "nav_fetch_errors"), "fetch_errors"))


def build_nav_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bodies once into a staged table, then write the NAV history and the error table."""
    catalog, funds, fetches = _inputs(spark, data_dir)
    out = run_dir(spark, "nav_history")
    master = write_table(scheme_master(catalog, funds), table_path(out, "scheme_master"))
    staged = write_table(P.stage_nav_rows(fetches), table_path(out, "nav_rows_staged"))
    write_table(P.fetch_errors(staged), table_path(out, "fetch_errors"))
    rows = P.nav_rows(staged.join(master.select(F.col("scheme_code").alias("requested_code")).distinct(),
                                  "requested_code", "left_semi"))
    return write_table(nav_history(master, rows), table_path(out, "nav_history"))


def nav_history_lazy(spark: SparkSession, data_dir: str) -> DataFrame:
    master, rows = _master_and_rows(spark, data_dir)
    return nav_history(master, rows)


def history_by_scheme(spark: SparkSession, data_dir: str) -> DataFrame:
    """The NAV history with each scheme whole in one partition, for jobs that sort and widen it several times.

    The number of partitions grows with the fetches, so that a task's rows fit
    its memory.  Adaptive query execution would join them by their compressed bytes.
    """
    fetches = read_table(spark, data_dir, "nav_fetches").count()
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), fetches // FETCHES_PER_TASK + 1)
    return nav_history_lazy(spark, data_dir).repartition(tasks, "scheme_code")


def daily_fund_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_returns(nav_history_lazy(spark, data_dir))


def annual_fund_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: write the scheme master, the NAV history and the annual metrics table."""
    catalog, funds, fetches = _inputs(spark, data_dir)
    out = run_dir(spark, "annual_fund_metrics")
    master = write_table(scheme_master(catalog, funds), table_path(out, "scheme_master"))
    rows = P.flatten_nav_payloads(master_fetches(fetches, master))
    history = write_table(nav_history(master, rows), table_path(out, "nav_history"))
    metrics = annual_metrics(daily_returns(history), master)
    return write_table(metrics, table_path(out, "annual_metrics"))


def annual_fund_metrics_lazy(spark: SparkSession, data_dir: str) -> DataFrame:
    master, rows = _master_and_rows(spark, data_dir)
    return annual_metrics(daily_returns(nav_history(master, rows)), master)


def nav_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts after each stage of the fund jobs and the share kept from the stage before."""
    catalog, funds, fetches = _inputs(spark, data_dir)
    out = run_dir(spark, "nav_stage_counts")
    master = write_table(scheme_master(catalog, funds), table_path(out, "scheme_master"))
    mf = master_fetches(fetches, master)
    rows = write_table(P.flatten_nav_payloads(mf), table_path(out, "nav_rows"))
    history = write_table(nav_history(master, rows), table_path(out, "nav_history"))
    stages = [
        ("catalog", catalog),
        ("with_isin", with_isin(catalog)),
        ("joined", match_funds(catalog, funds)),
        ("master", master),
        ("fetches", mf.select("fetch_id")),
        ("nav_rows", rows),
        ("nav_history", history),
    ]
    counts = None
    for seq, (name, df) in enumerate(stages, start=1):
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(seq).alias("seq"), F.lit(name).alias("stage"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    prev = F.lag("rows", 1).over(Window.orderBy("seq"))
    return counts.select("seq", "stage", "rows",
                         F.try_divide(F.col("rows") * F.lit(100.0), F.nullif(prev, F.lit(0))).alias("pct_of_previous"))


def serial_number_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return serial_number(nav_history_lazy(spark, data_dir), ["scheme_code"], "nav_date").select("scheme_code", "nav_date", "sno")


def nav_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_report(nav_history_lazy(spark, data_dir))


def pending_nav_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, funds, fetches = _inputs(spark, data_dir)
    out = run_dir(spark, "pending_nav_requests")
    master = write_table(scheme_master(catalog, funds), table_path(out, "scheme_master"))
    mf = master_fetches(fetches, master)
    errors = P.classify_fetch_errors(mf)
    return write_table(pending_requests(master, mf, errors), table_path(out, "pending_requests"))


def annual_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_quantiles(annual_fund_metrics_lazy(spark, data_dir))


def fund_house_annual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    master, rows = _master_and_rows(spark, data_dir)
    annual = annual_metrics(daily_returns(nav_history(master, rows)), master)
    return fund_house_summary(annual, master)


def nav_rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_volatility(daily_returns(history_by_scheme(spark, data_dir)))


def fund_index_correlation(spark: SparkSession, data_dir: str, index_symbol: str = "MKT 50") -> DataFrame:
    from fundcast.plans.market import index_returns_lazy

    idx = index_returns_lazy(spark, data_dir).filter(F.col("trading_symbol") == index_symbol)
    return index_correlation(daily_fund_returns(spark, data_dir), idx)
