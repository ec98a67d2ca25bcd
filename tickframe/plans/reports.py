"""Cross-feed reports and joined daily tables.

Joins leave the choice of strategy to adaptive execution: tables with one row
per calendar day (sentiment, macro) turn out small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.dedupe import duplicate_count
from tickframe.plans import candles as C
from tickframe.plans import macro as MA
from tickframe.plans import market as M
from tickframe.plans import sentiment as S
from tickframe.session import ensure_utc
from tickframe.sources.payloads import decode_macro_series
from tickframe.sources.tables import read_table

MACRO_COLUMNS = [
    "us_10y_treasury_rate",
    "us_2y_treasury_rate",
    "effective_federal_funds_rate",
    "consumer_price_index",
    "unemployment_rate",
    "vix_close",
    "trade_weighted_us_dollar_index",
    "t10yie",
]
BAND_NAMES = [
    ("is_extreme_fear", "extreme_fear"),
    ("is_fear", "fear"),
    ("is_neutral", "neutral"),
    ("is_greed", "greed"),
    ("is_extreme_greed", "extreme_greed"),
]


class Feeds:
    """The raw feed tables of one data folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of=None):
        ensure_utc(spark)
        self.spark, self.data_dir, self.as_of = spark, data_dir, as_of

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def candles(self) -> DataFrame:
        return C.clean_candles(self.raw("kline_rows"), self.as_of)

    def daily_candles(self) -> DataFrame:
        return self.candles().filter(F.col("interval") == "1d").withColumn("date", F.to_date("open_time"))

    def market(self) -> DataFrame:
        return M.clean_market_chart(self.raw("market_payloads"), self.as_of)

    def sentiment(self) -> DataFrame:
        return S.clean_sentiment(self.raw("sentiment_payloads"))

    def macro(self) -> DataFrame:
        return MA.clean_macro(self.raw("macro_payloads"), self.as_of)


def duplicate_key_counts(feeds: Feeds) -> DataFrame:
    """Surplus rows per feed at the point where each cleaner deduplicates."""
    lines = C.parse_kline_lines(feeds.raw("kline_rows"))
    candles = lines.filter(C.closed_filter(feeds.as_of)).filter(C.complete_filter())
    market = M.validated_market_rows(feeds.raw("market_payloads"), feeds.as_of)
    sentiment = S.validated_records(feeds.raw("sentiment_payloads"))
    macro = decode_macro_series(feeds.raw("macro_payloads")).filter(
        F.col("date").isNotNull() & F.col("value").isNotNull()
    )
    parts = [
        ("candles", candles, C.BAR_KEYS),
        ("market", market, ["symbol", "date"]),
        ("sentiment", sentiment, ["date"]),
        ("macro", macro, ["feature_name", "date"]),
    ]
    out = None
    for name, df, keys in parts:
        row = duplicate_count(df, keys).select(F.lit(name).alias("feed"), "rows", "distinct_keys", "surplus")
        out = row if out is None else out.unionByName(row)
    return out


def feed_coverage_summary(feeds: Feeds) -> DataFrame:
    """Date range, row count and distinct keys of each clean daily table."""

    def summary(name: str, df: DataFrame, keys) -> DataFrame:
        return df.agg(
            F.lit(name).alias("table_name"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("rows"),
            (F.count_distinct("symbol") if keys else F.lit(1)).cast("long").alias("keys"),
        )

    return (
        summary("candles_1d", feeds.daily_candles(), True)
        .unionByName(summary("market", feeds.market(), True))
        .unionByName(summary("sentiment", feeds.sentiment(), False))
        .unionByName(summary("macro", feeds.macro(), False))
    )


def macro_for_candle_dates(daily_candles: DataFrame, macro: DataFrame) -> DataFrame:
    """Each daily candle with the macro row of its UTC date (nulls when none)."""
    m = macro.select("date", *[c for c in MACRO_COLUMNS if c in macro.columns])
    out = daily_candles.select("symbol", "date", "close").join(m, "date", "left")
    return out.select("symbol", "date", "close", *[
        (F.col(c) if c in macro.columns else F.lit(None).cast("double")).alias(c) for c in MACRO_COLUMNS
    ])


def candle_market_divergence(daily_candles: DataFrame, market: DataFrame) -> DataFrame:
    """Daily candle close against the market-chart price of the same pair and day."""
    m = market.select("symbol", "date", F.col("coingecko_price_usd").alias("price"))
    j = daily_candles.select("symbol", "date", "close").join(m, ["symbol", "date"])
    return j.select(
        "symbol", "date", "close", "price",
        F.try_divide(F.col("price") - F.col("close"), F.col("close")).alias("rel_diff"),
    )


def daily_feature_panel(feeds: Feeds) -> DataFrame:
    """One row per pair and day: candle features with market, sentiment and macro columns."""
    # Features run per (symbol, interval) series, so keeping only daily series
    # before the features is exact, and spares indexing the intraday series.
    cf = C.candle_features(feeds.candles().filter(F.col("interval") == "1d"))
    cf = cf.select(
        "symbol", F.to_date("open_time").alias("date"), "close", "return_1d", "volatility_24d",
        "ema_24d", "target_return_next_1d",
    )
    mf = M.market_features(feeds.market()).select("symbol", "date", "market_cap_change_1d", "volume_to_market_cap")
    sf = S.sentiment_series_features(feeds.sentiment()).select(
        "date", "fear_greed_value", "fear_greed_sma_7", "normalized_fear_greed"
    )
    mc = feeds.macro().select("date", "us_10y_treasury_rate", "vix_close")
    return (
        cf.join(mf, ["symbol", "date"], "left")
        .join(sf, "date", "left")
        .join(mc, "date", "left")
        .select(
            "symbol", "date", "close", "return_1d", "volatility_24d", "ema_24d", "target_return_next_1d",
            "market_cap_change_1d", "volume_to_market_cap", "fear_greed_value", "fear_greed_sma_7",
            "normalized_fear_greed", "us_10y_treasury_rate", "vix_close",
        )
    )


def sentiment_band_returns(feeds: Feeds) -> DataFrame:
    """Mean next-day return and share of up days of tracked pairs per sentiment band."""
    grid = S.sentiment_grid_features(feeds.candles(), feeds.sentiment())
    cf = C.candle_features(feeds.candles().filter(F.col("interval") == "1d")).select(
        "symbol", F.to_date("open_time").alias("date"), "target_return_next_1d"
    )
    j = grid.join(cf, ["symbol", "date"])
    flags_present = F.lit(True)
    for flag, _ in BAND_NAMES:
        flags_present = flags_present & F.col(flag).isNotNull()
    band = F.lit(None).cast("string")
    for flag, name in reversed(BAND_NAMES):
        band = F.when(F.col(flag) == 1, F.lit(name)).otherwise(band)
    j = j.filter(flags_present).withColumn("band", band).filter(F.col("band").isNotNull())
    r = F.col("target_return_next_1d")
    return j.groupBy("symbol", "band").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(r).alias("mean_next_return"),
        (F.count_if(r > 0) / F.count(F.lit(1))).alias("up_share"),
    )


def _adjacent_out_of_order(df: DataFrame, part: str, idx: str) -> DataFrame:
    """Rows whose (symbol, date) is below the previous row's within ``part``."""
    from pyspark.sql import Window

    w = Window.partitionBy(part).orderBy(idx)
    ps, pd = F.lag("symbol").over(w), F.lag("date").over(w)
    prev = df.select("symbol", "date", ps.alias("ps"), pd.alias("pd"))
    return prev.filter(
        (F.col("ps") > F.col("symbol")) | ((F.col("ps") == F.col("symbol")) & (F.col("pd") > F.col("date")))
    )


def unsorted_pairs(written: DataFrame) -> int:
    """Adjacent (symbol, date) pairs out of order in a stored table.

    Row order is checked inside each file, then across files in name order
    using each file's first and last key; no step gathers the table in one task.
    """
    rows = written.select(
        "symbol", "date", F.col("_metadata.file_name").alias("_file"),
        F.monotonically_increasing_id().alias("_i"),
    )
    inside = _adjacent_out_of_order(rows, "_file", "_i").count()
    ends = rows.groupBy("_file").agg(
        F.min_by(F.struct("symbol", "date"), "_i").alias("_first"),
        F.max_by(F.struct("symbol", "date"), "_i").alias("_last"),
    )
    bounds = ends.select(
        F.lit(0).alias("_g"), "_file",
        F.col("_first.symbol").alias("symbol"), F.col("_first.date").alias("date"),
        F.col("_last.symbol").alias("last_symbol"), F.col("_last.date").alias("last_date"),
    )
    from pyspark.sql import Window

    w = Window.partitionBy("_g").orderBy("_file")
    across = bounds.select(
        "symbol", "date", F.lag("last_symbol").over(w).alias("ps"), F.lag("last_date").over(w).alias("pd")
    ).filter(
        (F.col("ps") > F.col("symbol")) | ((F.col("ps") == F.col("symbol")) & (F.col("pd") > F.col("date")))
    )
    return inside + across.count()


def feature_output_check(grid_table: DataFrame, grid: DataFrame, written: DataFrame) -> DataFrame:
    """Checks of the stored sentiment grid table against its grid; all zeros when correct.

    ``written`` is the table read back from storage, used for the order check.
    """
    spark = grid_table.sparkSession
    t = grid_table.select("symbol", "date")
    dup = duplicate_count(t, ["symbol", "date"]).first()["surplus"]
    gsym = grid.select("symbol").distinct()
    checks = [
        ("missing_columns", len(set(S.GRID_FEATURE_COLUMNS) - set(grid_table.columns))),
        ("duplicate_keys", dup),
        ("unexpected_symbols", t.join(gsym, "symbol", "left_anti").count()),
        ("rows_not_in_grid", t.join(grid, ["symbol", "date"], "left_anti").count()),
        ("grid_rows_missing", grid.join(t, ["symbol", "date"], "left_anti").count()),
        ("unsorted", unsorted_pairs(written)),
    ]
    rows = [(name, i + 1, int(v)) for i, (name, v) in enumerate(checks)]
    return spark.createDataFrame(rows, "check_name string, check_no int, violations long")


def _feed_coverage_sql() -> str:
    from tickframe.plans.candles import CLEAN_CANDLES_SQL
    from tickframe.plans.macro import CLEAN_MACRO_SQL
    from tickframe.plans.market import CLEAN_MARKET_CHART_SQL
    from tickframe.plans.sentiment import CLEAN_SENTIMENT_SQL

    def part(name: str, sql: str, keys: str) -> str:
        return (
            f"SELECT '{name}' AS table_name, min(date) AS first_date, max(date) AS last_date, "
            f"count(*) AS rows, CAST({keys} AS BIGINT) AS keys FROM ({sql})"
        )

    candles = (
        "SELECT symbol, CAST(open_time AS DATE) AS date FROM (" + CLEAN_CANDLES_SQL + ") "
        "WHERE \"interval\" = '1d'"
    )
    return "\nUNION ALL\n".join([
        part("candles_1d", candles, "count(DISTINCT symbol)"),
        part("market", CLEAN_MARKET_CHART_SQL, "count(DISTINCT symbol)"),
        part("sentiment", CLEAN_SENTIMENT_SQL, "1"),
        part("macro", CLEAN_MACRO_SQL, "1"),
    ])


# Reference SQL (DuckDB) of the coverage summary, over the raw tables.
FEED_COVERAGE_SUMMARY_SQL = _feed_coverage_sql()



def _cross_feed_sql():
    from tickframe.plans.candles import CANDLE_FEATURES_SQL, CLEAN_CANDLES_SQL
    from tickframe.plans.macro import CLEAN_MACRO_SQL, MACRO_SERIES_NAMES
    from tickframe.plans.market import CLEAN_MARKET_CHART_SQL
    from tickframe.plans.sentiment import SENTIMENT_GRID_FEATURES_SQL

    daily = (
        "SELECT symbol, CAST(open_time AS DATE) AS date, close FROM (" + CLEAN_CANDLES_SQL + ") "
        "WHERE \"interval\" = '1d'"
    )
    divergence = (
        "WITH c AS (" + daily + "),\nm AS (" + CLEAN_MARKET_CHART_SQL + ")\n"
        "SELECT c.symbol, c.date, c.close, m.coingecko_price_usd AS price,\n"
        "  (m.coingecko_price_usd - c.close) / nullif(c.close, 0) AS rel_diff\n"
        "FROM c JOIN m ON c.symbol = m.symbol AND c.date = m.date"
    )
    macro = (
        "WITH c AS (" + daily + "),\nm AS (" + CLEAN_MACRO_SQL + ")\n"
        "SELECT c.symbol, c.date, c.close, " + ", ".join(f"m.{n}" for n in MACRO_SERIES_NAMES) + "\n"
        "FROM c LEFT JOIN m ON c.date = m.date"
    )
    band_returns = (
        "WITH g AS (" + SENTIMENT_GRID_FEATURES_SQL + "),\n"
        "f AS (SELECT symbol, CAST(open_time AS DATE) AS date, target_return_next_1d FROM ("
        + CANDLE_FEATURES_SQL + ") WHERE \"interval\" = '1d'),\n"
        "j AS (SELECT g.*, f.target_return_next_1d AS r FROM g JOIN f ON g.symbol = f.symbol AND g.date = f.date\n"
        "      WHERE " + " AND ".join(f"{flag} IS NOT NULL" for flag, _ in BAND_NAMES) + "),\n"
        "b AS (SELECT symbol, r, CASE "
        + " ".join(f"WHEN {flag} = 1 THEN '{name}'" for flag, name in BAND_NAMES)
        + " END AS band FROM j)\n"
        "SELECT symbol, band, count(*) AS days, avg(r) AS mean_next_return,\n"
        "  count(*) FILTER (WHERE r > 0) / count(*) AS up_share\n"
        "FROM b WHERE band IS NOT NULL GROUP BY symbol, band"
    )
    return divergence, macro, band_returns


# Reference SQL (DuckDB) of the cross-feed tables, over the raw tables.
CANDLE_MARKET_DIVERGENCE_SQL, MACRO_FOR_CANDLE_DATES_SQL, SENTIMENT_BAND_RETURNS_SQL = _cross_feed_sql()



def _duplicate_key_counts_sql() -> str:
    from tickframe.plans.candles import PARSED_KLINE_LINES_SQL
    from tickframe.plans.macro import DECODE_MACRO_SERIES_SQL
    from tickframe.plans.market import VALIDATED_MARKET_ROWS_SQL
    from tickframe.plans.sentiment import VALIDATED_SENTIMENT_RECORDS_SQL

    def part(name: str, sql: str, keys: str, where: str = "true") -> str:
        return (
            f"SELECT '{name}' AS feed, count(*) AS rows, count(DISTINCT ({keys})) AS distinct_keys, "
            f"count(*) - count(DISTINCT ({keys})) AS surplus FROM ({sql}) WHERE {where}"
        )

    candle_rows = (
        "close_time <= (now() AT TIME ZONE 'UTC') AND symbol IS NOT NULL AND \"interval\" IS NOT NULL "
        "AND open_time IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL "
        "AND close IS NOT NULL AND volume IS NOT NULL AND quote_asset_volume IS NOT NULL "
        "AND number_of_trades IS NOT NULL AND taker_buy_base_asset_volume IS NOT NULL "
        "AND taker_buy_quote_asset_volume IS NOT NULL"
    )
    return "\nUNION ALL\n".join([
        part("candles", PARSED_KLINE_LINES_SQL, 'symbol, "interval", open_time', candle_rows),
        part("market", VALIDATED_MARKET_ROWS_SQL, "symbol, date"),
        part("sentiment", VALIDATED_SENTIMENT_RECORDS_SQL, "date"),
        part("macro", DECODE_MACRO_SERIES_SQL, "feature_name, date", "date IS NOT NULL AND value IS NOT NULL"),
    ])


# Reference SQL (DuckDB) of the duplicate counts, over the raw tables.
DUPLICATE_KEY_COUNTS_SQL = _duplicate_key_counts_sql()
