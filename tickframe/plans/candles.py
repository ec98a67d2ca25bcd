"""Candle jobs: parse raw kline lines, clean them, and derive per-series features.

Raw candle lines arrive as text (``kline_rows``).  Cleaning keeps closed bars,
drops incomplete lines, keeps the last saved version of each bar (greatest
``line_id``) and only then applies the candle rules, so an invalid final version
removes its bar.  Features are computed per (symbol, interval) series in row
order; offsets count rows, not time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.arithmetic import finite_or_null, is_finite
from tickframe.functions.parsing import clean_symbol, parse_number, parse_utc_timestamp, strip_text
from tickframe.operators.dedupe import keep_last
from tickframe.operators.ema import add_ema, memory_rows
from tickframe.operators.intervals import interval_seconds
from tickframe.operators.quality import rule_table
from tickframe.operators.series import BLOCK, HOME, ROW, SERIES_ROWS, block_window, index_rows, with_halo
from tickframe.plans.feature_blocks import block_features
from tickframe.sources.tables import KLINE_TEXT_COLUMNS

SERIES_KEYS = ["symbol", "interval"]
BAR_KEYS = ["symbol", "interval", "open_time"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
VOLUME_COLUMNS = [
    "volume",
    "quote_asset_volume",
    "number_of_trades",
    "taker_buy_base_asset_volume",
    "taker_buy_quote_asset_volume",
]
NUMBER_COLUMNS = PRICE_COLUMNS + VOLUME_COLUMNS
CANDLE_COLUMNS = [
    "open_time",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "close_time",
    "quote_asset_volume",
    "number_of_trades",
    "taker_buy_base_asset_volume",
    "taker_buy_quote_asset_volume",
    "symbol",
    "interval",
]
REQUIRED_FIELDS = ["symbol", "interval", "open_time", "close_time"] + NUMBER_COLUMNS

RETURN_PERIODS = (1, 3, 7, 14, 30)
VOLATILITY_WINDOWS = (12, 24, 72)
SMA_WINDOWS = (12, 24, 72)
EMA_SPANS = (12, 24, 72)
VOLUME_WINDOW = 24
# Rows a feature row looks back: 72 log returns need 73 closes.
LOOKBACK_ROWS = 80
FEATURE_BLOCK_ROWS = 1 << 16

FEATURE_COLUMNS = (
    ["symbol", "interval", "open_time", "open", "high", "low", "close", "volume"]
    + ["quote_asset_volume", "number_of_trades"]
    + [f"return_{n}d" for n in RETURN_PERIODS]
    + ["log_return_1d"]
    + [f"volatility_{n}d" for n in VOLATILITY_WINDOWS]
    + [f"sma_{n}d" for n in SMA_WINDOWS]
    + [f"ema_{n}d" for n in EMA_SPANS]
    + ["high_low_range", "open_close_range", "body_size", "upper_wick", "lower_wick"]
    + ["volume_change_1d", "volume_sma_24d", "volume_zscore_24d"]
    + ["quote_volume_change_1d", "trade_count_change_1d"]
    + ["target_close_next_1d", "target_return_next_1d"]
)


def as_of_literal(as_of=None) -> Column:
    """The cutoff instant as a literal (default: now, UTC)."""
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc)
    if isinstance(as_of, str):
        return F.lit(as_of).cast("timestamp")
    if isinstance(as_of, dt.datetime) and as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(as_of).cast("timestamp")


def parse_kline_lines(raw: DataFrame) -> DataFrame:
    """Type raw candle lines: symbol normalised, times and numbers parsed.

    Keeps ``line_id``, ``fetched_at``, ``feed_file`` and ``line_no`` so later steps
    can honour input order and trace a row to its line.
    """
    cols = [
        F.col("line_id"),
        F.col("feed_file"),
        F.col("line_no"),
        F.col("fetched_at").cast("timestamp").alias("fetched_at"),
        clean_symbol("symbol").alias("symbol"),
        strip_text("interval").alias("interval"),
        parse_utc_timestamp("open_time").alias("open_time"),
        parse_utc_timestamp("close_time").alias("close_time"),
    ] + [parse_number(c).alias(c) for c in NUMBER_COLUMNS]
    return raw.select(*cols)


def closed_filter(as_of) -> Column:
    """Bar closed at or before the cutoff (inclusive); a null close fails."""
    return F.coalesce(F.col("close_time") <= as_of_literal(as_of), F.lit(False))


def complete_filter() -> Column:
    cond = F.lit(True)
    for c in REQUIRED_FIELDS:
        cond = cond & F.col(c).isNotNull()
    return cond


def valid_candle() -> Column:
    """Candle rules: close after open, positive prices, non-negative volumes,
    high above and low below the body, high at least low."""
    o, h, lo, c = (F.col(x) for x in PRICE_COLUMNS)
    cond = F.col("close_time") > F.col("open_time")
    for p in PRICE_COLUMNS:
        cond = cond & (F.col(p) > 0)
    for v in VOLUME_COLUMNS:
        cond = cond & (F.col(v) >= 0)
    cond = cond & (h >= F.greatest(o, c)) & (lo <= F.least(o, c)) & (h >= lo)
    return F.coalesce(cond, F.lit(False))


def clean_candle_lines(lines: DataFrame, as_of=None) -> DataFrame:
    """Clean parsed lines, keeping ``line_id`` and ``fetched_at`` of the winning line."""
    usable = closed_filter(as_of) & complete_filter()
    last = keep_last(lines, BAR_KEYS, "line_id", where=usable)
    return last.filter(valid_candle())


def clean_candle_lines_from_bars(bars: DataFrame) -> DataFrame:
    """Clean candles from the winning line of each bar key: apply the candle rules."""
    return bars.filter(valid_candle()).select(*CANDLE_COLUMNS)


def clean_candles(raw: DataFrame, as_of=None) -> DataFrame:
    """Clean candles from raw lines: one row per surviving (symbol, interval, open_time)."""
    lines = parse_kline_lines(raw).select("line_id", *CANDLE_COLUMNS)
    return clean_candle_lines(lines, as_of).select(*CANDLE_COLUMNS)


def candle_cleaning_audit(raw: DataFrame, as_of=None) -> DataFrame:
    """Lines removed at each cleaning step (first failed step wins) and rows kept.

    Usable lines beyond one a bar are duplicates, and a bar whose last usable
    line breaks a candle rule is invalid, so counts a bar give every step.
    """
    closed, complete = closed_filter(as_of), complete_filter()
    usable = closed & complete
    bars = parse_kline_lines(raw).groupBy(*BAR_KEYS).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(~closed).alias("_unclosed"),
        F.count_if(closed & ~complete).alias("_incomplete"),
        F.count_if(usable).alias("_usable"),
        F.max_by(F.struct("close_time", *NUMBER_COLUMNS), F.when(usable, F.col("line_id"))).alias("_last"),
    ).select("*", "_last.*")
    found, kept = F.count_if(F.col("_usable") > 0), F.count_if(valid_candle())
    return rule_table(bars, [
        ("input", F.sum("_lines")),
        ("unclosed_or_no_close", F.sum("_unclosed")),
        ("missing_value", F.sum("_incomplete")),
        ("duplicate", F.sum("_usable") - found),
        ("invalid", found - kept),
        ("output", kept),
    ], "step", "step_no", "rows")


# ---------------------------------------------------------------- features


def feature_frame(clean: DataFrame, with_flags: bool = False, complete: Sequence[str] | None = None) -> DataFrame:
    """Untrimmed features for every clean row, and ``label_time``, when its targets are known.

    With ``complete``, only these columns, of the rows in which every feature is
    finite.  With ``with_flags`` each feature also gets a ``_nf_<name>`` flag: true where
    plain floating point would give an infinite or undefined value.

    Blocks start so many rows ahead that what an average still lacks weighs less
    than 2^-100.  Skipped closes do not age an average, so a series with many of
    them gets longer overlaps, and longer blocks to hold them.
    """
    base = clean.select(*BAR_KEYS, "close_time", *PRICE_COLUMNS, *VOLUME_COLUMNS[:3])
    skipped = ~F.coalesce(is_finite("close"), F.lit(False))
    idx = index_rows(base, SERIES_KEYS, "open_time", totals={"_skipped": skipped})
    behind = F.col("_skipped") + max(LOOKBACK_ROWS, *map(memory_rows, EMA_SPANS))
    rows = with_halo(idx, ROW, F.greatest(F.lit(FEATURE_BLOCK_ROWS), 2 * behind), behind, ahead=1)

    fields = {f.name: f.dataType for f in base.schema.fields}
    columns = {c: fields.get(c, T.DoubleType()) for c in FEATURE_COLUMNS} | {"label_time": fields["close_time"]}
    if with_flags:
        columns |= {f"_nf_{c}": T.BooleanType() for c in FEATURE_COLUMNS if c not in BAR_KEYS and not c.startswith("ema_")}
    needed = []
    if complete is not None:
        columns = {c: columns[c] for c in complete}
        needed = [c for c in FEATURE_COLUMNS if c not in BAR_KEYS]
    schema = T.StructType([T.StructField(c, t) for c, t in columns.items()])

    def features(block: pa.Table) -> pa.Table:
        return block_features(block, RETURN_PERIODS, VOLATILITY_WINDOWS, SMA_WINDOWS, EMA_SPANS, VOLUME_WINDOW,
                              with_flags, list(columns), needed)

    return rows.drop("_skipped", SERIES_ROWS).groupBy(*SERIES_KEYS, BLOCK).applyInArrow(features, schema)


def candle_features(clean: DataFrame, *, trim: bool = True, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Per-series candle features from clean candles.

    Non-finite values and divisions by zero give null.  With ``trim`` only rows
    with every feature present are kept, so a series of n rows yields at most
    n - 73 rows (72 log returns of warm-up, and the last row has no target).
    ``columns`` are those to return, also ``label_time`` if trimmed; the rows stay the same.
    """
    if trim:
        return feature_frame(clean, complete=columns)
    return finite_features(feature_frame(clean)).select(*columns)


def finite_features(frame: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The feature columns of a feature frame, non-finite cells as null."""
    values = [finite_or_null(F.col(c)).alias(c) for c in FEATURE_COLUMNS if c not in BAR_KEYS]
    return frame.select(*BAR_KEYS, *values, *extra)


def infinite_cell_counts(clean: DataFrame) -> DataFrame:
    """Cells per feature column that plain floating point would make infinite or NaN."""
    return count_infinite(feature_frame(clean, with_flags=True))


def count_infinite(feats: DataFrame) -> DataFrame:
    """The same counts from a feature frame made with flags."""
    flag_cols = [c for c in feats.columns if c.startswith("_nf_")]
    sums = feats.agg(*[F.sum(F.col(c).cast("long")).alias(c[4:]) for c in flag_cols])
    stack = F.stack(
        F.lit(len(flag_cols)),
        *[x for c in flag_cols for x in (F.lit(c[4:]), F.col(c[4:]))],
    ).alias("column_name", "cells")
    return sums.select(stack).filter(F.col("cells") > 0).select("column_name", F.col("cells").cast("long"))


def candle_gaps(clean: DataFrame) -> DataFrame:
    """Bars whose step from the previous bar of the series is not one interval."""
    base = clean.select("symbol", "interval", "open_time")
    idx = index_rows(base, SERIES_KEYS, "open_time")
    rows = with_halo(idx, ROW, FEATURE_BLOCK_ROWS, behind=1)
    w = block_window(SERIES_KEYS)
    prev = F.lag("open_time", 1).over(w)
    out = rows.select("*", prev.alias("prev_open_time")).filter(F.col(HOME))
    step = F.unix_micros(F.col("open_time")) - F.unix_micros(F.col("prev_open_time"))
    out = out.withColumn("step_seconds", F.floor(step / F.lit(1_000_000)).cast("long"))
    expected = interval_seconds("interval")
    return out.filter(
        F.col("prev_open_time").isNotNull()
        & (expected.isNull() | (step != expected * F.lit(1_000_000)))
    ).select("symbol", "interval", "open_time", "prev_open_time", "step_seconds")


def ema_series(clean: DataFrame, spans: Sequence[int] = EMA_SPANS) -> DataFrame:
    """One row per clean bar and span: the EMA of close over the whole series."""
    base = clean.select("symbol", "interval", "open_time", "close")
    idx = index_rows(base, SERIES_KEYS, "open_time")
    names = [f"_ema_{s}" for s in spans]
    emas = add_ema(idx, SERIES_KEYS, "close", spans, names)
    stack = F.stack(
        F.lit(len(spans)), *[x for s, n in zip(spans, names) for x in (F.lit(int(s)), F.col(n))]
    ).alias("span", "ema")
    return emas.select("symbol", "interval", "open_time", stack)


def latest_candles(clean: DataFrame, n: int = 730) -> DataFrame:
    """The latest n bars of every series (all of a shorter series).

    Spark cuts each series to its n latest rows before the shuffle, for n up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    newest = Window.partitionBy(*SERIES_KEYS).orderBy(F.desc("open_time"))
    ranked = clean.withColumn("_newest", F.row_number().over(newest))
    return ranked.filter(F.col("_newest") <= int(n)).select(*CANDLE_COLUMNS)


# ---------------------------------------------------------------- reports


def coverage_summary(clean: DataFrame) -> DataFrame:
    return clean.groupBy("symbol", "interval").agg(
        F.min("open_time").alias("first_open_time"),
        F.max("open_time").alias("last_open_time"),
        F.count(F.lit(1)).alias("bars"),
    )


def symbol_row_counts(raw: DataFrame) -> DataFrame:
    """Raw line count per symbol text as written, most frequent first."""
    return raw.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"))


def missing_value_profile(df: DataFrame) -> DataFrame:
    """Null cells per column, largest first (ties by name), complete columns omitted."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in df.columns])
    stack = F.stack(
        F.lit(len(df.columns)), *[x for c in df.columns for x in (F.lit(c), F.col(f"`{c}`"))]
    ).alias("column_name", "missing")
    return (
        counts.select(stack)
        .filter(F.col("missing") > 0)
        .orderBy(F.desc("missing"), F.asc("column_name"))
    )


def restated_bars(raw: DataFrame) -> DataFrame:
    """Bars saved more than once with differing (close, volume) values."""
    lines = parse_kline_lines(raw).filter(F.col("open_time").isNotNull())
    first = F.min_by(F.struct("close", "fetched_at"), "line_id")
    last = F.max_by(F.struct("close", "fetched_at"), "line_id")
    g = lines.groupBy(*BAR_KEYS).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct(F.struct("close", "volume")).alias("_variants"),
        first.alias("_first"),
        last.alias("_last"),
    )
    return g.filter(F.col("_variants") >= 2).select(
        *BAR_KEYS,
        "versions",
        F.col("_first.close").alias("first_close"),
        F.col("_last.close").alias("last_close"),
        F.col("_first.fetched_at").alias("first_fetched_at"),
        F.col("_last.fetched_at").alias("last_fetched_at"),
    )


def feed_freshness(raw: DataFrame, as_of=None, late_after: int = 86400) -> DataFrame:
    """Per series: bars, bars saved more than ``late_after`` seconds after close,
    bars saved before close, and the worst delay in whole seconds."""
    clean = clean_candle_lines(parse_kline_lines(raw), as_of)
    delay_us = F.unix_micros(F.col("fetched_at")) - F.unix_micros(F.col("close_time"))
    return clean.groupBy("symbol", "interval").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(delay_us > F.lit(late_after * 1_000_000)).cast("long").alias("late_bars"),
        F.count_if(delay_us < 0).cast("long").alias("early_bars"),
        F.max(F.floor(delay_us / F.lit(1_000_000))).cast("long").alias("max_delay_seconds"),
    )


def intraday_to_daily(clean: DataFrame) -> DataFrame:
    """Roll intraday bars up to UTC-day bars per (symbol, source interval)."""
    intraday = clean.filter(F.col("interval") != "1d").withColumn("date", F.to_date("open_time"))
    return intraday.groupBy("symbol", F.col("interval").alias("source_interval"), "date").agg(
        F.min_by("open", "open_time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "open_time").alias("close"),
        *[F.sum(c).alias(c) for c in VOLUME_COLUMNS],
        F.count(F.lit(1)).alias("bars"),
    )


def listing_violations(clean: DataFrame, listing: DataFrame) -> DataFrame:
    """Clean bars of pairs missing from the listing, or outside the listed period."""
    lst = listing.select(
        clean_symbol("symbol").alias("symbol"),
        F.col("listed_at").cast("timestamp").alias("listed_at"),
        F.col("delisted_at").cast("timestamp").alias("delisted_at"),
        F.lit(True).alias("_listed"),
    )
    j = clean.select("symbol", "interval", "open_time").join(lst, "symbol", "left")
    reason = (
        F.when(F.col("_listed").isNull(), F.lit("unlisted"))
        .when(F.col("open_time") < F.col("listed_at"), F.lit("before_listing"))
        .when(
            F.col("delisted_at").isNotNull() & (F.col("open_time") > F.col("delisted_at")),
            F.lit("after_delisting"),
        )
    )
    return j.select("symbol", "interval", "open_time", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def volume_spikes(features: DataFrame, threshold: float = 3.0) -> DataFrame:
    return features.filter(F.col("volume_zscore_24d") >= F.lit(float(threshold))).select(
        "symbol", "interval", "open_time", "volume", "volume_zscore_24d", "return_1d"
    )


def raw_line_text(raw: DataFrame) -> DataFrame:
    """The thirteen text columns of raw lines, without line ids, files or fetch times."""
    return raw.select(*KLINE_TEXT_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of the same rules, over the raw tables registered as
# views under their own names; used by the tests to cross-check the jobs.

PARSED_KLINE_LINES_SQL = r"""
WITH t AS (
  SELECT line_id, feed_file, line_no, fetched_at,
         upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol,
         regexp_replace("interval", '^\s+|\s+$', '', 'g') AS "interval",
         regexp_replace(open_time, '^\s+|\s+$', '', 'g') AS ot,
         regexp_replace(close_time, '^\s+|\s+$', '', 'g') AS ct,
         regexp_replace(open, '^\s+|\s+$', '', 'g') AS o,
         regexp_replace(high, '^\s+|\s+$', '', 'g') AS h,
         regexp_replace(low, '^\s+|\s+$', '', 'g') AS l,
         regexp_replace(close, '^\s+|\s+$', '', 'g') AS c,
         regexp_replace(volume, '^\s+|\s+$', '', 'g') AS v,
         regexp_replace(quote_asset_volume, '^\s+|\s+$', '', 'g') AS qv,
         regexp_replace(number_of_trades, '^\s+|\s+$', '', 'g') AS nt,
         regexp_replace(taker_buy_base_asset_volume, '^\s+|\s+$', '', 'g') AS tb,
         regexp_replace(taker_buy_quote_asset_volume, '^\s+|\s+$', '', 'g') AS tq
  FROM kline_rows
)
SELECT line_id, feed_file, line_no, fetched_at, symbol, "interval",
  {ts:ot} AS open_time, {ts:ct} AS close_time,
  {num:o} AS open, {num:h} AS high, {num:l} AS low, {num:c} AS close, {num:v} AS volume,
  {num:qv} AS quote_asset_volume, {num:nt} AS number_of_trades,
  {num:tb} AS taker_buy_base_asset_volume, {num:tq} AS taker_buy_quote_asset_volume
FROM t
"""


def _expand_sql_macros(sql: str) -> str:
    import re

    num = (
        "(CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        "OR regexp_full_match(lower({x}), '[+-]?(inf|infinity)') THEN TRY_CAST({x} AS DOUBLE) END)"
    )
    iso = "[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,9}})?)?"
    ts = (
        "(CASE WHEN regexp_full_match({x}, '" + iso + "(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)') "
        "THEN TRY_CAST({x} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' "
        "WHEN regexp_full_match({x}, '" + iso + "') THEN TRY_CAST({x} AS TIMESTAMP) END)"
    )
    sql = re.sub(r"\{num:(\w+)\}", lambda m: num.format(x=m.group(1)), sql)
    return re.sub(r"\{ts:(\w+)\}", lambda m: ts.format(x=m.group(1)), sql)


PARSED_KLINE_LINES_SQL = _expand_sql_macros(PARSED_KLINE_LINES_SQL)

CLEAN_CANDLE_LINES_SQL = (
    "WITH p AS (" + PARSED_KLINE_LINES_SQL + r"""),
closed AS (
  SELECT * FROM p
  WHERE close_time <= (now() AT TIME ZONE 'UTC')
    AND symbol IS NOT NULL AND "interval" IS NOT NULL AND open_time IS NOT NULL
    AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND volume IS NOT NULL AND quote_asset_volume IS NOT NULL AND number_of_trades IS NOT NULL
    AND taker_buy_base_asset_volume IS NOT NULL AND taker_buy_quote_asset_volume IS NOT NULL
),
last AS (
  SELECT * FROM closed
  QUALIFY row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY line_id DESC) = 1
)
SELECT * FROM last
WHERE close_time > open_time AND open > 0 AND high > 0 AND low > 0 AND close > 0
  AND volume >= 0 AND quote_asset_volume >= 0 AND number_of_trades >= 0
  AND taker_buy_base_asset_volume >= 0 AND taker_buy_quote_asset_volume >= 0
  AND high >= greatest(open, close) AND low <= least(open, close) AND high >= low
"""
)

CLEAN_CANDLES_SQL = (
    "SELECT open_time, open, high, low, close, volume, close_time, quote_asset_volume,\n"
    "       number_of_trades, taker_buy_base_asset_volume, taker_buy_quote_asset_volume,\n"
    '       symbol, "interval"\nFROM (' + CLEAN_CANDLE_LINES_SQL + ")"
)


def _fin(x: str) -> str:
    return f"(CASE WHEN isfinite({x}) THEN {x} END)"


def _features_sql() -> str:
    w = 'OVER (PARTITION BY symbol, "interval" ORDER BY open_time'
    parts = []
    for n in RETURN_PERIODS:
        parts.append(f"close / nullif(lag(close, {n}) {w}), 0) - 1 AS return_{n}d")
    parts.append(
        f"CASE WHEN close / nullif(lag(close) {w}), 0) > 0 "
        f"THEN ln(close / nullif(lag(close) {w}), 0)) END AS log_return_1d"
    )
    for n in SMA_WINDOWS:
        fr = f"{w} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
        parts.append(f"CASE WHEN count(close) {fr} = {n} THEN avg(close) {fr} END AS sma_{n}d")
    for n in EMA_SPANS:
        a = 2.0 / (n + 1)
        parts.append(
            f"list_reduce(list(close) {w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
            f"lambda s, v: {1 - a!r} * s + {a!r} * v) AS ema_{n}d"
        )
    parts += [
        "(high - low) / nullif(close, 0) AS high_low_range",
        "(close - open) / nullif(open, 0) AS open_close_range",
        "abs(close - open) / nullif(open, 0) AS body_size",
        "(high - greatest(open, close)) / nullif(open, 0) AS upper_wick",
        "(least(open, close) - low) / nullif(open, 0) AS lower_wick",
        f"volume / nullif(lag(volume) {w}), 0) - 1 AS volume_change_1d",
        f"quote_asset_volume / nullif(lag(quote_asset_volume) {w}), 0) - 1 AS quote_volume_change_1d",
        f"number_of_trades / nullif(lag(number_of_trades) {w}), 0) - 1 AS trade_count_change_1d",
        f"lead(close) {w}) AS target_close_next_1d",
        f"lead(close) {w}) / nullif(close, 0) - 1 AS target_return_next_1d",
    ]
    vf = f"{w} ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)"
    parts.append(f"CASE WHEN count(volume) {vf} = 24 THEN avg(volume) {vf} END AS volume_sma_24d")
    parts.append(f"CASE WHEN count(volume) {vf} = 24 THEN stddev_samp(volume) {vf} END AS _vstd")
    stage1 = ",\n  ".join(parts)
    vol = []
    for n in VOLATILITY_WINDOWS:
        fr = f"{w} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
        vol.append(
            f"CASE WHEN count(log_return_1d) {fr} = {n} THEN stddev_samp(log_return_1d) {fr} END "
            f"AS volatility_{n}d"
        )
    stage2 = ",\n  ".join(vol)
    cols = ", ".join(
        (f"{_fin(c)} AS {c}" if c not in BAR_KEYS else f'"{c}"' if c == "interval" else c)
        for c in FEATURE_COLUMNS
    )
    zs = "(volume - volume_sma_24d) / nullif(_vstd, 0) AS volume_zscore_24d"
    return (
        "WITH clean AS (" + CLEAN_CANDLES_SQL + "),\n"
        "s1 AS (SELECT *,\n  " + stage1 + "\nFROM clean),\n"
        "s2 AS (SELECT *,\n  " + stage2 + ",\n  " + zs + "\nFROM s1),\n"
        "s3 AS (SELECT " + cols + " FROM s2)\n"
        "SELECT * FROM s3 WHERE " + " AND ".join(
            f'"{c}" IS NOT NULL' for c in FEATURE_COLUMNS
        )
    )


CANDLE_FEATURES_SQL = _features_sql()


# Reports over clean candles, as independent statements of the same rules.

CANDLE_GAP_REPORT_SQL = (
    "WITH c AS (" + CLEAN_CANDLES_SQL + r"""),
s AS (
  SELECT symbol, "interval", open_time,
         lag(open_time) OVER (PARTITION BY symbol, "interval" ORDER BY open_time) AS prev_open_time
  FROM c
)
SELECT symbol, "interval", open_time, prev_open_time,
       CAST(floor((epoch_us(open_time) - epoch_us(prev_open_time)) / 1000000.0) AS BIGINT) AS step_seconds
FROM s
WHERE prev_open_time IS NOT NULL
  AND coalesce(epoch_us(open_time) - epoch_us(prev_open_time) <>
      CASE "interval" WHEN '1s' THEN 1000000 WHEN '1h' THEN 3600000000
                      WHEN '4h' THEN 14400000000 WHEN '1d' THEN 86400000000 END, true)
"""
)

CANDLE_COVERAGE_SUMMARY_SQL = (
    'SELECT symbol, "interval", min(open_time) AS first_open_time, max(open_time) AS last_open_time,\n'
    "       count(*) AS bars\nFROM (" + CLEAN_CANDLES_SQL + ')\nGROUP BY symbol, "interval"'
)

SYMBOL_ROW_COUNTS_SQL = "SELECT symbol, count(*) AS rows FROM kline_rows GROUP BY symbol"

_RAW_KLINE_COLUMNS = ["line_id", "feed_file", "line_no", "fetched_at", *KLINE_TEXT_COLUMNS]

MISSING_VALUE_PROFILE_SQL = (
    "SELECT column_name, missing FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS missing "
        "FROM kline_rows"
        for c in _RAW_KLINE_COLUMNS
    )
    + "\n) WHERE missing > 0"
)

CANDLE_CLEANING_AUDIT_SQL = (
    "WITH p AS (" + PARSED_KLINE_LINES_SQL + r"""),
f AS (
  SELECT *,
    coalesce(close_time <= (now() AT TIME ZONE 'UTC'), false) AS closed,
    (symbol IS NOT NULL AND "interval" IS NOT NULL AND open_time IS NOT NULL AND close_time IS NOT NULL
     AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
     AND volume IS NOT NULL AND quote_asset_volume IS NOT NULL AND number_of_trades IS NOT NULL
     AND taker_buy_base_asset_volume IS NOT NULL AND taker_buy_quote_asset_volume IS NOT NULL) AS complete
  FROM p
),
b AS (
  SELECT *, max(CASE WHEN closed AND complete THEN line_id END)
            OVER (PARTITION BY symbol, "interval", open_time) AS best
  FROM f
),
s AS (
  SELECT CASE WHEN NOT closed THEN 2 WHEN NOT complete THEN 3 WHEN line_id <> best THEN 4
              WHEN NOT coalesce(close_time > open_time AND open > 0 AND high > 0 AND low > 0 AND close > 0
                   AND volume >= 0 AND quote_asset_volume >= 0 AND number_of_trades >= 0
                   AND taker_buy_base_asset_volume >= 0 AND taker_buy_quote_asset_volume >= 0
                   AND high >= greatest(open, close) AND low <= least(open, close) AND high >= low, false)
              THEN 5 ELSE 6 END AS step_no
  FROM b
),
counts AS (
  SELECT step_no, count(*) AS n FROM s GROUP BY step_no
  UNION ALL SELECT 1, count(*) FROM kline_rows
),
steps(step_no, step) AS (
  VALUES (1, 'input'), (2, 'unclosed_or_no_close'), (3, 'missing_value'),
         (4, 'duplicate'), (5, 'invalid'), (6, 'output')
)
SELECT step, CAST(steps.step_no AS INTEGER) AS step_no, CAST(coalesce(n, 0) AS BIGINT) AS rows
FROM steps LEFT JOIN counts USING (step_no)
"""
)

LATEST_CANDLES_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
    '(PARTITION BY symbol, "interval" ORDER BY open_time DESC) AS rn FROM ('
    + CLEAN_CANDLES_SQL + ")) WHERE rn <= 730"
)

EMA_SERIES_SQL = (
    "WITH c AS (" + CLEAN_CANDLES_SQL + "),\ne AS (\n  SELECT symbol, \"interval\", open_time, "
    "list_filter(list(close) OVER (PARTITION BY symbol, \"interval\" ORDER BY open_time "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), lambda v: isfinite(v)) AS xs\n  FROM c\n)\n"
    + "\nUNION ALL\n".join(
        f"SELECT symbol, \"interval\", open_time, CAST({n} AS INTEGER) AS span, "
        f"CASE WHEN len(xs) > 0 THEN list_reduce(xs, lambda s, v: {1 - 2.0 / (n + 1)!r} * s + "
        f"{2.0 / (n + 1)!r} * v) END AS ema FROM e"
        for n in EMA_SPANS
    )
)

RESTATED_BARS_SQL = (
    "WITH p AS (" + PARSED_KLINE_LINES_SQL + r""")
SELECT symbol, "interval", open_time, count(*) AS versions,
       arg_min_null(close, line_id) AS first_close, arg_max_null(close, line_id) AS last_close,
       arg_min_null(fetched_at, line_id) AS first_fetched_at, arg_max_null(fetched_at, line_id) AS last_fetched_at
FROM p
WHERE open_time IS NOT NULL
GROUP BY symbol, "interval", open_time
HAVING count(DISTINCT (close, volume)) >= 2
"""
)

FEED_FRESHNESS_SQL = (
    "WITH c AS (" + CLEAN_CANDLE_LINES_SQL + r"""),
d AS (SELECT symbol, "interval", epoch_us(fetched_at) - epoch_us(close_time) AS delay_us FROM c)
SELECT symbol, "interval", count(*) AS bars,
       CAST(count(*) FILTER (WHERE delay_us > 86400000000) AS BIGINT) AS late_bars,
       CAST(count(*) FILTER (WHERE delay_us < 0) AS BIGINT) AS early_bars,
       CAST(max(floor(delay_us / 1000000.0)) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY symbol, "interval"
"""
)

INTRADAY_TO_DAILY_BARS_SQL = (
    "WITH c AS (" + CLEAN_CANDLES_SQL + r""")
SELECT symbol, "interval" AS source_interval, CAST(open_time AS DATE) AS date,
       arg_min(open, open_time) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, open_time) AS close, sum(volume) AS volume,
       sum(quote_asset_volume) AS quote_asset_volume, sum(number_of_trades) AS number_of_trades,
       sum(taker_buy_base_asset_volume) AS taker_buy_base_asset_volume,
       sum(taker_buy_quote_asset_volume) AS taker_buy_quote_asset_volume, count(*) AS bars
FROM c WHERE "interval" <> '1d'
GROUP BY symbol, "interval", CAST(open_time AS DATE)
"""
)

LISTING_WINDOW_VIOLATIONS_SQL = (
    "WITH c AS (" + CLEAN_CANDLES_SQL + r"""),
l AS (SELECT upper(trim(symbol)) AS symbol, listed_at, delisted_at FROM symbol_listing),
r AS (
  SELECT c.symbol, c."interval", c.open_time,
         CASE WHEN l.symbol IS NULL THEN 'unlisted'
              WHEN c.open_time < l.listed_at THEN 'before_listing'
              WHEN l.delisted_at IS NOT NULL AND c.open_time > l.delisted_at THEN 'after_delisting' END AS reason
  FROM c LEFT JOIN l ON c.symbol = l.symbol
)
SELECT * FROM r WHERE reason IS NOT NULL
"""
)

VOLUME_SPIKE_ALERTS_SQL = (
    'SELECT symbol, "interval", open_time, volume, volume_zscore_24d, return_1d FROM ('
    + CANDLE_FEATURES_SQL + ") WHERE volume_zscore_24d >= 3"
)
