"""Fear-and-greed jobs: clean daily scores, daily features, and the tracked-pair grid.

The index is one market-wide daily series, so its windows run over one row per
calendar day; the series is computed once and then joined to the
(symbol, date) grid of the tracked pairs' daily candles.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.arithmetic import non_finite
from tickframe.functions.parsing import strip_text
from tickframe.operators.calendar import densify_calendar, full_window
from tickframe.operators.dedupe import keep_last
from tickframe.operators.quality import require_clean, rule_table
from tickframe.session import shared_dir
from tickframe.sources.payloads import decode_sentiment_index

log = logging.getLogger(__name__)

# The five index labels accepted as written.
LABELS = ["Extreme Fear", "Fear", "Neutral", "Greed", "Extreme Greed"]
# Inclusive score bands, in label order: flag name, low, high.
BANDS = [
    ("is_extreme_fear", 0, 24),
    ("is_fear", 25, 44),
    ("is_neutral", 45, 55),
    ("is_greed", 56, 74),
    ("is_extreme_greed", 75, 100),
]
TRACKED_SYMBOLS = ("BTCUSDT", "ETHUSDT", "SOLUSDT")
CHANGE_DAYS = (1, 7, 14)
SMA_DAYS = (3, 7, 14, 30)
STD_DAYS = (7, 30)

SENTIMENT_COLUMNS = ["fear_greed_value", "date", "fear_greed_classification"]
SERIES_FEATURE_COLUMNS = (
    ["date", "fear_greed_value"]
    + [f"fear_greed_change_{n}d" for n in CHANGE_DAYS]
    + [f"fear_greed_sma_{n}" for n in SMA_DAYS]
    + [f"fear_greed_std_{n}" for n in STD_DAYS]
    + ["normalized_fear_greed", "fear_greed_distance_from_neutral"]
    + [b[0] for b in BANDS]
)
GRID_FEATURE_COLUMNS = ["symbol"] + SERIES_FEATURE_COLUMNS


def validated_records(payloads: DataFrame) -> DataFrame:
    """Decoded records with a number, a date and an accepted label, score in [0, 100]."""
    recs = decode_sentiment_index(payloads).withColumn("label", strip_text("classification"))
    return recs.filter(
        F.col("value").isNotNull()
        & F.col("date").isNotNull()
        & F.col("label").isNotNull()
        & F.col("value").between(0, 100)
        & F.col("label").isin(*LABELS)
    )


def clean_sentiment(payloads: DataFrame) -> DataFrame:
    """One clean score per UTC day; the last record in input order wins."""
    recs = validated_records(payloads)
    last = keep_last(recs.select("date", "payload_id", "pos", "value", "label"), ["date"], ["payload_id", "pos"])
    return last.select(
        F.col("value").alias("fear_greed_value"),
        "date",
        F.col("label").alias("fear_greed_classification"),
    )


def _in_band(v: Column) -> Column:
    cond = F.lit(False)
    for _, lo, hi in BANDS:
        cond = cond | v.between(lo, hi)
    return cond


def sentiment_input_check(payloads: DataFrame) -> DataFrame:
    """Rule counts over every decoded record, before cleaning.

    ``duplicate_date`` counts the records beyond one a date, undated ones included.
    """
    recs = decode_sentiment_index(payloads)
    v = F.col("value")
    rules = [
        ("bad_date", F.count_if(F.col("date").isNull())),
        ("non_numeric", F.count_if(v.isNull())),
        ("out_of_range", F.count_if(v.isNotNull() & ~v.between(0, 100))),
        ("bad_label", F.count_if(~F.coalesce(strip_text("classification").isin(*LABELS), F.lit(False)))),
        ("between_bands", F.count_if(v.between(0, 100) & ~_in_band(v))),
        ("duplicate_date", F.count(F.lit(1)) - F.count_distinct("date")),
    ]
    return rule_table(recs, rules)


def check_series_input(clean: DataFrame) -> DataFrame:
    """Rules the daily series must pass before features: dates, numbers, range, repeats."""
    v = F.col("fear_greed_value")
    return rule_table(
        clean,
        [
            ("bad_date", F.count_if(F.col("date").isNull())),
            ("non_numeric", F.count_if(v.isNull())),
            ("out_of_range", F.count_if(v.isNotNull() & ~v.between(0, 100))),
            ("duplicate_date", F.count(F.col("date")) - F.count_distinct("date")),
        ],
    )


def series_features_unchecked(clean: DataFrame) -> DataFrame:
    """Daily features on a gap-filled calendar, without the band check."""
    daily = densify_calendar(clean.select("date", "fear_greed_value"), "date")
    w = Window.orderBy("date")
    v = F.col("fear_greed_value")
    cols: list[Column] = [F.col("date"), v]
    for n in CHANGE_DAYS:
        cols.append((v - F.lag(v, n).over(w)).alias(f"fear_greed_change_{n}d"))
    for n in SMA_DAYS:
        cols.append(full_window(F.avg, "fear_greed_value", n, w).alias(f"fear_greed_sma_{n}"))
    for n in STD_DAYS:
        cols.append(full_window(F.stddev_samp, "fear_greed_value", n, w).alias(f"fear_greed_std_{n}"))
    cols.append(((v - 50) / 50).alias("normalized_fear_greed"))
    cols.append(F.abs(v - 50).alias("fear_greed_distance_from_neutral"))
    for name, lo, hi in BANDS:
        cols.append(F.when(v.isNotNull(), v.between(lo, hi).cast("tinyint")).alias(name))
    return daily.select(*cols)


def sentiment_feature_check(features: DataFrame) -> DataFrame:
    """Rule counts over daily features before they are published."""
    v = F.col("fear_greed_value")
    others = [c for c in SERIES_FEATURE_COLUMNS if c not in ("date", "fear_greed_value")]
    any_feature = F.lit(False)
    for c in others:
        any_feature = any_feature | F.col(c).isNotNull()
    flag_sum = sum((F.coalesce(F.col(b[0]).cast("int"), F.lit(0)) for b in BANDS), F.lit(0))
    any_nf = F.lit(False)
    for c in SERIES_FEATURE_COLUMNS[1:]:
        if not c.startswith("is_"):
            any_nf = any_nf | non_finite(F.col(c))
    n = F.col("normalized_fear_greed")
    rules = [
        ("features_without_value", F.count_if(v.isNull() & any_feature)),
        ("not_one_band", F.count_if(v.isNotNull() & (flag_sum != 1))),
        ("normalized_out_of_range", F.count_if(n.isNotNull() & ~n.between(-1, 1))),
        ("negative_distance", F.count_if(F.col("fear_greed_distance_from_neutral") < 0)),
        ("non_finite", F.count_if(any_nf)),
    ]
    return rule_table(features, rules)


def sentiment_series_features(clean: DataFrame, *, check: bool = True) -> DataFrame:
    """Daily fear-and-greed features.

    Validates the input (dates unique, scores in [0, 100]) and the output
    (exactly one band per valued day, finite values) with one aggregate each,
    raising ``ValueError`` on a violation.  Warm-up and gap rows are kept, and
    every value depends only on earlier days.
    """
    if check:
        require_clean(check_series_input(clean), ValueError, "sentiment input")
    feats = series_features_unchecked(clean)
    if check:
        require_clean(sentiment_feature_check(feats), ValueError, "sentiment features")
    return feats


# ---------------------------------------------------------------- grid of tracked pairs


def daily_bar_keys(clean_candles: DataFrame, symbols: Sequence[str] = TRACKED_SYMBOLS,
                   interval: str = "1d") -> DataFrame:
    """(symbol, UTC date of open_time) of every clean candle of the given pairs, repeats included."""
    wanted = clean_candles.filter(F.col("symbol").isin(*symbols) & (F.col("interval") == interval))
    return wanted.select("symbol", F.to_date("open_time").alias("date"))


def candle_grid(clean_candles: DataFrame, symbols: Sequence[str] = TRACKED_SYMBOLS, interval: str = "1d") -> DataFrame:
    """Distinct (symbol, UTC date of open_time) of clean candles of the given pairs."""
    return daily_bar_keys(clean_candles, symbols, interval).distinct()


def grid_gaps(grid: DataFrame, symbols: Sequence[str] = TRACKED_SYMBOLS) -> DataFrame:
    """Grid dates on which some but not all pairs have a bar; lists the absent pairs."""
    want = F.array_sort(F.array(*[F.lit(s) for s in sorted(set(symbols))]))
    per_date = grid.groupBy("date").agg(F.array_sort(F.collect_set("symbol")).alias("_have"))
    out = per_date.select(
        "date",
        F.size("_have").cast("int").alias("present"),
        F.array_sort(F.array_except(want, F.col("_have"))).alias("missing"),
    )
    return out.filter(F.size("missing") > 0)


def check_grid(grid: DataFrame, symbols: Sequence[str] = TRACKED_SYMBOLS) -> None:
    """Raise ``ValueError`` for an absent pair, a repeated key or an incomplete date."""
    present = {r[0] for r in grid.select("symbol").distinct().collect()}
    absent = sorted(set(symbols) - present)
    if absent:
        raise ValueError(f"grid lacks symbols: {absent}")
    dup = grid.groupBy("symbol", "date").count().filter("count > 1").limit(5).collect()
    if dup:
        raise ValueError(f"grid has repeated keys, e.g. {[(r[0], str(r[1])) for r in dup]}")
    gaps = grid_gaps(grid, symbols).orderBy("date").limit(5).collect()
    if gaps:
        raise ValueError(
            "grid dates lack symbols, first five: "
            + ", ".join(f"{r['date']} {list(r['missing'])}" for r in gaps)
        )


def date_coverage_diff(grid: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Dates in exactly one of the grid and the sentiment series."""
    g = grid.select("date").distinct().withColumn("_g", F.lit(True))
    s = sentiment.select("date").distinct().withColumn("_s", F.lit(True))
    j = g.join(s, "date", "full")
    side = F.when(F.col("_s").isNull(), F.lit("grid_only")).when(F.col("_g").isNull(), F.lit("sentiment_only"))
    return j.select("date", side.alias("side")).filter(F.col("side").isNotNull())


def attach_to_grid(grid: DataFrame, series: DataFrame) -> DataFrame:
    """Left join of daily features onto the grid."""
    return grid.join(series, "date", "left").select(*GRID_FEATURE_COLUMNS)


def sentiment_grid_features(
    clean_candles: DataFrame,
    clean_index: DataFrame,
    symbols: Sequence[str] = TRACKED_SYMBOLS,
    interval: str = "1d",
    *,
    check: bool = True,
) -> DataFrame:
    """Sentiment features of every (symbol, date) of the tracked pairs' daily candles."""
    keys = daily_bar_keys(clean_candles, symbols, interval)
    if check:
        # Checked several times, then joined: a few rows a day, stored once.
        shared_dir(keys.sparkSession)
        keys = keys.checkpoint()
        check_grid(keys, symbols)
    grid = keys.distinct()
    series = sentiment_series_features(clean_index, check=check)
    if check:
        diff = date_coverage_diff(grid, clean_index).groupBy("side").count().collect()
        for r in diff:
            log.warning("sentiment coverage: %s dates %s", r["count"], r["side"])
    return attach_to_grid(grid, series)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of the decoding, cleaning and daily features, over
# the raw table registered as a view under its own name.

_SQL_NUMBER = r"[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))"

DECODE_SENTIMENT_INDEX_SQL = r"""
WITH d AS (
  SELECT payload_id, json_extract(payload, '$.data') AS data
  FROM sentiment_payloads
  WHERE json_valid(payload) AND json_type(payload, '$.data') = 'ARRAY'
),
r AS (SELECT payload_id, unnest(range(CAST(json_array_length(data) AS BIGINT))) AS pos, data FROM d),
x AS (
  SELECT payload_id, pos,
    regexp_replace(json_extract_string(data, '$[' || pos || '].value'), '^\s+|\s+$', '', 'g') AS v,
    json_extract_string(data, '$[' || pos || '].value_classification') AS classification,
    regexp_replace(json_extract_string(data, '$[' || pos || '].timestamp'), '^\s+|\s+$', '', 'g') AS ts
  FROM r
)
SELECT payload_id, CAST(pos AS INTEGER) AS pos,
  CASE WHEN regexp_full_match(v, '""" + _SQL_NUMBER + r"""') THEN TRY_CAST(v AS DOUBLE) END AS value,
  classification,
  CASE WHEN regexp_full_match(ts, '[+-]?[0-9]{1,12}')
       THEN CAST(to_timestamp(CAST(ts AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) END AS date
FROM x
"""

VALIDATED_SENTIMENT_RECORDS_SQL = (
    "WITH d AS (" + DECODE_SENTIMENT_INDEX_SQL + r"""),
v AS (
  SELECT payload_id, pos, value, date,
         regexp_replace(classification, '^\s+|\s+$', '', 'g') AS label
  FROM d
  WHERE value IS NOT NULL AND date IS NOT NULL AND classification IS NOT NULL AND value BETWEEN 0 AND 100
)
SELECT * FROM v
WHERE label IN ('Extreme Fear', 'Fear', 'Neutral', 'Greed', 'Extreme Greed')
"""
)

CLEAN_SENTIMENT_SQL = (
    "SELECT value AS fear_greed_value, date, label AS fear_greed_classification\n"
    "FROM (" + VALIDATED_SENTIMENT_RECORDS_SQL + ")\n"
    "QUALIFY row_number() OVER (PARTITION BY date ORDER BY payload_id DESC, pos DESC) = 1"
)


def _series_features_sql() -> str:
    o = "OVER (ORDER BY date{})"
    frame = " ROWS BETWEEN {} PRECEDING AND CURRENT ROW"
    cols = ["date", "v AS fear_greed_value"]
    cols += [f"v - lag(v, {n}) {o.format('')} AS fear_greed_change_{n}d" for n in CHANGE_DAYS]
    for n in SMA_DAYS:
        w = o.format(frame.format(n - 1))
        cols.append(f"CASE WHEN count(v) {w} = {n} THEN avg(v) {w} END AS fear_greed_sma_{n}")
    for n in STD_DAYS:
        w = o.format(frame.format(n - 1))
        cols.append(f"CASE WHEN count(v) {w} = {n} THEN stddev_samp(v) {w} END AS fear_greed_std_{n}")
    cols += ["(v - 50) / 50 AS normalized_fear_greed", "abs(v - 50) AS fear_greed_distance_from_neutral"]
    cols += [f"CAST(v BETWEEN {lo} AND {hi} AS TINYINT) AS {name}" for name, lo, hi in BANDS]
    return (
        "WITH c AS (" + CLEAN_SENTIMENT_SQL + "),\n"
        "cal AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date "
        "FROM c),\n"
        "s AS (SELECT cal.date, c.fear_greed_value AS v FROM cal LEFT JOIN c ON cal.date = c.date)\n"
        "SELECT " + ",\n  ".join(cols) + "\nFROM s"
    )


SENTIMENT_SERIES_FEATURES_SQL = _series_features_sql()


def _grid_sql(symbols=TRACKED_SYMBOLS, interval: str = "1d") -> str:
    from tickframe.plans.candles import CLEAN_CANDLES_SQL

    listed = ", ".join(f"'{s}'" for s in symbols)
    return (
        "SELECT DISTINCT symbol, CAST(open_time AS DATE) AS date FROM (" + CLEAN_CANDLES_SQL + ")\n"
        f"WHERE symbol IN ({listed}) AND \"interval\" = '{interval}'"
    )


SENTIMENT_GRID_FEATURES_SQL = (
    "WITH g AS (" + _grid_sql() + "),\nf AS (" + SENTIMENT_SERIES_FEATURES_SQL + ")\n"
    "SELECT g.symbol, f.* REPLACE (g.date AS date) FROM g LEFT JOIN f ON g.date = f.date"
)

GRID_CHECK_SQL = (
    "WITH g AS (" + _grid_sql() + "),\n"
    "d AS (SELECT date, list(symbol) AS syms, count(DISTINCT symbol) AS n FROM g GROUP BY date)\n"
    "SELECT date, CAST(n AS INTEGER) AS present,\n"
    "  list_sort(list_filter([" + ", ".join(f"'{s}'" for s in TRACKED_SYMBOLS) + "], "
    "lambda s: NOT list_contains(syms, s))) AS missing\n"
    f"FROM d WHERE n < {len(TRACKED_SYMBOLS)}"
)

SENTIMENT_DATE_COVERAGE_DIFF_SQL = (
    "WITH g AS (SELECT DISTINCT date FROM (" + _grid_sql() + ")),\n"
    "s AS (SELECT DISTINCT date FROM (" + CLEAN_SENTIMENT_SQL + "))\n"
    "SELECT date, 'grid_only' AS side FROM (SELECT date FROM g EXCEPT SELECT date FROM s)\n"
    "UNION ALL\n"
    "SELECT date, 'sentiment_only' AS side FROM (SELECT date FROM s EXCEPT SELECT date FROM g)"
)
