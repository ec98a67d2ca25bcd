"""Market-chart jobs: clean daily price, cap and volume per pair, and their features.

Saved market-chart documents map pair symbols to three lists of
``[epoch ms, value]`` points.  Cleaning joins the three lists of a pair entry
on the exact millisecond, takes the UTC date, keeps completed days, validates,
and keeps the last row per (symbol, date) in input order (document, then key
position, then list position), so the later of two keys naming one pair wins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.arithmetic import finite_or_null, safe_div
from tickframe.functions.parsing import clean_symbol, strip_text
from tickframe.operators.dedupe import keep_last
from tickframe.operators.quality import rule_table
from tickframe.sources.payloads import MARKET_METRICS, decode_market_chart, market_documents

# Largest epoch milliseconds taken as a time (the end of year 9999); larger
# stamps are junk and give no date instead of an overflow.
MAX_EPOCH_MS = 253_402_300_799_999

# List positions of a row's three points.
POSITIONS = ["_pos_prices", "_pos_market_caps", "_pos_total_volumes"]
MARKET_COLUMNS = [
    "symbol",
    "coingecko_id",
    "date",
    "coingecko_price_usd",
    "coingecko_market_cap_usd",
    "coingecko_total_volume_usd",
]
MARKET_FEATURE_COLUMNS = [
    "symbol",
    "coingecko_id",
    "date",
    "market_cap_usd",
    "market_cap_change_1d",
    "total_volume_usd",
    "total_volume_change_1d",
    "volume_to_market_cap",
    "estimated_circulating_supply",
]


def as_of_date(as_of=None) -> Column:
    """UTC date of the cutoff (default today)."""
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc)
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(dt.timezone.utc)
        as_of = as_of.date()
    if isinstance(as_of, str):
        return F.to_date(F.lit(as_of).cast("timestamp"))
    return F.lit(as_of)


def aligned_points(payloads: DataFrame) -> DataFrame:
    """Three-way inner join of each pair entry's lists on the exact millisecond.

    The points of one stamp are gathered and combined, so every document is
    decoded once; a stamp missing from a list gives no row, and repeated
    stamps multiply.
    """
    pts = decode_market_chart(payloads).filter(F.col("ts_ms").isNotNull())
    names = {"prices": "coingecko_price_usd", "market_caps": "coingecko_market_cap_usd",
             "total_volumes": "coingecko_total_volume_usd"}

    def points(metric: str) -> Column:
        return F.collect_list(F.when(F.col("metric") == metric, F.struct("value", "pos"))).alias(metric)

    out = pts.groupBy("payload_id", "key_pos", "ts_ms").agg(
        F.first("symbol_key").alias("symbol_key"),
        F.first("coingecko_id").alias("coingecko_id"),
        *[points(m) for m in names],
    )
    for metric, value in names.items():
        out = out.withColumn(metric, F.explode(metric))
        out = out.withColumn(value, F.col(f"{metric}.value")).withColumn(f"_pos_{metric}", F.col(f"{metric}.pos"))
    return out.drop(*names)


def _typed_points(payloads: DataFrame) -> DataFrame:
    j = aligned_points(payloads)
    return j.select(
        "payload_id",
        "key_pos",
        *POSITIONS,
        clean_symbol("symbol_key").alias("symbol"),
        F.coalesce(strip_text("coingecko_id"), F.lit("")).alias("coingecko_id"),
        F.to_date(F.when(F.abs(F.col("ts_ms")) <= F.lit(MAX_EPOCH_MS), F.timestamp_millis(F.col("ts_ms"))))
        .alias("date"),
        "coingecko_price_usd",
        "coingecko_market_cap_usd",
        "coingecko_total_volume_usd",
    )


def _values_present() -> Column:
    return (
        F.col("coingecko_price_usd").isNotNull()
        & F.col("coingecko_market_cap_usd").isNotNull()
        & F.col("coingecko_total_volume_usd").isNotNull()
    )


def _valid_row() -> Column:
    return F.coalesce(
        (F.col("symbol") != "")
        & (F.col("coingecko_id") != "")
        & (F.col("coingecko_price_usd") > 0)
        & (F.col("coingecko_market_cap_usd") >= 0)
        & (F.col("coingecko_total_volume_usd") >= 0),
        F.lit(False),
    )


ORDER = ["payload_id", "key_pos", *POSITIONS]


def validated_market_rows(payloads: DataFrame, as_of=None) -> DataFrame:
    """Joined rows of valid documents that pass the day cutoff, null and validity steps."""
    pts = _typed_points(payloads)
    return (
        pts.filter(F.col("date") < as_of_date(as_of))
        .filter(_values_present())
        .filter(_valid_row())
    )


def clean_market_chart(payloads: DataFrame, as_of=None) -> DataFrame:
    """Clean daily market rows: one per (symbol, date)."""
    rows = validated_market_rows(payloads, as_of)
    return keep_last(rows, ["symbol", "date"], ORDER).select(*MARKET_COLUMNS)


def market_cleaning_audit(payloads: DataFrame, as_of=None) -> DataFrame:
    """Documents rejected, joined rows, and rows removed at each later step.

    Valid rows beyond one a pair and day are duplicates, so counts a day give
    every step.
    """
    done = F.coalesce(F.col("date") < as_of_date(as_of), F.lit(False))
    present, valid = _values_present(), _valid_row()
    days = _typed_points(payloads).groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(~done).alias("_not_done"),
        F.count_if(done & ~present).alias("_missing"),
        F.count_if(done & present & ~valid).alias("_invalid"),
        F.count_if(done & present & valid).alias("_valid"),
    )
    kept = F.count_if(F.col("_valid") > 0)
    rejected = rule_table(market_documents(payloads), [
        ("rejected_documents", F.count_if(F.col("reason").isNotNull())),
    ], "step", "step_no", "rows")
    return rejected.unionByName(rule_table(days, [
        ("joined", F.sum("_rows")),
        ("not_completed_day", F.sum("_not_done")),
        ("missing_value", F.sum("_missing")),
        ("invalid", F.sum("_invalid")),
        ("duplicate", F.sum("_valid") - kept),
        ("output", kept),
    ], "step", "step_no", "rows", first_no=2))


def market_features(market: DataFrame, *, trim: bool = True, order: Sequence[str] = ()) -> DataFrame:
    """Daily market-cap and volume changes, turnover and implied supply per pair.

    A pair's daily series holds one row per day, so the per-symbol window is
    bounded by the calendar.  The clean market table has one row per pair and
    day; for a table that may repeat them, ``order`` names the columns that
    spell its input order, and the last complete row of each day counts.
    """
    if order:
        typed = market.withColumns({"symbol": clean_symbol("symbol"), "date": F.col("date").cast("date")})
        market = keep_last(typed.dropna(subset=MARKET_COLUMNS), ["symbol", "date"], order)
    m = market.select(
        clean_symbol("symbol").alias("symbol"),
        strip_text("coingecko_id").alias("coingecko_id"),
        F.col("date").cast("date").alias("date"),
        F.col("coingecko_price_usd").cast("double").alias("price"),
        F.col("coingecko_market_cap_usd").cast("double").alias("cap"),
        F.col("coingecko_total_volume_usd").cast("double").alias("vol"),
    ).filter(
        F.coalesce((F.col("cap") > 0) & (F.col("price") > 0) & (F.col("vol") >= 0), F.lit(False))
    )
    w = Window.partitionBy("symbol").orderBy("date")
    out = m.select(
        "symbol",
        "coingecko_id",
        "date",
        finite_or_null(F.col("cap")).alias("market_cap_usd"),
        (safe_div(F.col("cap"), F.lag("cap").over(w)) - 1).alias("market_cap_change_1d"),
        finite_or_null(F.col("vol")).alias("total_volume_usd"),
        (safe_div(F.col("vol"), F.lag("vol").over(w)) - 1).alias("total_volume_change_1d"),
        safe_div(F.col("vol"), F.col("cap")).alias("volume_to_market_cap"),
        safe_div(F.col("cap"), F.col("price")).alias("estimated_circulating_supply"),
    )
    return out.dropna() if trim else out


def trailing_two_years(market: DataFrame, as_of=None) -> DataFrame:
    """Rows dated within the two calendar years ending at ``as_of`` (inclusive).

    29 February minus two years is 28 February (``add_months`` clamps).
    """
    end = as_of_date(as_of)
    return market.filter(F.col("date").between(F.add_months(end, -24), end))


def market_envelopes(market: DataFrame) -> DataFrame:
    """One saved-response-shaped JSON document per pair, from clean market rows.

    A pair's clean rows are one per day, so each document holds at most one
    point per calendar day.
    """
    ms = F.unix_millis(F.to_timestamp(F.col("date"))).cast("double")
    pts = market.select(
        "symbol",
        "coingecko_id",
        "date",
        F.struct(
            F.col("date").alias("d"),
            F.array(ms, F.col("coingecko_price_usd")).alias("p"),
            F.array(ms, F.col("coingecko_market_cap_usd")).alias("c"),
            F.array(ms, F.col("coingecko_total_volume_usd")).alias("v"),
        ).alias("pt"),
    )
    g = pts.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.max_by("coingecko_id", "date").alias("coingecko_id"),
        F.array_sort(F.collect_list("pt")).alias("pts"),
    )
    body = F.struct(
        F.col("coingecko_id").alias("coingecko_id"),
        F.struct(
            F.transform("pts", lambda p: p["p"]).alias("prices"),
            F.transform("pts", lambda p: p["c"]).alias("market_caps"),
            F.transform("pts", lambda p: p["v"]).alias("total_volumes"),
        ).alias("data"),
    )
    payload = F.to_json(F.create_map(F.col("symbol"), body), {"ignoreNullFields": "false"})
    return g.select("symbol", F.col("n_points").cast("long"), payload.alias("payload"))


def unmatched_points(payloads: DataFrame) -> DataFrame:
    """Per document, pair entry and metric: points whose millisecond is missing
    from either other list of the same entry."""
    pts = decode_market_chart(payloads)
    stamps = pts.groupBy("payload_id", "key_pos", "ts_ms").agg(
        F.count_distinct("metric").alias("_metrics")
    )
    j = pts.join(stamps, ["payload_id", "key_pos", "ts_ms"], "left")
    out = j.groupBy("payload_id", "key_pos", "metric").agg(
        F.first("symbol_key").alias("symbol_key"),
        F.count(F.lit(1)).alias("points"),
        F.count_if(F.coalesce(F.col("_metrics"), F.lit(0)) < 3).cast("long").alias("unmatched"),
    )
    return out.filter(F.col("unmatched") > 0).select(
        "payload_id", "key_pos", "symbol_key", "metric", "points", "unmatched"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of decoding, cleaning and features, over the raw
# table registered as a view under its own name.

_SQL_NUMBER = r"[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))"
_SQL_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _decode_market_sql() -> str:
    metric_rows = []
    for m in MARKET_METRICS:
        metric_rows.append(
            f"SELECT payload_id, symbol_key, key_pos, coingecko_id, '{m}' AS metric, "
            f"unnest(range(CAST(json_array_length(entry, '$.data.{m}') AS BIGINT))) AS pos, "
            f"json_extract(entry, '$.data.{m}') AS pts FROM e"
        )
    ts = _SQL_TRIM.format(x="json_extract_string(pts, '$[' || pos || '][0]')")
    val = _SQL_TRIM.format(x="json_extract_string(pts, '$[' || pos || '][1]')")
    return (
        "WITH d AS (\n"
        "  SELECT payload_id, payload, json_keys(payload) AS ks FROM market_payloads\n"
        "  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'\n"
        "),\n"
        "k AS (SELECT payload_id, payload, unnest(ks) AS symbol_key, "
        "unnest(range(CAST(len(ks) AS BIGINT))) AS key_pos FROM d),\n"
        "e0 AS (SELECT payload_id, symbol_key, key_pos, "
        "json_extract(payload, '$.\"' || symbol_key || '\"') AS entry FROM k),\n"
        "ok AS (SELECT payload_id FROM e0 GROUP BY payload_id HAVING bool_and("
        + " AND ".join(f"coalesce(json_type(entry, '$.data.{m}') = 'ARRAY', false)" for m in MARKET_METRICS)
        + ")),\n"
        "e AS (SELECT e0.*, json_extract_string(entry, '$.coingecko_id') AS coingecko_id "
        "FROM e0 SEMI JOIN ok USING (payload_id)),\n"
        "p AS (\n" + "\nUNION ALL\n".join(metric_rows) + "\n),\n"
        "x AS (SELECT *, " + ts + " AS ts, " + val + " AS v FROM p)\n"
        "SELECT payload_id, symbol_key, CAST(key_pos AS INTEGER) AS key_pos, coingecko_id, metric, "
        "CAST(pos AS INTEGER) AS pos,\n"
        "  coalesce(TRY_CAST(ts AS BIGINT), TRY_CAST(TRY_CAST(ts AS DOUBLE) AS BIGINT)) AS ts_ms,\n"
        "  CASE WHEN regexp_full_match(v, '" + _SQL_NUMBER + "') THEN TRY_CAST(v AS DOUBLE) END AS value\n"
        "FROM x"
    )


DECODE_MARKET_CHART_SQL = _decode_market_sql()

JOINED_MARKET_ROWS_SQL = (
    "WITH pts AS (" + DECODE_MARKET_CHART_SQL + r"""),
p AS (SELECT payload_id, key_pos, ts_ms, pos AS pp, symbol_key, coingecko_id, value AS price
      FROM pts WHERE metric = 'prices'),
c AS (SELECT payload_id, key_pos, ts_ms, pos AS pc, value AS cap FROM pts WHERE metric = 'market_caps'),
v AS (SELECT payload_id, key_pos, ts_ms, pos AS pv, value AS vol FROM pts WHERE metric = 'total_volumes'),
j AS (
  SELECT p.payload_id, p.key_pos, pp, pc, pv,
         upper(regexp_replace(symbol_key, '^\s+|\s+$', '', 'g')) AS symbol,
         coalesce(regexp_replace(coingecko_id, '^\s+|\s+$', '', 'g'), '') AS coingecko_id,
         CAST(make_timestamp(p.ts_ms * 1000) AS DATE) AS date, price, cap, vol
  FROM p JOIN c ON p.payload_id = c.payload_id AND p.key_pos = c.key_pos AND p.ts_ms = c.ts_ms
         JOIN v ON p.payload_id = v.payload_id AND p.key_pos = v.key_pos AND p.ts_ms = v.ts_ms
)
SELECT * FROM j
"""
)

VALIDATED_MARKET_ROWS_SQL = (
    "SELECT payload_id, key_pos, pp, pc, pv, symbol, coingecko_id, date,\n"
    "       price AS coingecko_price_usd, cap AS coingecko_market_cap_usd, vol AS coingecko_total_volume_usd\n"
    "FROM (" + JOINED_MARKET_ROWS_SQL + ")\n"
    "WHERE date < CAST(now() AT TIME ZONE 'UTC' AS DATE)\n"
    "  AND price IS NOT NULL AND cap IS NOT NULL AND vol IS NOT NULL\n"
    "  AND symbol <> '' AND coingecko_id <> '' AND price > 0 AND cap >= 0 AND vol >= 0"
)

CLEAN_MARKET_CHART_SQL = (
    "SELECT symbol, coingecko_id, date, coingecko_price_usd, coingecko_market_cap_usd,\n"
    "       coingecko_total_volume_usd\nFROM (" + VALIDATED_MARKET_ROWS_SQL + ")\n"
    "QUALIFY row_number() OVER (PARTITION BY symbol, date\n"
    "                           ORDER BY payload_id DESC, key_pos DESC, pp DESC, pc DESC, pv DESC) = 1"
)

MARKET_FEATURES_SQL = (
    "WITH m AS (SELECT * FROM (" + CLEAN_MARKET_CHART_SQL + r""")
            WHERE coingecko_market_cap_usd > 0 AND coingecko_price_usd > 0 AND coingecko_total_volume_usd >= 0),
f AS (
  SELECT symbol, coingecko_id, date,
    coingecko_market_cap_usd AS market_cap_usd,
    coingecko_market_cap_usd / nullif(lag(coingecko_market_cap_usd) OVER w, 0) - 1 AS market_cap_change_1d,
    coingecko_total_volume_usd AS total_volume_usd,
    coingecko_total_volume_usd / nullif(lag(coingecko_total_volume_usd) OVER w, 0) - 1 AS total_volume_change_1d,
    coingecko_total_volume_usd / nullif(coingecko_market_cap_usd, 0) AS volume_to_market_cap,
    coingecko_market_cap_usd / nullif(coingecko_price_usd, 0) AS estimated_circulating_supply
  FROM m WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
g AS (
  SELECT symbol, coingecko_id, date,
    CASE WHEN isfinite(market_cap_usd) THEN market_cap_usd END AS market_cap_usd,
    CASE WHEN isfinite(market_cap_change_1d) THEN market_cap_change_1d END AS market_cap_change_1d,
    CASE WHEN isfinite(total_volume_usd) THEN total_volume_usd END AS total_volume_usd,
    CASE WHEN isfinite(total_volume_change_1d) THEN total_volume_change_1d END AS total_volume_change_1d,
    CASE WHEN isfinite(volume_to_market_cap) THEN volume_to_market_cap END AS volume_to_market_cap,
    CASE WHEN isfinite(estimated_circulating_supply) THEN estimated_circulating_supply END
      AS estimated_circulating_supply
  FROM f
)
SELECT * FROM g
WHERE market_cap_usd IS NOT NULL AND market_cap_change_1d IS NOT NULL AND total_volume_usd IS NOT NULL
  AND total_volume_change_1d IS NOT NULL AND volume_to_market_cap IS NOT NULL
  AND estimated_circulating_supply IS NOT NULL
"""
)

UNMATCHED_MARKET_POINTS_SQL = (
    "WITH pts AS (" + DECODE_MARKET_CHART_SQL + r"""),
m AS (
  SELECT payload_id, key_pos, ts_ms, count(DISTINCT metric) AS k
  FROM pts WHERE ts_ms IS NOT NULL GROUP BY payload_id, key_pos, ts_ms
),
c AS (
  SELECT p.payload_id, p.key_pos, p.symbol_key, p.metric, count(*) AS points,
         CAST(count(*) FILTER (WHERE coalesce(m.k, 0) < 3) AS BIGINT) AS unmatched
  FROM pts p LEFT JOIN m ON p.payload_id = m.payload_id AND p.key_pos = m.key_pos AND p.ts_ms = m.ts_ms
  GROUP BY p.payload_id, p.key_pos, p.symbol_key, p.metric
)
SELECT * FROM c WHERE unmatched > 0
"""
)

TRAILING_TWO_YEARS_SQL = (
    "SELECT * FROM (" + CLEAN_MARKET_CHART_SQL + ")\n"
    "WHERE date BETWEEN CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) - INTERVAL 24 MONTH AS DATE)\n"
    "              AND CAST(now() AT TIME ZONE 'UTC' AS DATE)"
)


def _market_audit_sql() -> str:
    from tickframe.sources.payloads import PAYLOAD_VALIDITY_SQL

    return (
        "WITH j AS (" + JOINED_MARKET_ROWS_SQL + r"""),
f AS (
  SELECT *,
    coalesce(date < CAST(now() AT TIME ZONE 'UTC' AS DATE), false) AS day_ok,
    (price IS NOT NULL AND cap IS NOT NULL AND vol IS NOT NULL) AS present,
    coalesce(symbol <> '' AND coingecko_id <> '' AND price > 0 AND cap >= 0 AND vol >= 0, false) AS ok
  FROM j
),
b AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, date, (day_ok AND present AND ok)
                               ORDER BY payload_id DESC, key_pos DESC, pp DESC, pc DESC, pv DESC) AS rn
  FROM f
),
s AS (
  SELECT CASE WHEN NOT day_ok THEN 3 WHEN NOT present THEN 4 WHEN NOT ok THEN 5
              WHEN rn <> 1 THEN 6 ELSE 7 END AS step_no
  FROM b
),
v AS (""" + PAYLOAD_VALIDITY_SQL + r"""),
counts AS (
  SELECT step_no, count(*) AS n FROM s GROUP BY step_no
  UNION ALL SELECT 2, count(*) FROM j
  UNION ALL SELECT 1, count(*) FROM v WHERE feed = 'market' AND NOT valid
),
steps(step_no, step) AS (
  VALUES (1, 'rejected_documents'), (2, 'joined'), (3, 'not_completed_day'), (4, 'missing_value'),
         (5, 'invalid'), (6, 'duplicate'), (7, 'output')
)
SELECT step, CAST(steps.step_no AS INTEGER) AS step_no, CAST(coalesce(n, 0) AS BIGINT) AS rows
FROM steps LEFT JOIN counts USING (step_no)
"""
    )


MARKET_CLEANING_AUDIT_SQL = _market_audit_sql()
