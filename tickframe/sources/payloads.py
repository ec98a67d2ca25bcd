"""Decoders for saved JSON responses, one document per row.

Each saved-response table has a ``payload_id`` (save order), ``fetched_at`` and
the document text in ``payload``.  Documents are parsed with declared nested
schemas by ``from_json``; structure is checked per document, and a document
that fails a check is rejected whole and reported with its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.parsing import parse_number, strip_text

_POINTS = T.ArrayType(T.ArrayType(T.StringType()))
MARKET_METRICS = ["prices", "market_caps", "total_volumes"]

MARKET_CHART_SCHEMA = T.MapType(
    T.StringType(),
    T.StructType(
        [
            T.StructField("coingecko_id", T.StringType()),
            T.StructField("data", T.StructType([T.StructField(m, _POINTS) for m in MARKET_METRICS])),
        ]
    ),
)

SENTIMENT_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField(
            "data",
            # Records stay text here, so that one odd record leaves the others whole.
            T.ArrayType(T.StringType()),
        ),
    ]
)

MACRO_SCHEMA = T.StructType(
    [
        T.StructField(
            "metadata",
            T.StructType(
                [
                    T.StructField("observation_start", T.StringType()),
                    T.StructField("observation_end", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "series",
            T.MapType(
                T.StringType(),
                T.StructType(
                    [
                        T.StructField("feature_name", T.StringType()),
                        T.StructField("description", T.StringType()),
                        T.StructField(
                            "data",
                            T.StructType(
                                [
                                    T.StructField(
                                        "observations",
                                        T.ArrayType(
                                            T.StructType(
                                                [
                                                    T.StructField("date", T.StringType()),
                                                    T.StructField("value", T.StringType()),
                                                ]
                                            )
                                        ),
                                    )
                                ]
                            ),
                        ),
                    ]
                ),
            ),
        ),
    ]
)

_OPTIONS = {"mode": "PERMISSIVE"}
# Epoch seconds of the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def is_json(c: str = "payload") -> Column:
    """True when the text parses as one JSON value.

    The parser stops after the first value; as the only item of a list, a value
    with anything after it fails.
    """
    listed = F.concat(F.lit("["), F.col(c), F.lit("]"))
    return F.coalesce(F.try_parse_json(listed).isNotNull() & (F.json_array_length(listed) == 1), F.lit(False))


def _is_object(c: str = "payload") -> Column:
    return F.json_object_keys(F.col(c)).isNotNull()


def epoch_seconds_date(c) -> Column:
    """UTC date of integer epoch-seconds text; null for anything else."""
    s = strip_text(c)
    seconds = F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("long"))
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), F.to_date(F.timestamp_seconds(seconds)))


def iso_date(c) -> Column:
    """'yyyy-mm-dd' text to a date; null for anything else."""
    s = strip_text(c)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), s.try_cast("date"))


def _integer_text(c) -> Column:
    s = strip_text(c)
    return F.coalesce(s.try_cast("long"), s.try_cast("double").try_cast("long"))


# ---------------------------------------------------------------- market charts


def market_documents(payloads: DataFrame) -> DataFrame:
    """One row per market document with parse results and a rejection reason.

    Columns: payload_id, fetched_at, doc (map of pair entries), feed, reason,
    items.  Reasons, first that applies: invalid_json, empty (no pairs),
    missing_metric (a pair lacks one of the three lists).
    """
    doc = F.from_json(F.col("payload"), MARKET_CHART_SCHEMA, _OPTIONS)
    parsed = payloads.select("payload_id", F.col("fetched_at").cast("timestamp").alias("fetched_at"),
                             is_json().alias("_json"), _is_object().alias("_obj"), doc.alias("doc"))
    entry_ok = F.forall(
        F.map_values(F.col("doc")),
        lambda e: e.isNotNull()
        & e["data"].isNotNull()
        & e["data"]["prices"].isNotNull()
        & e["data"]["market_caps"].isNotNull()
        & e["data"]["total_volumes"].isNotNull(),
    )
    items = F.when(F.col("_json"), F.coalesce(F.size(F.col("doc")), F.lit(0)))
    reason = (
        F.when(~F.col("_json"), F.lit("invalid_json"))
        .when(~F.col("_obj") | F.col("doc").isNull(), F.lit("empty"))
        .when(F.size(F.col("doc")) == 0, F.lit("empty"))
        .when(~entry_ok, F.lit("missing_metric"))
    )
    return parsed.select(
        F.lit("market").alias("feed"), "payload_id", "fetched_at", "doc",
        reason.alias("reason"), items.cast("int").alias("items"),
    )


def decode_market_chart(payloads: DataFrame) -> DataFrame:
    """Every point of every valid market document, with document, key and list positions."""
    docs = market_documents(payloads).filter(F.col("reason").isNull())
    entries = docs.select("payload_id", F.posexplode("doc").alias("key_pos", "symbol_key", "entry"))
    metrics = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col("entry.data")[m].alias("points")) for m in MARKET_METRICS]
    )
    per_metric = entries.select(
        "payload_id", "key_pos", "symbol_key", F.col("entry.coingecko_id").alias("coingecko_id"),
        F.explode(metrics).alias("m"),
    )
    points = per_metric.select(
        "payload_id", "symbol_key", "key_pos", "coingecko_id", F.col("m.metric").alias("metric"),
        F.posexplode("m.points").alias("pos", "point"),
    )
    return points.select(
        "payload_id",
        "symbol_key",
        F.col("key_pos").cast("int"),
        "coingecko_id",
        "metric",
        F.col("pos").cast("int"),
        _integer_text(F.get(F.col("point"), 0)).alias("ts_ms"),
        parse_number(F.get(F.col("point"), 1)).alias("value"),
    )


# ---------------------------------------------------------------- sentiment index


def sentiment_documents(payloads: DataFrame) -> DataFrame:
    """One row per sentiment document: records, rejection reason and record count."""
    doc = F.from_json(F.col("payload"), SENTIMENT_SCHEMA, _OPTIONS)
    parsed = payloads.select("payload_id", is_json().alias("_json"), doc.alias("doc"))
    n = F.coalesce(F.size(F.col("doc.data")), F.lit(0))
    reason = F.when(~F.col("_json"), F.lit("invalid_json")).when(n <= 0, F.lit("empty"))
    return parsed.select(
        F.lit("sentiment").alias("feed"), "payload_id", F.col("doc.data").alias("records"),
        reason.alias("reason"), F.when(F.col("_json"), n).cast("int").alias("items"),
    )


SENTIMENT_RECORD = "value string, value_classification string, timestamp string"


def decode_sentiment_index(payloads: DataFrame) -> DataFrame:
    """Every record of every valid sentiment document as one typed row."""
    docs = sentiment_documents(payloads).filter(F.col("reason").isNull())
    recs = docs.select("payload_id", F.posexplode("records").alias("pos", "text"))
    recs = recs.withColumn("r", F.from_json("text", SENTIMENT_RECORD, _OPTIONS))
    return recs.select(
        "payload_id",
        F.col("pos").cast("int"),
        parse_number(F.col("r.value")).alias("value"),
        F.col("r.value_classification").alias("classification"),
        epoch_seconds_date(F.col("r.timestamp")).alias("date"),
    )


# ---------------------------------------------------------------- macro bundles


def macro_documents(payloads: DataFrame) -> DataFrame:
    """One row per macro bundle: series map, rejection reason and series count."""
    doc = F.from_json(F.col("payload"), MACRO_SCHEMA, _OPTIONS)
    parsed = payloads.select("payload_id", is_json().alias("_json"), doc.alias("doc"))
    series = F.col("doc.series")
    n = F.coalesce(F.size(series), F.lit(0))
    has_obs = F.forall(
        F.map_values(series),
        lambda s: F.coalesce(F.size(s["data"]["observations"]), F.lit(0)) > 0,
    )
    reason = (
        F.when(~F.col("_json"), F.lit("invalid_json"))
        .when(n <= 0, F.lit("empty"))
        .when(~has_obs, F.lit("no_observations"))
    )
    return parsed.select(
        F.lit("macro").alias("feed"), "payload_id", series.alias("series"),
        reason.alias("reason"), F.when(F.col("_json"), n).cast("int").alias("items"),
    )


def series_name(series_id: Column, feature_name: Column) -> Column:
    """Trimmed feature name, or the trimmed lower-case series id when the name is blank."""
    name = strip_text(feature_name)
    return F.when(name.isNotNull() & (name != ""), name).otherwise(F.lower(strip_text(series_id)))


def decode_macro_series(payloads: DataFrame) -> DataFrame:
    """Every observation of every valid bundle: (bundle, series, name, date, value)."""
    docs = macro_documents(payloads).filter(F.col("reason").isNull())
    series = docs.select("payload_id", F.posexplode("series").alias("series_pos", "series_id", "s"))
    obs = series.select(
        "payload_id", "series_id", "series_pos",
        series_name(F.col("series_id"), F.col("s.feature_name")).alias("feature_name"),
        F.posexplode("s.data.observations").alias("obs_pos", "o"),
    )
    return obs.select(
        "payload_id",
        "series_id",
        F.col("series_pos").cast("int"),
        "feature_name",
        F.col("obs_pos").cast("int"),
        iso_date(F.col("o.date")).alias("date"),
        parse_number(F.col("o.value")).alias("value"),
    )


def payload_validity(market: DataFrame, sentiment: DataFrame, macro: DataFrame) -> DataFrame:
    """Per saved document of the three payload tables: usable or not, and why."""
    cols = ["feed", "payload_id", F.col("reason").isNull().alias("valid"), "reason", "items"]
    return (
        market_documents(market).select(*cols)
        .unionByName(sentiment_documents(sentiment).select(*cols))
        .unionByName(macro_documents(macro).select(*cols))
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# An independent statement of the document checks, over the three raw
# payload tables registered as views under their own names.

PAYLOAD_VALIDITY_SQL = r"""
WITH m AS (
  SELECT payload_id, payload, json_valid(payload) AS ok,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN json_keys(payload) END AS ks
  FROM market_payloads
),
mk AS (SELECT payload_id, payload, unnest(ks) AS k FROM m WHERE ok AND len(ks) > 0),
mb AS (
  SELECT payload_id,
         bool_or(NOT (coalesce(json_type(payload, '$."' || k || '".data.prices') = 'ARRAY', false)
                  AND coalesce(json_type(payload, '$."' || k || '".data.market_caps') = 'ARRAY', false)
                  AND coalesce(json_type(payload, '$."' || k || '".data.total_volumes') = 'ARRAY', false)))
           AS missing
  FROM mk GROUP BY payload_id
),
market AS (
  SELECT 'market' AS feed, m.payload_id,
         CASE WHEN NOT ok THEN 'invalid_json' WHEN coalesce(len(ks), 0) = 0 THEN 'empty'
              WHEN missing THEN 'missing_metric' END AS reason,
         CASE WHEN ok THEN CAST(coalesce(len(ks), 0) AS INTEGER) END AS items
  FROM m LEFT JOIN mb ON m.payload_id = mb.payload_id
),
s AS (
  SELECT payload_id, json_valid(payload) AS ok,
         CASE WHEN json_valid(payload) AND json_type(payload, '$.data') = 'ARRAY'
              THEN json_array_length(payload, '$.data') ELSE 0 END AS n
  FROM sentiment_payloads
),
sentiment AS (
  SELECT 'sentiment' AS feed, payload_id,
         CASE WHEN NOT ok THEN 'invalid_json' WHEN n = 0 THEN 'empty' END AS reason,
         CASE WHEN ok THEN CAST(n AS INTEGER) END AS items
  FROM s
),
c AS (
  SELECT payload_id, payload, json_valid(payload) AS ok,
         CASE WHEN json_valid(payload) AND json_type(payload, '$.series') = 'OBJECT'
              THEN json_keys(payload, '$.series') END AS ks
  FROM macro_payloads
),
ck AS (SELECT payload_id, payload, unnest(ks) AS k FROM c WHERE ok AND len(ks) > 0),
cb AS (
  SELECT payload_id,
         bool_or(NOT coalesce(json_array_length(payload, '$.series."' || k || '".data.observations') > 0, false))
           AS no_obs
  FROM ck GROUP BY payload_id
),
macro AS (
  SELECT 'macro' AS feed, c.payload_id,
         CASE WHEN NOT ok THEN 'invalid_json' WHEN coalesce(len(ks), 0) = 0 THEN 'empty'
              WHEN no_obs THEN 'no_observations' END AS reason,
         CASE WHEN ok THEN CAST(coalesce(len(ks), 0) AS INTEGER) END AS items
  FROM c LEFT JOIN cb ON c.payload_id = cb.payload_id
),
u AS (SELECT * FROM market UNION ALL SELECT * FROM sentiment UNION ALL SELECT * FROM macro)
SELECT feed, payload_id, reason IS NULL AS valid, reason, items FROM u
"""
