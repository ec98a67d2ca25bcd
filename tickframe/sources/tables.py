"""Read the raw feed tables by column name, with a declared schema.

Each raw table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Columns are
bound by name, never by position; a missing column raises ``ValueError`` naming
every absent column, and a missing path raises ``FileNotFoundError``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickframe.session import ensure_utc

_S, _L, _I, _TS, _B = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.BooleanType()

KLINE_TEXT_COLUMNS = [
    "symbol",
    "interval",
    "open_time",
    "close_time",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "quote_asset_volume",
    "number_of_trades",
    "taker_buy_base_asset_volume",
    "taker_buy_quote_asset_volume",
]

SCHEMAS: dict[str, T.StructType] = {
    "kline_rows": T.StructType(
        [
            T.StructField("line_id", _L),
            T.StructField("feed_file", _S),
            T.StructField("line_no", _I),
            T.StructField("fetched_at", _TS),
        ]
        + [T.StructField(c, _S) for c in KLINE_TEXT_COLUMNS]
    ),
    "market_payloads": T.StructType(
        [
            T.StructField("payload_id", _L),
            T.StructField("fetched_at", _TS),
            T.StructField("source_path", _S),
            T.StructField("payload", _S),
        ]
    ),
    "sentiment_payloads": T.StructType(
        [T.StructField("payload_id", _L), T.StructField("fetched_at", _TS), T.StructField("payload", _S)]
    ),
    "macro_payloads": T.StructType(
        [T.StructField("payload_id", _L), T.StructField("fetched_at", _TS), T.StructField("payload", _S)]
    ),
    "symbol_listing": T.StructType(
        [
            T.StructField("symbol", _S),
            T.StructField("coingecko_id", _S),
            T.StructField("base_asset", _S),
            T.StructField("quote_asset", _S),
            T.StructField("listed_at", _TS),
            T.StructField("delisted_at", _TS),
            T.StructField("tracked", _B),
        ]
    ),
    "trade_rows": T.StructType(
        [
            T.StructField("line_id", _L),
            T.StructField("feed_file", _S),
            T.StructField("fetched_at", _TS),
            T.StructField("symbol", _S),
            T.StructField("trade_id", _L),
            T.StructField("trade_time", _L),
            T.StructField("price", _S),
            T.StructField("quantity", _S),
            T.StructField("buyer_is_maker", _B),
        ]
    ),
    "macro_releases": T.StructType(
        [
            T.StructField("release_id", _L),
            T.StructField("series_id", _S),
            T.StructField("observation_date", _S),
            T.StructField("released_at", _TS),
        ]
    ),
}


def require_columns(df: DataFrame, required, dataset: str) -> None:
    """Raise ``ValueError`` listing, sorted, every required column that is absent."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError(f"{dataset} is missing required columns: {missing}")


def conform(df: DataFrame, schema: T.StructType, dataset: str) -> DataFrame:
    """Check names, then select and cast every declared column, in declared order."""
    require_columns(df, [f.name for f in schema.fields], dataset)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema.

    ``partitions`` deals the rows over that many tasks before they are parsed,
    which helps with a table stored as a few large row groups.
    """
    ensure_utc(spark)
    path = table_path(data_dir, name)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(path) from exc
        raise
    schema = SCHEMAS.get(name)
    df = conform(df, schema, name) if schema is not None else df
    return df.repartition(partitions) if partitions else df
