"""Market-chart documents as they are saved, upserted into the clean daily table.

Each micro-batch runs the batch cleaner on its documents (rejected documents
go to a quarantine table with their reason), reduces rows to the last per
(symbol, date) in input order, and appends them to a changelog.  Reading the
changelog keeps, per (symbol, date), the row from the greatest document, then
key and list position, so batch boundaries do not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.operators.dedupe import keep_last
from tickframe.plans import market as M
from tickframe.session import new_work_path
from tickframe.sources.payloads import market_documents
from tickframe.streaming.common import (
    NO_CUTOFF,
    append_batch,
    foreach_batch_to,
    raw_file_schema,
    read_latest,
    read_stream,
    run_to_end,
    table_glob,
)

_D = T.DoubleType()
ROW_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("coingecko_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("coingecko_price_usd", _D),
        T.StructField("coingecko_market_cap_usd", _D),
        T.StructField("coingecko_total_volume_usd", _D),
    ]
    + [T.StructField(c, T.LongType() if c == "payload_id" else T.IntegerType()) for c in M.ORDER]
)


def merge_documents(batch: DataFrame, batch_id: int, work: str, as_of=NO_CUTOFF) -> None:
    rejected = market_documents(batch).filter(F.col("reason").isNotNull()).select("payload_id", "fetched_at", "reason")
    append_batch(rejected, f"{work}/quarantine", batch_id)
    rows = M.validated_market_rows(batch, as_of)
    last = keep_last(rows.select(*ROW_SCHEMA.fieldNames()), ["symbol", "date"], M.ORDER)
    append_batch(last, f"{work}/market", batch_id)


def clean_market_from_log(spark: SparkSession, work: str) -> DataFrame:
    return read_latest(spark, f"{work}/market", ROW_SCHEMA, ["symbol", "date"], M.ORDER).select(*M.MARKET_COLUMNS)


def stream_market_points(spark: SparkSession, data_dir: str, as_of=NO_CUTOFF) -> DataFrame:
    """Stream market documents into the clean daily table; returns it after all input."""
    work = new_work_path(spark, "stream-market")
    src = read_stream(spark, table_glob(data_dir, "market_payloads"), raw_file_schema(spark, data_dir, "market_payloads"))
    run_to_end(src.writeStream.foreachBatch(foreach_batch_to(lambda b, i: merge_documents(b, i, work, as_of))),
               f"{work}/_checkpoint")
    return clean_market_from_log(spark, work)
