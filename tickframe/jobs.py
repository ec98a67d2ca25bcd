"""Table-level jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the raw feed tables as
``<name>.parquet``.  ``write_*`` jobs also save their result, replacing earlier
output, and check it before it is published.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.quality import require_rows
from tickframe.plans import activity as AC
from tickframe.plans import approx as A
from tickframe.plans import candles as C
from tickframe.plans import incremental as I
from tickframe.plans import macro as MA
from tickframe.plans import market as M
from tickframe.plans import model as ML
from tickframe.plans import pairs as PA
from tickframe.plans import reports as R
from tickframe.plans import research as RE
from tickframe.plans import sentiment as S
from tickframe.plans import timed as TI
from tickframe.plans import trade_moves as TM
from tickframe.plans import trades as TR
from tickframe.session import ensure_utc, new_work_path, shared_dir
from tickframe.sources import archives
from tickframe.sources import payloads as P
from tickframe.sources import sinks
from tickframe.sources.responses import land_responses
from tickframe.sources.tables import read_table

log = logging.getLogger(__name__)


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, name)


# ------------------------------------------------------------------ decoders


def decode_market_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.decode_market_chart(_raw(spark, data_dir, "market_payloads"))


def decode_macro_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.decode_macro_series(_raw(spark, data_dir, "macro_payloads"))


def decode_sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.decode_sentiment_index(_raw(spark, data_dir, "sentiment_payloads"))


def payload_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.payload_validity(
        _raw(spark, data_dir, "market_payloads"),
        _raw(spark, data_dir, "sentiment_payloads"),
        _raw(spark, data_dir, "macro_payloads"),
    )


# ------------------------------------------------------------------ candles


def clean_candles(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return C.clean_candles(_raw(spark, data_dir, "kline_rows"), as_of)


def candle_features(spark: SparkSession, data_dir: str, as_of=None, columns=C.FEATURE_COLUMNS) -> DataFrame:
    return C.candle_features(clean_candles(spark, data_dir, as_of), columns=columns)


def candle_gap_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return C.candle_gaps(clean_candles(spark, data_dir, as_of))


def candle_coverage_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return C.coverage_summary(clean_candles(spark, data_dir, as_of))


def symbol_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.symbol_row_counts(_raw(spark, data_dir, "kline_rows"))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.missing_value_profile(_raw(spark, data_dir, "kline_rows"))


def candle_cleaning_audit(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return C.candle_cleaning_audit(_raw(spark, data_dir, "kline_rows"), as_of)


def infinite_cell_counts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return C.infinite_cell_counts(clean_candles(spark, data_dir, as_of))


def volume_spike_alerts(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    return C.volume_spikes(candle_features(spark, data_dir), threshold)


def latest_candles(spark: SparkSession, data_dir: str, n: int = 730) -> DataFrame:
    return C.latest_candles(clean_candles(spark, data_dir), n)


def ema_series(spark: SparkSession, data_dir: str, spans=C.EMA_SPANS) -> DataFrame:
    return C.ema_series(clean_candles(spark, data_dir), spans)


def restated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.restated_bars(_raw(spark, data_dir, "kline_rows"))


def feed_freshness(spark: SparkSession, data_dir: str, late_after: int = 86400) -> DataFrame:
    return C.feed_freshness(_raw(spark, data_dir, "kline_rows"), None, late_after)


def intraday_to_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.intraday_to_daily(clean_candles(spark, data_dir))


def listing_window_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.listing_violations(clean_candles(spark, data_dir), _raw(spark, data_dir, "symbol_listing"))


def candle_csv_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write clean candles as CSV and read them back by header name with declared types."""
    from pyspark.sql import types as T

    clean = clean_candles(spark, data_dir)
    path = path or new_work_path(spark, "candles-csv")
    sinks.write_csv(clean, path)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in clean.schema.fields])
    return sinks.read_csv_typed(spark, path, schema)


def candle_archives(spark: SparkSession, data_dir: str, folder: str | None = None, symbols=None, intervals=None,
                    first_month=None, last_month=None) -> DataFrame:
    """Keep clean candles as monthly archive files and read those asked for as one table."""
    folder = folder or new_work_path(spark, "candle-archives")
    archives.write_archives(clean_candles(spark, data_dir), folder)
    return archives.read_archives(spark, folder, symbols, intervals, first_month, last_month)


def generic_dedupe_features(spark: SparkSession, data_dir: str, processed: str | None = None,
                            final: str | None = None) -> DataFrame:
    """Distinct raw line texts; the identity feature step; both stages saved as CSV."""
    rows = C.raw_line_text(_raw(spark, data_dir, "kline_rows")).dropDuplicates()
    processed = processed or new_work_path(spark, "generic-processed")
    final = final or new_work_path(spark, "generic-final")
    sinks.write_csv(rows, processed)
    staged = sinks.read_csv_text(spark, processed)
    features = staged.transform(identity_features)
    sinks.write_csv(features, final)
    return sinks.read_csv_text(spark, final).select(*C.KLINE_TEXT_COLUMNS)


def identity_features(df: DataFrame) -> DataFrame:
    """The generic feature step: returns its input unchanged."""
    return df


def incremental_candle_features(spark: SparkSession, data_dir: str, cut: int | None = None,
                                store: str | None = None) -> DataFrame:
    """Features stored after a first run up to ``cut`` and a second with later lines.

    The default cut is the line id nine tenths of the way through the table.
    """
    raw = _raw(spark, data_dir, "kline_rows")
    if cut is None:
        lo, hi = raw.agg(F.min("line_id"), F.max("line_id")).first()
        cut = int(lo + (hi - lo) * 0.9)
    store = store or new_work_path(spark, "incremental-features")
    return I.incremental_features(spark, raw, store, cut)


# ------------------------------------------------------------------ market


def clean_market_chart(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return M.clean_market_chart(_raw(spark, data_dir, "market_payloads"), as_of)


def market_features(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return M.market_features(clean_market_chart(spark, data_dir, as_of))


def market_cleaning_audit(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return M.market_cleaning_audit(_raw(spark, data_dir, "market_payloads"), as_of)


def unmatched_market_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.unmatched_points(_raw(spark, data_dir, "market_payloads"))


def trailing_two_years(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return M.trailing_two_years(clean_market_chart(spark, data_dir), as_of)


def market_payload_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.market_envelopes(clean_market_chart(spark, data_dir))


# ------------------------------------------------------------------ sentiment


def clean_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.clean_sentiment(_raw(spark, data_dir, "sentiment_payloads"))


def sentiment_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sentiment_series_features(clean_sentiment(spark, data_dir))


def sentiment_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sentiment_input_check(_raw(spark, data_dir, "sentiment_payloads"))


def sentiment_feature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sentiment_feature_check(S.series_features_unchecked(clean_sentiment(spark, data_dir)))


def sentiment_grid_features(spark: SparkSession, data_dir: str, symbols=S.TRACKED_SYMBOLS,
                            interval: str = "1d", as_of=None) -> DataFrame:
    return S.sentiment_grid_features(clean_candles(spark, data_dir, as_of), clean_sentiment(spark, data_dir),
                                     symbols, interval)


def sentiment_date_coverage_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.date_coverage_diff(S.candle_grid(clean_candles(spark, data_dir)), clean_sentiment(spark, data_dir))


def grid_check(spark: SparkSession, data_dir: str, symbols=S.TRACKED_SYMBOLS, interval: str = "1d") -> DataFrame:
    return S.grid_gaps(S.candle_grid(clean_candles(spark, data_dir), symbols, interval), symbols)


def feature_output_check(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the sentiment grid table, read it back and check it against its grid."""
    table = sentiment_grid_features(spark, data_dir)
    grid = S.candle_grid(clean_candles(spark, data_dir))
    path = path or new_work_path(spark, "sentiment-grid")
    sinks.write_parquet(table.orderBy("symbol", "date"), path)
    written = spark.read.parquet(path)
    return R.feature_output_check(written, grid, written)


# ------------------------------------------------------------------ macro


def clean_macro(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return MA.clean_macro(_raw(spark, data_dir, "macro_payloads"), as_of)


def macro_series_coverage(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return MA.series_coverage(_raw(spark, data_dir, "macro_payloads"), as_of)


# ------------------------------------------------------------------ cross-feed


def duplicate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duplicate_key_counts(R.Feeds(spark, data_dir))


def feed_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.feed_coverage_summary(R.Feeds(spark, data_dir))


def macro_for_candle_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    f = R.Feeds(spark, data_dir)
    return R.macro_for_candle_dates(f.daily_candles(), f.macro())


def daily_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_feature_panel(R.Feeds(spark, data_dir))


def candle_market_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    f = R.Feeds(spark, data_dir)
    return R.candle_market_divergence(f.daily_candles(), f.market())


def sentiment_band_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sentiment_band_returns(R.Feeds(spark, data_dir))


# ------------------------------------------------------------------ approximate


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.return_quantiles(candle_features(spark, data_dir, columns=[*C.SERIES_KEYS, "return_1d"]))


def approx_active_pairs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.active_pairs_per_day(clean_candles(spark, data_dir))


def approx_heavy_pairs(spark: SparkSession, data_dir: str, share: float = 0.02) -> DataFrame:
    return A.heavy_pairs(clean_candles(spark, data_dir), share)


def approx_volatility_median_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.volatility_median_by_interval(candle_features(spark, data_dir, columns=["interval", "volatility_24d"]))


# ------------------------------------------------------------------ model


def baseline_split(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    # The split reads keys and labels several times, so they are stored, by column.
    features = candle_features(spark, data_dir, columns=[*C.BAR_KEYS, "target_return_next_1d"])
    labelled = _save(ML.label_direction(features), None, "labelled-bars")
    split = ML.stratified_split(labelled, "label", test_share, seed)
    return split.select("symbol", "interval", "open_time", "label", "split")


def baseline_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    shared_dir(spark)
    features = ML.label_direction(candle_features(spark, data_dir)).checkpoint()
    split = ML.stratified_split(features, "label").checkpoint()
    model_path = model_path or new_work_path(spark, "baseline-model")
    return ML.baseline_report(split, model_path)


# ------------------------------------------------------------------ trades and research


def trades_to_candles(spark: SparkSession, data_dir: str, interval: str = "1s") -> DataFrame:
    return TR.trades_to_candles(_raw(spark, data_dir, "trade_rows"), interval)


def trade_candle_check(spark: SparkSession, data_dir: str) -> DataFrame:
    seconds = clean_candles(spark, data_dir).filter(F.col("interval") == "1s")
    return TR.trade_candle_check(seconds, trades_to_candles(spark, data_dir))


def trade_price_moves(spark: SparkSession, data_dir: str, max_age: int = 60) -> DataFrame:
    """Every trade beside the last candle that had closed before it."""
    return TM.trade_price_moves(_raw(spark, data_dir, "trade_rows"), clean_candles(spark, data_dir), max_age)


def volume_bars(spark: SparkSession, data_dir: str, bar_volume: float = 10) -> DataFrame:
    """Bars of equal traded volume, so that busy hours get more of them."""
    return TM.volume_bars(_raw(spark, data_dir, "trade_rows"), bar_volume)


def trades_in_candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was traded while candles were missing."""
    return TM.trades_in_candle_gaps(_raw(spark, data_dir, "trade_rows"), clean_candles(spark, data_dir))


def period_activity_summaries(spark: SparkSession, data_dir: str, store: str | None = None, periods=None) -> DataFrame:
    """Save daily summaries of all candles, then answer periods from them alone."""
    store = store or new_work_path(spark, "daily-summaries")
    AC.save_daily_summaries(clean_candles(spark, data_dir), store)
    return AC.period_activity(spark, store, periods)


def volume_subtotals(spark: SparkSession, data_dir: str, groupings=AC.GROUPINGS) -> DataFrame:
    """Traded volume by pair, interval and month with its subtotals."""
    return AC.volume_subtotals(clean_candles(spark, data_dir), groupings)


def candle_price_outliers(spark: SparkSession, data_dir: str, half_width: int = 72, threshold: float = 3) -> DataFrame:
    """Closes far from those just before and after them."""
    return PA.price_outliers(clean_candles(spark, data_dir), half_width, threshold)


def undominated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pairs that no other beats on return, volatility and drawdown."""
    return PA.undominated_pairs(clean_candles(spark, data_dir))


def _daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series are keyed by interval, so daily features need daily candles only."""
    return C.candle_features(clean_candles(spark, data_dir).filter(F.col("interval") == "1d"))


def trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return RE.trend_backtest(_daily_features(spark, data_dir))


def feature_rank_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    return RE.feature_rank_ic(_daily_features(spark, data_dir))


def _timed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored feature rows with the time at which their label was known."""
    frame = C.feature_frame(clean_candles(spark, data_dir))
    features = C.finite_features(frame, ["label_time"]).dropna(subset=C.FEATURE_COLUMNS)
    shared_dir(spark)
    return features.checkpoint()


def walk_forward_split(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    return ML.walk_forward_split(_timed_features(spark, data_dir), folds)


def walk_forward_baseline(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    return ML.walk_forward_report(_timed_features(spark, data_dir), folds)


# ------------------------------------------------------------------ writers
#
# Each job returns the table it saved.  Without a path it saves to a new folder
# under the shared one.  A result is complete and checked before it replaces
# earlier output.


def _checked(df: DataFrame, what: str) -> DataFrame:
    """Store a result in the shared checkpoint folder and fail when it has no rows."""
    shared_dir(df.sparkSession)
    done = df.checkpoint()
    require_rows(done, what)
    return done


def _save(df: DataFrame, out: str | None, name: str, partition_by=()) -> DataFrame:
    out = out or new_work_path(df.sparkSession, name)
    sinks.write_parquet(df, out, partition_by)
    return df.sparkSession.read.parquet(out).select(*df.columns)


def _save_csv(df: DataFrame, out: str | None, name: str) -> DataFrame:
    out = out or new_work_path(df.sparkSession, name)
    sinks.write_csv(df, out)
    return sinks.read_csv_typed(df.sparkSession, out, df.schema)


def _quarantine(documents: DataFrame, out: str | None, name: str) -> None:
    """Save the ids of rejected documents with the reason."""
    rejected = documents.filter(F.col("reason").isNotNull()).select("payload_id", "reason")
    _save(rejected, out, f"{name}-rejected")


def write_clean_candles(spark: SparkSession, data_dir: str, out: str | None = None, as_of=None) -> DataFrame:
    """Save clean candles; logs the count of bars off their interval grid."""
    clean = _checked(clean_candles(spark, data_dir, as_of), "clean candles")
    gaps = C.candle_gaps(clean).count()
    if gaps:
        log.warning("clean candles: %d bars whose step is not one interval", gaps)
    return _save(clean, out, "clean-candles")


def write_candle_features(spark: SparkSession, data_dir: str, out: str | None = None, as_of=None) -> DataFrame:
    """Save candle features; logs the infinite cells that were removed."""
    shared_dir(spark)
    frame = C.feature_frame(clean_candles(spark, data_dir, as_of), with_flags=True).checkpoint()
    cells = C.count_infinite(frame).collect()
    if cells:
        log.warning("candle features: non-finite cells %s", {r[0]: r[1] for r in cells})
    features = C.finite_features(frame).dropna()
    require_rows(features, "candle features")
    return _save(features, out, "candle-features")


def write_candle_features_by_time(spark: SparkSession, data_dir: str, out: str | None = None, as_of=None) -> DataFrame:
    """Save candle features whose look-backs count elapsed time."""
    shared_dir(spark)
    features = TI.candle_features_by_time(clean_candles(spark, data_dir, as_of).checkpoint())
    return _save(_checked(features, "candle features by time"), out, "candle-features-by-time")


def write_clean_market(spark: SparkSession, data_dir: str, out: str | None = None, quarantine: str | None = None,
                       as_of=None) -> DataFrame:
    raw = _raw(spark, data_dir, "market_payloads")
    _quarantine(P.market_documents(raw), quarantine, "clean-market")
    return _save(_checked(M.clean_market_chart(raw, as_of), "clean market"), out, "clean-market")


def write_market_features(spark: SparkSession, data_dir: str, out: str | None = None, as_of=None) -> DataFrame:
    return _save(_checked(market_features(spark, data_dir, as_of), "market features"), out, "market-features")


def write_clean_sentiment(spark: SparkSession, data_dir: str, out: str | None = None,
                          quarantine: str | None = None) -> DataFrame:
    raw = _raw(spark, data_dir, "sentiment_payloads")
    _quarantine(P.sentiment_documents(raw), quarantine, "clean-sentiment")
    return _save_csv(_checked(S.clean_sentiment(raw), "clean sentiment").orderBy("date"), out, "clean-sentiment")


def write_clean_macro(spark: SparkSession, data_dir: str, out: str | None = None, quarantine: str | None = None,
                      as_of=None) -> DataFrame:
    raw = _raw(spark, data_dir, "macro_payloads")
    _quarantine(P.macro_documents(raw), quarantine, "clean-macro")
    return _save_csv(_checked(MA.clean_macro(raw, as_of), "clean macro").orderBy("date"), out, "clean-macro")


def write_macro_by_release(spark: SparkSession, data_dir: str, out: str | None = None, quarantine: str | None = None,
                           unreleased: str | None = None, as_of=None) -> DataFrame:
    """Save the macro table by publication day, and the figures without a known one."""
    raw = _raw(spark, data_dir, "macro_payloads")
    _quarantine(P.macro_documents(raw), quarantine, "macro-by-release")
    shared_dir(spark)
    figures = MA.with_release_day(
        MA.kept_observations(raw, as_of), _raw(spark, data_dir, "macro_releases")).checkpoint()
    _save(figures.filter(F.col("release_day").isNull()).select("series_id", "date", "value"),
          unreleased, "macro-unreleased")
    table = MA.macro_by_release(figures, MA.series_names(raw))
    return _save_csv(table.orderBy("date"), out, "macro-by-release")


def write_sentiment_grid(spark: SparkSession, data_dir: str, out: str | None = None, as_of=None) -> DataFrame:
    """Save the sentiment grid, sorted, after checking its keys against the candle grid."""
    table = _checked(sentiment_grid_features(spark, data_dir, as_of=as_of), "sentiment grid")
    grid = S.candle_grid(clean_candles(spark, data_dir, as_of))
    keys = table.select("symbol", "date")
    if keys.exceptAll(grid).count() or grid.exceptAll(keys).count():
        raise ValueError("sentiment grid keys differ from the candle grid")
    return _save(table.orderBy("symbol", "date"), out, "sentiment-grid")


def write_daily_panel(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    panel = _checked(daily_feature_panel(spark, data_dir), "daily panel")
    return _save(panel.repartition("date"), out, "daily-panel", partition_by=["date"])


def write_market_envelopes(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Save one document a line; returns the documents with their pair."""
    shared_dir(spark)
    envelopes = market_payload_envelope(spark, data_dir).checkpoint()
    sinks.write_text_lines(envelopes, "payload", out or new_work_path(spark, "market-envelopes"))
    return envelopes


# ------------------------------------------------------------------ all feeds at once


REFRESH_SUMMARY = "table_name string, status string, rows long, first_date date, last_date date, symbols long"


def refresh_feature_tables(spark: SparkSession, responses: str, out: str, as_of=None) -> DataFrame:
    """Build and save every clean and feature table from a folder of response files.

    Tables go to ``out/<table>`` and rejected documents to ``out/rejected/<table>``.
    A table that fails its checks, or is built from one that did, keeps its
    earlier saved version and does not stop the others.  Returns one summary
    row a table, counted from the saved tables.
    """
    ensure_utc(spark)
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    data_dir = new_work_path(spark, "responses")
    land_responses(spark, responses, data_dir)

    def rejected(name: str) -> dict[str, str]:
        return {"quarantine": f"{out}/rejected/{name}"}

    # Table, the job that saves it, its other arguments, and the tables it is built from.
    steps = [
        ("clean_candles", write_clean_candles, {"as_of": as_of}, []),
        ("candle_features", write_candle_features, {"as_of": as_of}, ["clean_candles"]),
        ("clean_market_chart", write_clean_market, {"as_of": as_of, **rejected("clean_market_chart")}, []),
        ("market_features", write_market_features, {"as_of": as_of}, ["clean_market_chart"]),
        ("clean_sentiment", write_clean_sentiment, rejected("clean_sentiment"), []),
        ("sentiment_grid_features", write_sentiment_grid, {"as_of": as_of}, ["clean_candles", "clean_sentiment"]),
        ("clean_macro", write_clean_macro, {"as_of": as_of, **rejected("clean_macro")}, []),
    ]
    rows, failed = [], set()
    for name, write, options, sources in steps:
        try:
            if failed.intersection(sources):
                raise RuntimeError("a table it is built from failed")
            rows.append((name, "saved", *_summary(write(spark, data_dir, f"{out}/{name}", **options))))
        except (ValueError, RuntimeError) as problem:
            log.warning("%s keeps its earlier version: %s", name, problem)
            failed.add(name)
            rows.append((name, "failed", None, None, None, None))
    return spark.createDataFrame(rows, REFRESH_SUMMARY)


def _summary(table: DataFrame) -> tuple:
    """Rows, first and last UTC date, and distinct symbols of a saved table."""
    date = F.to_date("open_time" if "open_time" in table.columns else "date")
    symbols = F.count_distinct("symbol") if "symbol" in table.columns else F.lit(None)
    return tuple(table.agg(F.count(F.lit(1)), F.min(date), F.max(date), symbols).first())
