"""tickframe: Spark-native cleaning and feature jobs for saved crypto market feeds.

The package turns raw candle lines and saved JSON responses (market charts, a
fear-and-greed index, macroeconomic series) into clean, typed daily and intraday
tables, then derives returns, volatility, moving averages, candle shapes,
liquidity ratios, sentiment bands and next-bar targets.  Every step is a
DataFrame transformation, so the same code runs on a laptop or a cluster.

Subpackages
-----------
functions   column expressions: parsing, safe arithmetic
sources     table readers, payload decoders and sinks
operators   reusable DataFrame operators: keep-last, series indexing, windows, EMA
plans       end-to-end jobs that read tables and return or write results
streaming   Structured Streaming versions of the cleaning jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
