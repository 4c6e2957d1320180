"""candlework: trade and OHLCV candle analytics on Spark.

Turns a log of stock trades into 1-minute OHLCV candles with volume-weighted
prices, keeps a candle table current through idempotent upserts, rolls candles
up to wider intervals and answers market queries, using the same DataFrame
functions for batch tables and for Structured Streaming.
"""

__version__ = "0.1.0"
