"""Structured Streaming jobs: trades to candles under a watermark, candle
sinks written once per micro-batch, and the changelog upsert."""
