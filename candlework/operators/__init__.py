"""DataFrame -> DataFrame transforms: candles, market queries, messages,
trades and merges. None of them has side effects."""
