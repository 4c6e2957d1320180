"""Sources and sinks: trade logs, topics, the candle table and JDBC."""
