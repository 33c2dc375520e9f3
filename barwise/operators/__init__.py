"""DataFrame -> DataFrame operators: bars, indicators, gate, features, logs, monitoring, models, trading."""
