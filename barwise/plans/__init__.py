"""The jobs (feature build, training, scoring, monitoring, trading, daily run) and the named queries."""
