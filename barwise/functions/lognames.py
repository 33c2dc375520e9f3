"""Prediction-log file names: ``Predictions_<stock>_<model>_<team>.csv``.

Model names may themselves contain ``_`` (``deep_lstm_v2``), and versioned
logs carry a timestamp and no team token, so the team is only recognised when
the last token is made of letters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_log_name(c) -> Column:
    """Split a log file name into ``struct(stock, model, team)``.

    Drop a trailing ``.csv`` and split on ``_``; the stock is the second token.
    If at least two tokens follow it and the last is only ASCII letters, that
    token lower-cased is the team and the others joined by ``_`` the model;
    otherwise there is no team and the model is everything after the stock.
    """
    c = F.col(c) if isinstance(c, str) else c
    tokens = F.split(F.regexp_replace(c, r"\.csv$", ""), "_")
    rest = F.filter(tokens, lambda _, i: i >= 2)
    n_rest = F.size(rest)
    last = F.element_at(rest, -1)
    has_team = (n_rest >= 2) & last.rlike(r"^[A-Za-z]+$")
    model_with_team = F.array_join(F.slice(rest, 1, F.greatest(n_rest - 1, F.lit(1))), "_")
    model_without_team = F.when(n_rest > 0, F.array_join(rest, "_"))
    return F.struct(
        F.get(tokens, 1).alias("stock"),
        F.when(has_team, model_with_team).otherwise(model_without_team).alias("model"),
        F.when(has_team, F.lower(last)).alias("team"),
    )


def log_file_name(stock, model, team) -> Column:
    """Build ``Predictions_<stock>_<model>_<team>.csv``; without a team the suffix is left out."""
    return F.concat(F.concat_ws("_", F.lit("Predictions"), stock, model, team), F.lit(".csv"))
