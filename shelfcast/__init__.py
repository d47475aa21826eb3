"""Daily retail demand forecasting on Spark: loading, features, models, backtests and intervals."""

__version__ = "0.1.0"
