"""Forecasting models. All implement the interface in ``base``, so they are interchangeable in backtests and jobs."""
