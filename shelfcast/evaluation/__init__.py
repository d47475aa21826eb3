"""Forecast evaluation: folds, backtests, metrics, prediction intervals and blending."""
