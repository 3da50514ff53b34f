"""Forecasting operators: native Spark baselines and per-series models run on executors."""
