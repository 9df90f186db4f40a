"""Spark ML models. Each provides `fit` for training and `score` for applying a saved model."""
