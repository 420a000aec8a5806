"""Spark MLlib price models: features, training, cross-validation, grid search."""
