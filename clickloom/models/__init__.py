"""Model training, inference and hyperparameter search on Spark."""
