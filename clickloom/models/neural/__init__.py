"""Neural click models: sixteen architectures that share one distributed trainer and scorer."""
