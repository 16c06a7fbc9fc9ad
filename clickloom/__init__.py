"""Click prediction, recommendation and tabular learning as Spark jobs."""

__version__ = "0.1.0"
