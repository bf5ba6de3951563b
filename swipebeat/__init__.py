"""Card fraud scoring, trending charts, listener campaigns and profile classification on Spark."""

__version__ = "0.1.0"
