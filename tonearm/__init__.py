"""A bronze, silver and gold warehouse for music streaming, built on PySpark."""

__version__ = "0.1.0"
