"""Load, query, export, review and purge the output of 2-D gravitational simulations on Spark."""

__version__ = "0.1.0"
