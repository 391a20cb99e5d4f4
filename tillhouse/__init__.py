"""Nightly bronze, silver and warehouse loads for a retail chain, and the reports built on them."""

__version__ = "0.1.0"
