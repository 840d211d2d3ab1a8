"""Ferrylane migrates dirty data to a clean model on Spark and verifies that no data was lost."""

__version__ = "0.1.0"
