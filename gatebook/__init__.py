"""Gatebook: an attendance warehouse and its reports, built from badge swipes on Spark."""

__version__ = "0.1.0"
