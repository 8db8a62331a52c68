"""Triage of clinical notes on Spark: find radiation therapy mentions, predict prior treatment."""

__version__ = "0.1.0"
