"""Streaming jobs: the stock-movement facts kept current from arriving delivery files."""
