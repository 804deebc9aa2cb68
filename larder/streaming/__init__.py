"""Structured Streaming jobs: report ingestion, weekly totals, consumption
and open orders maintained as input rows arrive."""
