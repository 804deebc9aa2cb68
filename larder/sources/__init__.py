"""Readers and writers: named tables, landed CSV files and CSV outputs."""
