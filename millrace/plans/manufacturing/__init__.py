"""Yield, traceability and dashboard metrics from factory sensor events."""
