"""Batch and streaming readers for sources with declared schemas."""
