"""Personalization tables built from an online shop's clickstream and catalog database."""
