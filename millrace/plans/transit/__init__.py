"""Crowding, surges, fleet state and route geometry for a metro network."""
