"""General-purpose DataFrame operators with no domain-specific logic."""
