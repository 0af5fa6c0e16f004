"""Current state, history and field-level encryption for the CDC log of a bank's user profiles."""
