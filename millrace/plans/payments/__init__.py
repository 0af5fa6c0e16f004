"""Account ledgers, sales leads and fraud alerts from a feed of payments."""
