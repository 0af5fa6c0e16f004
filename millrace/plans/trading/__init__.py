"""Data quality filters, volume aggregations, joins and pattern detection for stock trades and traders."""
