"""DataFrame operators: filters, flattening, joins, deduplication, aggregates, ranking and checks."""
