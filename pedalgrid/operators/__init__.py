"""DataFrame-to-DataFrame operators: daily roll-up, joins, reports and models."""
