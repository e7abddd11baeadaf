"""Single relational steps: filters, joins, aggregates and windows on DataFrames."""
