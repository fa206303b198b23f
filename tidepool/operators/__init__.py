"""Relational operators over DataFrames: columns, filters, joins, aggregates, UDF hosts."""
