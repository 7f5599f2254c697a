"""Star schema with five dimensions and two fact tables: transactions and loans."""
