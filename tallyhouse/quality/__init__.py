"""Data quality checks that detect problems in the source tables before joins hide them."""
