"""Operators: DataFrame-to-DataFrame steps of the transaction search project."""
