"""Reshaping, size-checked joins, death rates, dashboard views and checks on the files."""
