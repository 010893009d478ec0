"""Whole jobs over a folder of stored tables: reports with their default
parameters, loads, checks and published editions."""
