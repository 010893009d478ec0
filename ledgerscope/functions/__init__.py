"""Column-level expressions shared by the sources and operators."""
