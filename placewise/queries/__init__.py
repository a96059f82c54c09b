"""Predefined queries. Each takes a SparkSession and a folder of source tables and returns a DataFrame."""
