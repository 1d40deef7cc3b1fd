"""Predefined queries. Each takes a SparkSession and an input folder and returns a DataFrame.

Queries that write tables use a new warehouse in the session's scratch folder, so they never
modify their input. To persist the tables, call the underlying jobs with your own warehouse.
"""
