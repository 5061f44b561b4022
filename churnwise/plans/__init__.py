"""Queries over the churn service's tables.

Each public function takes a SparkSession and the folder holding the tables, reads what
it needs and returns a DataFrame. Jobs that must leave files behind (reports, baselines,
models) write them under the session's shared checkpoint folder.
"""
