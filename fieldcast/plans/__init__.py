"""Runnable queries and jobs.

Each public function takes a SparkSession and the input table directory, and returns its result as a
DataFrame. Jobs that also write tables, reports or models take an `output_dir`; if it is omitted, they
write to a temporary directory that is removed when the application ends.
"""
