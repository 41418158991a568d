"""Business reports and their rules, with one module per subject area.

Each job takes a SparkSession and the extract directory and returns a lazy DataFrame. Jobs sort and
aggregate on typed values and format last. Every sort ends with a unique tiebreaker key, which makes
the order deterministic and lets Spark split tied values across tasks.
"""
