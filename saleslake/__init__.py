"""saleslake: a retail sales lake on Spark.

Raw purchase, customer and product data land in ingestion-date folders; the jobs in this package
validate, deduplicate and enrich the sales, build daily summaries, reports and dashboard datasets,
segment customers, model their lifetime value, analyse the referral graph and process click and
ingestion streams. Every operator is a DataFrame function, so it runs unchanged on a laptop or on
a large cluster.
"""

__version__ = "0.1.0"
