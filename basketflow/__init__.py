"""basketflow: an online shop's landing-to-KPI pipeline written as Spark DataFrame jobs.

Landing tables (customers, products, order feed, raw JSON envelopes) are typed and cleaned
in staging, modelled as a star schema in the marts, and aggregated into KPI tables. Column
checks gate each layer. Every step is a function from DataFrames to a DataFrame built from
Spark's own expressions, so the same code runs in local mode and on a cluster.
"""

__all__ = ["session", "schemas", "jobs"]
