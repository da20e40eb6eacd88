"""ledgerline: batch and streaming order analytics on Spark.

Raw customer snapshots, order lines, a product catalog, a category tree and
a daily currency-quote feed are cleaned, priced in US dollars, loaded into a
star schema and summarised into sales metrics and data-quality reports.
Every step is a DataFrame-to-DataFrame function, so Catalyst plans the whole
chain and the work runs on the cluster, never on the driver.
"""

__all__ = ["schemas"]
