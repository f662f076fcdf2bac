"""Retail order analytics on Spark.

Reports over an online shop's orders, order lines, customers and catalogue,
written as Spark DataFrame jobs: typed loading and cleaning, revenue
rankings, catalogue and customer reports, text parsing, format conversion,
approximate statistics, basket mining, models and streaming updates.
"""

__version__ = "0.1.0"
