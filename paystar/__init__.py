"""paystar: card-payment analytics on Spark.

From a transaction fact and its customer, card, merchant, bank, scheme and
calendar dimensions, paystar builds checked star-schema marts and computes fee
revenue, net revenue, fraud and chargeback rates, merchant rankings and
period-over-period figures.  Every operator is a function from DataFrames to a
DataFrame built from Spark's own expressions, with exact decimal arithmetic,
so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
