"""Token-flow analytics on Spark.

From transfer tables and a price feed this package builds a daily ledger per
token and address, picks out steady accumulators with activity rules and
percentile thresholds, estimates their cost basis and unrealized PnL, and
reports daily trends, audit trails and PnL distributions. Every operator is a
lazy DataFrame transformation made of Spark built-ins.
"""

__version__ = "0.1.0"
