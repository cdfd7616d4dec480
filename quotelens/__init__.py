"""quotelens: Spark jobs for A-share quote ticks and social posts about listed stocks.

The library stores, replays and queries tick history, computes order-book factors
(depth totals, order-book imbalance, micro-price) and threshold signals, cleans
post text, and trains and applies a sentiment classifier. Every operator is a
DataFrame or Column transformation, so the same code runs over tables and streams.
"""

__version__ = "0.1.0"
