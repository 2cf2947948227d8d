"""Analytics for flat listings on Spark: cleaning, market tables, price and rent models, and rental yields."""

__version__ = "0.1.0"
