"""Short-term rental market analytics on Spark: cleaning, a nightly warehouse and its reports."""

__version__ = "0.1.0"
