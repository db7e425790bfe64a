"""Product and experiment analytics on Spark: funnels, revenue, retention and A/B tests."""

__version__ = "0.1.0"
