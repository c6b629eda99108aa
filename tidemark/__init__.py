"""tidemark: customer and advertising analytics on Spark.

The package lands database change streams and ad-platform reports as raw
envelope tables, turns them into typed current-state views, and builds the
customer profile, daily ad performance, campaign return and traffic-channel
marts, with incremental loads, slowly changing history and data tests. Every
job is a DataFrame or Structured Streaming plan; see README.md for the map.
"""

__all__ = ["session", "storage"]
