"""shopwire: a Spark library that feeds a real-time e-commerce warehouse.

It cleans and splits client click logs, repairs the new-visitor flag, routes
database changes to fact topics and dimension tables by a live rule table,
keeps those dimension tables current, and reconciles payments with receipts
in event time.  Every operator is a DataFrame -> DataFrame function, so the
same code serves batch tables and Structured Streaming micro-batches.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
