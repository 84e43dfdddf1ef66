"""Squad registration analytics on Spark.

Loads raw signing records, sets bad rows aside with a reason, gives each
accepted player a shirt number unique within their team, audits the stored
numbers and reports on signings.  Everything is built from Spark DataFrame
and Structured Streaming operators.
"""

__all__ = ["schema", "session"]
