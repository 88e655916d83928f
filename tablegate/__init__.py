"""tablegate: contract-checked ingestion of CSV extracts into typed Spark tables.

A table contract (declared columns, types, required fields, CHECK rules and a
key) is compiled into Spark Column expressions.  Loads either refuse a batch
with any bad record or keep the good records and report each rejected one with
its position and single first cause.
"""

__version__ = "0.1.0"
