"""quillon: table and stream jobs written with PySpark's DataFrame, SQL and Structured Streaming APIs.

Subpackages:

- ``functions``: column expressions (labels, dates, clock times, hashing).
- ``sources``: readers and writers for CSV, JSON, Avro, ORC, Parquet and catalog tables.
- ``operators``: DataFrame-to-DataFrame jobs (logs, hierarchies, integrity, merges, feeds, windows, models).
- ``streaming``: event-time transforms that take a batch or a streaming frame, and stream runners.
- ``plans``: one function per report, taking a session and the folder that holds the input tables.
"""

__version__ = "0.1.0"
