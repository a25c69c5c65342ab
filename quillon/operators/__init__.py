"""DataFrame-to-DataFrame jobs built from Spark's joins, aggregates, windows and shuffles."""
