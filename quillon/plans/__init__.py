"""Reports: each function takes a session and the folder holding the input tables and returns a
lazy DataFrame. SQL constants beside them state the same results for DuckDB over the same
tables, and the tests compare the two."""
