"""Readers: source tables, database dumps, CSV exports, delimited table folders,
JDBC tables and fetched report documents."""
