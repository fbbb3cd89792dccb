"""Typed file and JDBC scans and sinks."""
