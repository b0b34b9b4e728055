"""Data sources and sinks: tables, CSV files, databases, stored graphs and downstream consumers."""
