"""Data sources and sinks: tables, message feeds, web pages and databases."""
