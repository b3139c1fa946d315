"""DataFrame-to-DataFrame transformations, independent of tables and storage paths."""
