"""Text preprocessing for language models: filtering, deduplication, mixing, tokenising and search.

The operators take and return DataFrames. *Documents* are rows with ``doc_id`` and ``text``; null
text is always treated as empty. ``jobs`` applies each operator to the tables in a folder.
"""
