"""Preparing text for language-model training: filtering, deduplication, extraction and mixing.

Each module holds one operator on DataFrames; ``jobs`` applies them to a
folder of tables. Operators take the columns they name and leave all others
alone; rows whose ``doc_id`` is null take no part in comparisons between
documents.
"""
