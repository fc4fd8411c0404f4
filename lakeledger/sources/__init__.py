"""Reading landed data and storing layered tables.

``tables``: bronze/silver/gold databases over Parquet folders with idempotent batch writes.
``landing``: CSV landing folders read as a stream, columns bound by each file header.
"""
