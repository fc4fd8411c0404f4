"""The banking model and everything built on it.

``specs`` (feeds, columns, cleaning, rules), ``model`` (the layered plan), ``bronze``,
``gold``, ``kpis``, ``analytics`` (business reports), ``audits`` (data-quality reports),
``review`` (releasing corrected quarantine rows), ``refresh`` (the end-to-end run) and
``reference_sql`` with ``sql/`` (independent DuckDB statements used to check the plans).
"""
