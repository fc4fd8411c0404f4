"""lakeledger: validated, query-ready banking tables from raw landed feeds, on stock Apache Spark.

The package is organised the way a Spark job is written:

* ``functions``  column expressions (cleaning, strict parsing, masking);
* ``operators``  DataFrame -> DataFrame building blocks (rules and quarantine,
  first/last-per-key, reference checks, grouped measures);
* ``sources``    reading landed feeds, the landing-file manifest, CSV landing
  folders, and writing layered tables;
* ``plans``      the banking model: bronze, silver, gold, KPIs and the
  analytical and data-quality reports built on them;
* ``streaming``  the incremental daily runs on Structured Streaming.
"""

from lakeledger.session import DEFAULT_CLOCK, configure, workspace

__all__ = ["DEFAULT_CLOCK", "configure", "workspace"]
