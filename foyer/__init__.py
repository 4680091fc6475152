"""foyer: household-finance analytics on Spark.

The package loads bank statements (OFX), broker exports (CSV) and market
quotes into a store of Parquet tables without duplicating rows on reload,
cleans and categorises transactions, and computes the dashboard reports:
monthly spending, planned-versus-paid reconciliation, loan amortization,
portfolio valuation, balance history and a net-worth summary.

Layout:

- ``functions``: column expressions (text folding, payee cleaning, dates,
  French amounts) that stay inside Spark's code generation.
- ``sources``: readers for the stored tables and the raw inbox files.
- ``operators``: ``DataFrame -> DataFrame`` building blocks and reports.
- ``plans``: end-to-end jobs (ingestion flows, report publishing) and the
  store they read and write.
- ``streaming``: the ingestion flows driven by Structured Streaming.
- ``jobs``: one entry point per report or flow, taking a session and the
  folder that holds the tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
