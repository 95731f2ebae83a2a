"""ledgerline: Spark jobs that load, check and analyse blockchain exports.

Raw blocks, transactions and contracts arrive as date-partitioned Parquet. The library
deduplicates and normalises them, enforces schema contracts and row rules, derives a
per-block fee metric and writes to any table Spark can write to, in batch or as streams,
and runs audits and analytics over the same tables.
"""

__version__ = "0.1.0"
