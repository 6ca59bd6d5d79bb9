"""On-chain analytics on Apache Spark: from raw logs and transfers to address labels."""

__version__ = "0.1.0"
