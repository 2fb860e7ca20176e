"""folio: portfolio performance and risk analytics on Spark.

Raw end-of-day bars and holdings rows land in Bronze, are typed, validated and
deduplicated into Silver, and are loaded into a star schema (Gold) from which
daily value, returns, rolling volatility, drawdowns, beta, attribution and
data-quality reports are computed. Every operator is a DataFrame-to-DataFrame
function; only ``folio.sources`` and ``folio.plans`` touch storage.
"""

__version__ = "0.1.0"
