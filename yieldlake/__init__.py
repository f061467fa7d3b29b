"""yieldlake: Spark jobs for cross-chain DeFi yield, liquidity and price data.

The library turns raw collector replies (the landing table) into typed fact
tables, and the fact tables into current and historical views: one unified
yield table for all chains, a nested market snapshot, pool reserves and data
quality reports.  Every operator is a lazy DataFrame transformation, so the
same code handles one batch, a backfill of years, or a streaming micro-batch.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
