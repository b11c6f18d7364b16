"""quoteflow: Spark-native ingest and analytics for crypto price feeds.

Raw coin price ticks and NFT floor-price snapshots arrive as JSON messages on
Kafka topics or in archived feed files. quoteflow turns them into typed tables
with derived epoch time and date, sets malformed messages aside with a reason,
and writes the rows to JDBC tables, Kafka or files, in batch or as checkpointed
Structured Streaming jobs. On top of the typed rows it offers price analytics
(minute bars, latest prices, as-of valuation, volatility) and feed-health
audits (rejects, lateness, gaps, offsets).
"""

__version__ = "0.1.0"
