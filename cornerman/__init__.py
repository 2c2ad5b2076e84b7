"""cornerman: combat-sports statistics pipelines on Spark DataFrames.

Landed web pages become typed event, fight and fighter tables; history tables are
merged in batch or with Structured Streaming; career metrics and rule-based badges
are computed per fighter; and changed records are published to a document store.
"""

__all__ = ["schemas"]
