"""lakeshift: layered batch and streaming analytics on Spark DataFrames.

Raw CSV and JSON feeds are loaded against declared schemas into clean tables,
kept current through upserts, snapshot syncs, change feeds and type 2 history,
and summarised into standings, dominance reports and sales summaries.  Every
operator is a function from DataFrames to a DataFrame; storage is plain Parquet
addressed by path, so Catalyst sees one declarative plan per step.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
