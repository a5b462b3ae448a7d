"""tessera: grid-density hotspots, transaction analytics and word counts on Spark.

Plain functions over DataFrames.  ``tessera.sources`` parses landed text
lines and writes report files, ``tessera.operators`` holds the relational
building blocks, ``tessera.plans`` assembles them into whole jobs that read
named tables from a folder, and ``tessera.streaming`` keeps results current
with Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
