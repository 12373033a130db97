"""tillhouse: retail point-of-sale and stock analytics on Apache Spark.

Every job is a function from DataFrames to DataFrames (``tillhouse.operators``),
wired to table folders by ``tillhouse.plans`` and run continuously by
``tillhouse.streaming``.  Table schemas and readers live in ``tillhouse.sources``;
column helpers shared by the jobs live in ``tillhouse.functions``.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
