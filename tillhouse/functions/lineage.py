"""Cutting lineage at intermediates that several branches of a job reuse.

Spark plans a DataFrame graph as a tree, so an intermediate used by several
branches is recomputed once per branch.  ``materialize`` writes it once with
a reliable ``checkpoint()`` into the cluster's shared checkpoint folder
(``spark.checkpoint.dir``): branches read the written rows, and a lost
executor costs a re-read, not a recomputation of the whole lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.session import shared_work_dir


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_work_dir(spark))
    return df.checkpoint(eager=True)
