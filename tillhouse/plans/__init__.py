"""End-to-end jobs: read the shop tables of a folder, run operators, optionally write.

Every job here takes ``(spark, folder)`` plus keyword parameters with defaults
and returns a DataFrame.  It is lazy, except that jobs reusing an intermediate
in several branches checkpoint it first.  Jobs whose work includes writing new table
states accept an ``out`` folder; without it they only return the result.
SQL stating what a job returns stands beside it as a module constant named
for what it computes.
"""

from datetime import datetime

# The moment "now" stands for when a job that asks for one is run without it.
DEFAULT_AS_OF = datetime(2025, 6, 15, 12, 0, 0)
