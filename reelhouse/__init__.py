"""reelhouse: a PySpark engine for refreshing a film and TV catalogue.

Raw exports arrive as zipped CSV files. reelhouse expands and lands them,
cleans and deduplicates the records, publishes a typed catalogue table,
applies incremental change feeds, and runs quality and analytics reports
over the result. Every operator is a DataFrame -> DataFrame function, so
Catalyst plans the work and the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
