"""shelfmark: catalogue-metadata aggregation on Apache Spark.

Harvested pages from libraries, archives and museums are read into
DataFrames, mapped to one record schema, cleaned and enriched, checked
against the published index, and published as versioned search tables.
Every operator is a DataFrame-to-DataFrame function that processes all
collections in one Spark job.
"""

__version__ = "0.1.0"
