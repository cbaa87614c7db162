"""snowgraph: retail-order warehouse and campus property-graph analytics on Spark.

The library loads flat order requests into a validated snowflake schema, reports on
the stored orders, writes lookup-friendly Parquet layouts, and answers fixed-length
pattern queries over vertex and edge tables.  Every job is a function from a
``SparkSession`` and input paths to a ``DataFrame``; the work itself is expressed with
the DataFrame API so that Catalyst and adaptive execution plan it.
"""

__version__ = "0.1.0"
