"""marquee: a movie-catalogue lakehouse on Spark.

Weekly CSV deliveries of a movie catalogue move through three layers:

* bronze - the delivered text fields, untouched;
* silver - typed, validated tables keyed by business key and batch;
* gold   - denormalised tables and reports for analysts.

Everything is expressed with the DataFrame and Spark SQL APIs so that Catalyst
plans the joins, aggregations and partition pruning. Tables are Parquet folders
registered as external tables in the session catalog, partitioned by their
batch column, and changed with keyed upserts and partition rewrites.
"""

__version__ = "0.1.0"
