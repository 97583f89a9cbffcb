"""portolan: an arrivals-and-demographics warehouse built on Spark.

Raw arrival records and a city demographics extract are cleaned, deduplicated,
decoded through code dictionaries and keyed, staged as Parquet, loaded into
catalog tables and split into a star schema of two fact and six dimension
tables, which is then checked and queried. Everything runs as DataFrame and
Spark SQL plans; the caller supplies the session and the paths.
"""

__version__ = "0.1.0"
