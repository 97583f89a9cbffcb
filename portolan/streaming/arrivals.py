"""Stage arrival files as they land, with exactly-once results across restarts.

A Structured Streaming file source feeds micro-batches to ``foreachBatch``.
Each batch is cleaned exactly as the batch pipeline cleans the whole table
(typed, filled, deduplicated, keyed, decoded). Staged rows keep a 128-bit
fingerprint of their values, and an anti-join on it removes what an earlier
batch has staged. Only the folders of the months that the batch touches are
read, so the cost of a batch does not grow with other months.

Rows of batch ``N`` are written to partitions ``batch_id=N`` with dynamic
partition overwrite, and are compared with batches before ``N`` only. A batch
replayed after a crash therefore recomputes the same rows and replaces its own
partitions: nothing is lost or written twice. Monthly counts of newly staged
rows are written per batch the same way, so the running influx is the sum of
those small per-batch counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from portolan.functions.keys import row_fingerprint
from portolan.operators.decoding import Lookups, require_known_visa_codes
from portolan.operators.ids import DuplicateIdError, materialize, repeated_ids
from portolan.plans.arrivals import HASH_BITS, ID_COLUMN, decode_arrivals, distinct_arrivals, keyed_arrivals, typed_arrivals
from portolan.schemas import ARRIVAL_COLUMNS, RAW_ARRIVAL_SCHEMA, STAGING_IMMIGRATIONS
from portolan.sources.workspace import passing_data

BATCH_COLUMN = "batch_id"
FINGERPRINT = ["_fp_a", "_fp_b"]
STAGED_SCHEMA = T.StructType(
    list(STAGING_IMMIGRATIONS.struct().fields)
    + [T.StructField(name, T.LongType()) for name in (*FINGERPRINT, BATCH_COLUMN)]
)
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField(BATCH_COLUMN, T.LongType()),
    ]
)


@dataclass
class StreamTargets:
    """Where a staging stream keeps its rows, its monthly counts and its progress."""

    staging: str
    counts: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "StreamTargets":
        root = root.rstrip("/")
        return cls(f"{root}/staging_immigrations", f"{root}/monthly_counts", f"{root}/_progress")


def _read_months(spark: SparkSession, path: str, months: list[tuple[int | None, int | None]]) -> DataFrame:
    """Staged rows of the given months, from those folders alone; none for a month not yet staged."""
    found = spark.createDataFrame([], STAGED_SCHEMA)
    for year, month in months:
        folder = "/".join(
            f"{name}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}" for name, value in (("year", year), ("month", month))
        )
        try:
            rows = spark.read.schema(STAGED_SCHEMA).option("basePath", path).parquet(f"{path}/{folder}")
        except AnalysisException:
            continue
        found = found.unionByName(rows)
    return found


def _write_batch(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        df.hint("rebalance", *[F.col(c) for c in partition_by])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def unstaged_rows(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """Keyed rows whose fingerprint ``earlier`` does not hold, with ids that it does not hold either.

    A row whose id belongs to a different row gets a new one from its fingerprint, with the same
    upper bits, which stand for its month. ``earlier`` holds the months of ``rows``, so ids are
    unique over all months. Repeats are found from the fingerprints alone; as they are few, the
    rows themselves are then filtered without a shuffle.
    """
    repeats = materialize(rows.select(*FINGERPRINT).join(earlier.select(*FINGERPRINT), FINGERPRINT, "left_semi"))
    fresh = rows.join(repeats, FINGERPRINT, "left_anti")
    ids = fresh.select(ID_COLUMN).unionByName(earlier.select(ID_COLUMN))
    taken = materialize(repeated_ids(ids, ID_COLUMN).select(ID_COLUMN, F.lit(True).alias("_taken")))
    if taken.isEmpty():
        return fresh
    lower = (1 << HASH_BITS) - 1
    other = F.col(ID_COLUMN).bitwiseAND(~lower).bitwiseOR(F.xxhash64(ID_COLUMN, *FINGERPRINT).bitwiseAND(lower))
    keyed = fresh.join(taken, ID_COLUMN, "left").withColumn(ID_COLUMN, F.when(F.col("_taken"), other).otherwise(F.col(ID_COLUMN)))
    again = repeated_ids(keyed.select(ID_COLUMN).unionByName(earlier.select(ID_COLUMN).distinct()), ID_COLUMN)
    if not again.isEmpty():
        raise DuplicateIdError(f"no free id in {ID_COLUMN} for rows whose id is taken")
    return keyed.select(rows.columns)


def stage_batch(spark: SparkSession, batch: DataFrame, batch_id: int, lookups: Lookups,
                targets: StreamTargets) -> None:
    """Stage one micro-batch; running it again for the same ``batch_id`` changes nothing.

    The deduplicated batch is written once to the work folder, since several steps read it.
    The monthly counts come from the partitions just written.
    """
    with passing_data(spark):
        require_known_visa_codes(typed_arrivals(batch).select("visa_code"), lookups)
        keyed = keyed_arrivals(distinct_arrivals(batch))
        rows = materialize(keyed.select("*", *row_fingerprint(*ARRIVAL_COLUMNS)))
        months = [(r["year"], r["month"]) for r in rows.select("year", "month").distinct().collect()]
        earlier = _read_months(spark, targets.staging, months).where(F.col(BATCH_COLUMN) < batch_id)
        fresh = decode_arrivals(unstaged_rows(rows, earlier), lookups, keep=FINGERPRINT)
        _write_batch(fresh.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")), targets.staging, ["year", "month", BATCH_COLUMN])
        written = _read_months(spark, targets.staging, months).where(F.col(BATCH_COLUMN) == batch_id)
        counts = written.groupBy("year", "month", BATCH_COLUMN).agg(F.count(F.lit(1)).alias("n"))
        _write_batch(counts.select("year", "month", "n", BATCH_COLUMN), targets.counts, [BATCH_COLUMN])


def stage_arrival_stream(spark: SparkSession, source: str, lookups: Lookups, targets: StreamTargets,
                         files_per_batch: int = 1000) -> StreamingQuery:
    """Start staging the arrival files under ``source``; processes what is there, then stops.

    Call again after more files land: the checkpoint makes it pick up only the
    files it has not yet committed.
    """
    stream = (
        spark.readStream.schema(RAW_ARRIVAL_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )
    return (
        stream.writeStream.foreachBatch(lambda batch, batch_id: stage_batch(spark, batch, batch_id, lookups, targets))
        .option("checkpointLocation", targets.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_to_completion(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def staged_rows(spark: SparkSession, targets: StreamTargets) -> DataFrame:
    """Everything the stream has staged, in the staging table's layout."""
    return spark.read.schema(STAGED_SCHEMA).parquet(targets.staging).select(STAGING_IMMIGRATIONS.names)


def streamed_monthly_influx(spark: SparkSession, targets: StreamTargets) -> DataFrame:
    """Arrivals per capture year and month, summed over the per-batch counts."""
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(targets.counts)
    return counts.groupBy("year", "month").agg(F.sum("n").cast("bigint").alias("n"))
