"""Running count of distinct comments per docket and posting day, read as a stream.

The comment export folder is read with ``readStream`` (declared schema, files of a bounded total size
per micro-batch: each batch rewrites the result and commits all state, so many small files share
one). Comments are deduplicated by id in the state store, so a comment seen twice,
in one batch or in two, counts once; there is no watermark because late comments must still be
counted. Each micro-batch writes the complete aggregate as a new committed version of the
result table through ``foreachBatch``; progress and state live in the checkpoint folder, so a
restarted query resumes from the last committed batch.

Because nothing may be dropped for lateness, the deduplication state holds every comment id seen,
spread over the state store's partitions by id. For corpora of tens of millions of comments, run
the session with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``), which keeps that state on local disk instead
of executor memory; the provider is fixed in the checkpoint at the query's first run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.functions.text import date_prefix, parent_id
from uptake.sources.io import VersionedTable
from uptake.sources.schemas import COMMENT_HITS


#: Most bytes of files in a micro-batch; a larger file makes a batch of its own.
BATCH_BYTES = 2 * 1024**3


def arrivals(stream: DataFrame) -> DataFrame:
    """Streaming plan: distinct comment ids counted per (docket_id, posted_date)."""
    rows = stream.select("documentId", "postedDate").dropDuplicates(["documentId"])
    rows = rows.select(
        parent_id("documentId").alias("docket_id"),
        date_prefix("postedDate").alias("posted_date"),
        "documentId",
    ).where(F.col("posted_date").isNotNull())
    return rows.groupBy("docket_id", "posted_date").agg(F.count(F.lit(1)).alias("n"))


def run_comment_arrivals(
    spark: SparkSession, source: str, output: str, checkpoint: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Process every file now in ``source`` as a stream and return the result table.

    ``source`` is a folder of comment-hit Parquet files, or one such file; ``output`` the versioned result
    table; ``checkpoint`` the query's progress and state folder.
    """
    reader = spark.readStream.schema(COMMENT_HITS).option("maxBytesPerTrigger", batch_bytes)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(path):
        # A single file: stream its folder, admitting only that file name.
        reader = reader.option("pathGlobFilter", path.getName())
        source = path.getParent().toString()
    stream = reader.parquet(source)
    table = VersionedTable(spark, output)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.select("docket_id", "posted_date", F.col("n").cast("bigint").alias("n")))

    query = (
        arrivals(stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return table.read()
