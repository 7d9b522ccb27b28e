"""Word counts kept current while text files land in a folder.

Files land as Parquet rows of ``path, content, modified_at`` in a landing
folder.  Structured Streaming's file source records every file it has read in
the checkpoint, so each file is counted exactly once, also after a restart.
The running counts live in the streaming state store; each micro-batch's
changed counts are written to the sink under their batch id, replacing that
batch's folder on a retry, so a replayed batch never double counts.  The
current count of a word is its row in the latest batch that changed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlet.plans.text_jobs import file_words
from martlet.sources.tables import TEXT_FILES_SCHEMA
from martlet.sources.text import folder_files


def batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(sink)
        )

    return write


def start_word_count_stream(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    folder: str = "corpus/",
    files_per_batch: int = 4,
    available_now: bool = True,
) -> StreamingQuery:
    """Start counting the words of files landing in ``landing``; hidden and nested files never count."""
    files = (
        spark.readStream.schema(TEXT_FILES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    counts = file_words(folder_files(files, folder)).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    writer = counts.writeStream.outputMode("update").foreachBatch(batch_writer(sink)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_word_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The counts as of the latest completed batch."""
    rows = spark.read.schema("word string, count bigint, batch_id bigint").parquet(sink)
    return rows.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))
