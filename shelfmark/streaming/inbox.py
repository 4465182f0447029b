"""Streaming input directories, and helpers to replay historical data through them, e.g. for a backfill."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfmark.operators.ordering import arrival_batch
from shelfmark.sources.filesystem import HadoopFileSystem, escape_glob
from shelfmark.sources.scratch import new_scratch_path
from shelfmark.streaming.job import StreamJob

REPLAY_BATCHES = 3

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROWS_PER_PARTITION = 500_000

_READ_STREAM_OPTIONS = {
    # Cap the micro-batch size regardless of the backlog, which also bounds the rows per key in each batch.
    "maxBytesPerTrigger": 64 << 30,
    # By default Spark ignores files more than a week older than the latest file it has seen.
    "maxFileAge": "36500d",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read Parquet files under `folder` recursively as a stream."""
    reader = spark.readStream.schema(schema).options(
        **_READ_STREAM_OPTIONS, recursiveFileLookup=True
    )
    return reader.parquet(escape_glob(folder))


def deliver_in_batches(
    job: StreamJob,
    stream_df: DataFrame,
    staging_dir: str,
    inbox_dir: str,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Move staged files into the stream's input directory in batches and return the job's results.

    The job stops after each batch and restarts from its checkpoint.
    """
    fs = HadoopFileSystem(stream_df.sparkSession)
    pending_names = fs.find(staging_dir, "*")
    for batch_names in filter(
        None, (pending_names[offset::batches] for offset in range(batches))
    ):
        fs.move_all(
            {f"{staging_dir}/{name}": f"{inbox_dir}/{name}" for name in batch_names}
        )
        job.catch_up(stream_df)
    return job.read()


def create_inbox(spark: SparkSession) -> str:
    """Create an empty scratch directory for streaming input and return its path."""
    inbox_dir = f"{new_scratch_path(spark, 'watched')}/inbox"
    HadoopFileSystem(spark).make_folder(inbox_dir)
    return inbox_dir


def _get_replay_session(history_df: DataFrame) -> SparkSession:
    """Return the session of `history_df`, or a copy with fewer shuffle partitions if the dataset is small.

    Streaming queries cannot coalesce small partitions, and write a state file per partition in every micro-batch.
    """
    spark = history_df.sparkSession
    partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    cores = spark.sparkContext.defaultParallelism
    if partitions <= cores:
        return spark
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set(
        _SHUFFLE_PARTITIONS_KEY,
        min(partitions, max(cores, history_df.count() // _ROWS_PER_PARTITION)),
    )
    return session


def replay(
    job: StreamJob,
    history_df: DataFrame,
    arrival_col: str,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay `history_df` through the job in batches ordered by `arrival_col` and return the results."""
    spark = history_df.sparkSession
    staging_dir = new_scratch_path(spark, "waiting")
    inbox_dir = create_inbox(spark)
    writer = history_df.withColumn(
        "batch", arrival_batch(history_df, arrival_col, batches)
    ).write.partitionBy("batch")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        staging_dir
    )
    stream_df = read_parquet_stream(
        _get_replay_session(history_df), inbox_dir, history_df.schema
    )
    return deliver_in_batches(job, stream_df, staging_dir, inbox_dir, batches)
