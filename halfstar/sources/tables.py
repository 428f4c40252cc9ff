"""Schemas and readers for a rating site's Parquet tables."""

from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from halfstar.functions.stars import on_scale
from halfstar.functions.text import split_genres
from halfstar.operators.blocks import in_user_blocks
from halfstar.operators.lookup import LookupTable
from halfstar.sources.delimited import write_lines
from halfstar.sources.scratch import new_scratch_path

RATINGS_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT"
LINES_SCHEMA = "line_no BIGINT, raw_line STRING"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "test_ratings": RATINGS_SCHEMA,
    "holdout_ratings": RATINGS_SCHEMA,
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "rating_lines": LINES_SCHEMA,
    "movie_lines": LINES_SCHEMA,
    "rating_feed": f"event_id BIGINT, {RATINGS_SCHEMA}, received_at TIMESTAMP_NTZ",
    "score_requests": "request_id BIGINT, user_id BIGINT, movie_id BIGINT, requested_at TIMESTAMP_NTZ",
}

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")

STREAM_BYTES_PER_CORE = 256 * 1024 * 1024


def create_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a file stream reader that caps micro-batch size, so that stopping during a backlog loses little work."""
    max_bytes = STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)


class Site:
    """Access to the tables in ``data_dir``, each a Parquet file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table as an unfiltered batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        """Read a table's files as a streaming DataFrame."""
        # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
        return create_stream_reader(self.spark, SCHEMAS[table]).parquet(
            f"{self.data_dir}/{{{table}.parquet}}"
        )

    def unpack(self, table: str) -> str:
        """Write an export archived as a table of raw lines back to text files, and return their directory."""
        export_dir = new_scratch_path(self.spark, table)
        write_lines(self.read(table), export_dir)
        return export_dir

    @cached_property
    def train(self) -> DataFrame:
        """Historical ratings with a valid star value, used for training."""
        return self.read("ratings").filter(on_scale())

    def train_in_blocks(self) -> AbstractContextManager[DataFrame]:
        """Provide :attr:`train` without timestamps, for jobs that scan it repeatedly. See :func:`in_user_blocks`."""
        return in_user_blocks(self.train.drop("rated_at"))

    @cached_property
    def test(self) -> DataFrame:
        """Test ratings with a valid star value, used for model comparison and tuning."""
        return self.read("test_ratings").filter(on_scale())

    @cached_property
    def holdout(self) -> DataFrame:
        """Holdout ratings with a valid star value, reserved for the final evaluation."""
        return self.read("holdout_ratings").filter(on_scale())

    @cached_property
    def catalog(self) -> LookupTable:
        """Title and genres by movie."""
        return LookupTable(self.read("movies"), "movie_id")

    @cached_property
    def genres(self) -> LookupTable:
        """Lookup table of the genres string, keyed by ``movie_id``."""
        return self.catalog.select("genres")

    @cached_property
    def titles(self) -> LookupTable:
        """Lookup table of titles, keyed by ``movie_id``."""
        return self.catalog.select("title")

    @cached_property
    def genre_tags(self) -> LookupTable:
        """Lookup table of exploded genres, with one row per movie and ``genre``."""
        return LookupTable(
            self.catalog.frame.select(
                "movie_id", F.explode(split_genres()).alias("genre")
            ),
            "movie_id",
        )
