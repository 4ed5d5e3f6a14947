"""Ingestion job: load raw ratings files into a typed table."""

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.quality.checks import raise_on_violations
from halfstar.sources.rating_files import (
    MALFORMED,
    OK,
    get_valid_ratings,
    get_rejected_lines,
)
from halfstar.streaming.feeds import read_line_stream
from halfstar.streaming.job import StreamJob

# Spark's directory name for an empty partition value.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Ingestion(StreamJob):
    """Ingests each inbox file once, writing valid lines to a ratings table and quarantining the rest."""

    TABLES = {"ratings": [], "quarantine": []}

    def start(self, inbox: str, *, strict: bool = False) -> Self:
        """Ingest new files from the subdirectories of `inbox`, whose names (train or file_role=train) set the role.

        With `strict`, a malformed line fails the job before any of its micro-batch is committed. Fix or remove the
        file and restart.
        """
        self._strict = strict
        return self._run(
            read_line_stream(self.spark, f"{inbox}/*").withColumn(
                "file_role", _extract_file_role(F.col("source_file"))
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._strict:
            raise_on_violations(
                batch.filter(F.col("status") == MALFORMED),
                "The files have malformed lines",
            )
        self.tables.commit(
            batch_id,
            ratings=get_valid_ratings(batch, "file_role"),
            quarantine=get_rejected_lines(batch),
        )

    def ratings(self) -> DataFrame:
        """Return (file_role, user_id, item_id, rating) for all valid lines ingested so far."""
        return self.tables.read("ratings")

    def quarantine(self) -> DataFrame:
        """Return all lines rejected so far, with their source file, raw text and status."""
        return self.tables.read("quarantine")

    def result(self) -> DataFrame:
        """Return the union of the ratings and quarantine tables, with each line's status."""
        valid = self.ratings().select(
            "file_role", F.lit(OK).alias("status"), "user_id", "item_id", "rating"
        )
        return valid.unionByName(self.quarantine().select(*valid.columns))


def run_ingestion(
    spark: SparkSession, inbox: str, output_dir: str, *, strict: bool = False
) -> DataFrame:
    """Ingest files added since the last run and return all lines loaded so far. Reruns are idempotent."""
    return Ingestion(spark, output_dir).start(inbox, strict=strict).wait().result()


def _extract_file_role(file_uri: Column) -> Column:
    """Extract the role from the parent directory name, which is URL-encoded once, or twice if Spark wrote it."""

    def url_decode(text: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
        )

    dir_name = F.regexp_extract(file_uri, r"/(?:file_role=)?([^/]*+)/[^/]*+\z", 1)
    return F.when(dir_name == _EMPTY_PARTITION, "").otherwise(
        url_decode(url_decode(dir_name))
    )
