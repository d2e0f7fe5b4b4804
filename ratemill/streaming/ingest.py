"""Exactly-once ingestion of new files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from ratemill.jobs.ingest import validate_and_clean_deliveries
from ratemill.schemas import LOAN_SCHEMA
from ratemill.sources.csv_folder import CSV_FILE_OPTIONS
from ratemill.sources.deliveries import RawLoanFiles
from ratemill.sources.files import SharedPath, read_parquet_folders
from ratemill.streaming.job import StreamJob

_LOAN_WITH_PATH_SCHEMA = StructType(
    [*LOAN_SCHEMA, StructField("file_path", StringType())]
)
_REPORT_SCHEMA = """
    file_path string, header_fits boolean, data_records bigint, bad_records bigint,
    bad_rates bigint, broken_quotes bigint, refusal string
"""


class FileIngest(StreamJob):
    """Streams only file paths and loads each micro-batch with the batch ingestion logic."""

    def __init__(self, spark: SparkSession, folder: str, files_per_batch: int = 10_000):
        super().__init__(spark, folder)
        self._files_per_batch = files_per_batch

    def start(self, landing_dir: str, **trigger) -> StreamingQuery:
        def load_batch(files_df: DataFrame, batch_id: int) -> None:
            self.load(landing_dir, [row.path for row in files_df.collect()], batch_id)

        paths_df = (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            # Files moved in may have old modification times, which Spark would skip by default.
            .options(
                **CSV_FILE_OPTIONS,
                maxFilesPerTrigger=self._files_per_batch,
                maxFileAge="36500d",
            )
            .load(landing_dir)
            .select("path")
        )
        return self._start(paths_df.writeStream.foreachBatch(load_batch), trigger)

    def load(self, landing_dir: str, paths: list[str], batch_id: int) -> None:
        """Append a batch of files. Committed batches are skipped to avoid regenerating IDs."""
        target = SharedPath(self.spark, f"{self.folder}/loans/{batch_id:012}")
        if not paths or (target / "_SUCCESS").exists():
            return
        loans_df, report_df = validate_and_clean_deliveries(
            RawLoanFiles(self.spark, landing_dir, tuple(paths))
        )
        report_df.write.parquet(f"{self.folder}/files/{batch_id:012}", mode="overwrite")
        loans_df.write.parquet(target.location, mode="overwrite")

    def results(self) -> DataFrame:
        """Return all loans ingested so far, with the 144 stored columns and `file_path`."""
        return self._committed("loans", _LOAN_WITH_PATH_SCHEMA)

    def report(self) -> DataFrame:
        """Return all files processed so far, with any rejection reason in `refusal`."""
        return self._committed("files", _REPORT_SCHEMA)

    def _committed(self, subdir: str, schema: StructType | str) -> DataFrame:
        batch_dirs = SharedPath(
            self.spark, f"{self.folder}/{subdir}"
        ).committed_folders()
        return read_parquet_folders(self.spark, batch_dirs, schema)
