"""Reader for a landing directory of raw loan files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.functions.csv_text import is_invalid_number
from ratemill.operators.records import parse_raw_columns, with_fields
from ratemill.schemas import RAW_COLUMNS
from ratemill.sources.csv_folder import CsvFolder
from ratemill.workspace import materialize


class RawLoanFiles(CsvFolder):
    """CSV files whose fields map by position to the 145 raw columns."""

    def rows(self) -> DataFrame:
        """Parse each data record into `file_path`, the 145 raw columns and a field count check."""
        return parse_raw_columns(self.data_records(), "file_path")

    def archive(self) -> DataFrame:
        """Return all records in the delivery archive schema."""
        return self.records().select(
            "file_path", "record_no", "record_text", "landed_at"
        )

    def audit(self) -> DataFrame:
        """Scan all files and compute validation metrics for each file that has a header."""
        is_data = ~F.col("is_header")
        field_count_matches = F.size("fields") == len(RAW_COLUMNS)
        is_invalid_rate = is_invalid_number(
            F.get("fields", RAW_COLUMNS.index("int_rate"))
        )
        return materialize(
            with_fields(self.records().filter(F.col("record_text") != ""))
            .groupBy("file_path")
            .agg(
                F.bool_and(is_data | field_count_matches).alias("header_fits"),
                F.count_if(is_data).alias("data_records"),
                F.count_if(
                    is_data & (~field_count_matches | F.col("broken_quotes"))
                ).alias("bad_records"),
                F.count_if(is_data & is_invalid_rate).alias("bad_rates"),
                F.count_if("broken_quotes").alias("broken_quotes"),
            )
        )
