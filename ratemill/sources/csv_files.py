"""Read and write folders of CSV files with headers."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratemill.errors import LoadError, TargetError
from ratemill.operators.records import parse_raw_columns, with_fields
from ratemill.sources.csv_folder import CSV_FILE_OPTIONS, CsvFolder
from ratemill.sources.files import SharedPath

# Quotes inside a value are escaped by doubling; a backslash is a literal character.
CSV_DIALECT = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Matches everything Spark's CSV writer leaves in a folder after a complete or partial write.
_EXPORT_ENTRIES = "{part-*.csv,_SUCCESS,_temporary,.*.crc}"


def read_csv(spark: SparkSession, folder: str, sep: str = ",") -> DataFrame:
    """Read all CSV files under `folder` as string columns, named from one file's header.

    Fields map to columns by position, and empty fields become null. Short records are padded with
    nulls, and any number of extra fields are dropped.
    """
    csv_folder = CsvFolder(spark, folder, separator=sep)
    header = (
        with_fields(csv_folder.records().filter("is_header"), sep)
        .select("fields")
        .first()
    )
    if header is None:
        raise LoadError(f"{folder} holds no CSV file with a header")
    default_names = [f"field_{i}" for i in range(len(header.fields))]
    df = parse_raw_columns(
        csv_folder.data_records(), names=default_names, separator=sep
    ).drop("fits")
    return df.toDF(
        *[name or default for name, default in zip(header.fields, default_names)]
    )


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type (bigint, double or string) that fits each string column."""
    type_names = ("bigint", "double", "string")

    def infer_type_index(name: str) -> Column:
        column = F.col(f"`{name}`")
        fits_bigint = column.isNull() | column.rlike(r"\A[+-]?[0-9]{1,18}\z")
        type_index = (
            F.when(fits_bigint, 0)
            .when(column.try_cast("double").isNotNull(), 1)
            .otherwise(2)
        )
        return F.zeroifnull(F.max(type_index))

    type_indices = df.agg(*map(infer_type_index, df.columns)).first()
    return {
        name: type_names[type_index]
        for name, type_index in zip(df.columns, type_indices)
    }


def write_csv(
    df: DataFrame, folder: str, *, overwrite: bool, strip: bool = False
) -> None:
    """Write CSV part files with headers. Values are preserved unless `strip` trims whitespace."""
    check_export_target(df.sparkSession, folder, overwrite)
    if len(df.columns) == 1 and not df.filter(df[0].isNull()).isEmpty():
        # A lone null would be an empty line, which Spark drops. Add an empty field to keep the row.
        df = df.withColumn("", F.lit(None).cast("string"))
    df.write.csv(
        folder,
        mode="overwrite" if overwrite else "errorifexists",
        header=True,
        lineSep="\n",
        ignoreLeadingWhiteSpace=strip,
        ignoreTrailingWhiteSpace=strip,
        **CSV_DIALECT,
    )


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`, distinguishing nulls from empty strings."""
    # Spark reads a quoted empty field as null unless `nullValue` is set to some other string.
    reader = spark.read.options(
        **CSV_DIALECT, **CSV_FILE_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.csv(folder, schema, header=True, multiLine=True, lineSep="\n")


def check_export_target(spark: SparkSession, folder: str, overwrite: bool) -> None:
    """Raise `TargetError` if the path exists, unless it is an export and `overwrite` is set."""
    target = SharedPath(spark, folder)
    if not target.exists():
        return
    if not overwrite:
        raise TargetError(f"{folder} exists and replacing it was not asked for")
    if target.is_file() or target.count_matches("*") > target.count_matches(
        _EXPORT_ENTRIES
    ):
        raise TargetError(
            f"{folder} holds more than an earlier export and was left as it is"
        )
