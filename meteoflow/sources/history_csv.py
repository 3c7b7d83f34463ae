"""The historical CSV: one header row, every field read and written as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.schema import HISTORY_TEXT_COLUMNS


def read_history_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read the CSV with a header row, every field as text, columns picked by header name.

    No schema inference (a full extra pass, and it would guess at codes such
    as ``NA``). Empty fields come back as empty text so that cleaning decides
    what is missing. ``multi_line`` allows quoted line breaks at the cost of
    reading each file in one task.
    """
    raw = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("multiLine", "true" if multi_line else "false")
        .csv(path)
    )
    missing = [c for c in HISTORY_TEXT_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"historical CSV lacks columns {missing}")
    return raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in HISTORY_TEXT_COLUMNS])


def write_history_csv(df: DataFrame, path: str, max_records_per_file: int = 1_000_000) -> None:
    """Write text columns as a CSV folder with a header row (quotes doubled, spaces kept).

    A text may hold line breaks, and files with such texts can't be split for
    reading, so no file has more than ``max_records_per_file`` rows.
    """
    (
        df.select(*HISTORY_TEXT_COLUMNS)
        .write.mode("overwrite")
        .option("header", "true")
        .option("maxRecordsPerFile", str(max_records_per_file))
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
