"""Ingest stream: topic records -> observation table, plus a console echo."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meteoflow.operators.ingest import OBSERVATION_OUTPUT, parse_messages
from meteoflow.sources.observations import with_event_date
from meteoflow.streaming.sinks import append_to_table, print_batches


def observation_rows(messages: DataFrame) -> DataFrame:
    """Parse each record with the fixed payload schema into observation columns.

    Malformed records are kept as rows with NULL fields; ``partition`` and
    ``offset`` identify the record.
    """
    return with_event_date(parse_messages(messages).select(*OBSERVATION_OUTPUT))


def start_ingest(
    messages: DataFrame,
    table_path: str,
    checkpoint_root: str,
    *,
    echo: bool = True,
    available_now: bool = False,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Start the ingest: the Parquet table (partitioned by event date) and, when
    ``echo``, an independent console query with its own progress.

    Each query has its own checkpoint under ``checkpoint_root``; restarting
    with the same folders resumes where each stopped.
    """
    rows = observation_rows(messages)
    queries = [
        append_to_table(
            rows,
            table_path,
            f"{checkpoint_root}/table",
            partition_by=("event_date",),
            available_now=available_now,
            processing_time=processing_time,
        )
    ]
    if echo:
        queries.append(
            print_batches(rows.drop("event_date"), f"{checkpoint_root}/console", available_now=available_now)
        )
    return queries


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to stop, raising the first failure."""
    for q in queries:
        q.awaitTermination()
