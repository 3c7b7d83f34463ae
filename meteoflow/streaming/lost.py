"""Find accepted API responses that never reached the message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.operators.ingest import accept_responses


def lost_responses(responses: DataFrame, messages: DataFrame, within_minutes: int = 10, late_minutes: int = 10) -> DataFrame:
    """Accepted responses without a message of the same document in the minutes after the request.

    Both tables are streams. A response is reported once, when both have moved on so far that its
    message can't come any more; rows may be late by ``late_minutes``. Until then only the digests
    of documents are kept, not their text. A document that was sent several times counts as sent.
    """
    delay = f"{late_minutes} minutes"
    asked = accept_responses(responses).select("response_id", "place_id", "requested_city", "requested_at", F.sha2("body", 256).alias("document"))
    sent = messages.select(F.col("timestamp").alias("sent_at"), F.sha2("value", 256).alias("sent"))
    in_time = F.col("sent_at").between(F.col("requested_at"), F.col("requested_at") + F.expr(f"INTERVAL {within_minutes} MINUTES"))
    both = asked.withWatermark("requested_at", delay).join(sent.withWatermark("sent_at", delay), (F.col("document") == F.col("sent")) & in_time, "left_outer")
    return both.where(F.col("sent").isNull()).select("response_id", "place_id", "requested_city", "requested_at")
