"""Review forms as they are submitted: checked, published, and stored in the review table.

Each micro-batch of forms is joined with the order history as it stands at that moment, so a meal can be
reviewed as soon as its order is known. Accepted forms become messages of the review topic and
changes of the review table, the others go to a side output with the reason. A batch that runs again
replaces what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platewise.operators.events import event_messages, submission_events
from platewise.sources.topics import publish_text
from platewise.streaming.consumer import REVIEW_VALUES, last_arrivals
from platewise.streaming.store import KeyedTable

MESSAGE_FIELDS = ["event_id", "source", "user_id", "meal_id", "rating", "review", "review_date", "review_time",
                  "event_time"]


def apply_form_batch(forms: DataFrame, batch_id: int, orders: DataFrame, reviews: KeyedTable, rejects_path: str,
                     publish: Callable[[DataFrame, int], None]) -> None:
    """Check one micro-batch of forms against ``orders``; publish, store or reject each of them.

    Forms count in the order of submitted_at, then request_id, however they are split into batches.
    """
    checked = submission_events(forms, orders, keep=("submitted_at",)).persist()
    accepted = checked.filter("status = 'accepted'")
    (checked.filter("status <> 'accepted'").drop("submitted_at")
     .write.mode("overwrite").parquet(f"{rejects_path}/batch={batch_id}"))
    publish(event_messages(accepted, MESSAGE_FIELDS), batch_id)
    arrived = accepted.withColumns({"log_time": F.col("submitted_at"), "log_partition": F.lit(0),
                                    "log_offset": F.col("request_id")})
    reviews.upsert(last_arrivals(arrived, REVIEW_VALUES), batch_id)
    checked.unpersist()


def start_submissions(forms: DataFrame, orders: Callable[[], DataFrame], reviews: KeyedTable, topic: str,
                      rejects_path: str, checkpoint: str, publish: Callable[[DataFrame, int], None] | None = None,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the check over a streaming DataFrame of forms.

    ``orders`` reads the order history anew for each batch. Messages go to the text topic in the folder
    ``topic``, or to ``publish`` with their batch id; after a failure a batch may be published twice there.
    """
    send = publish or (lambda messages, batch_id: publish_text(messages, f"{topic}/batch={batch_id}"))
    writer = (forms.writeStream
              .foreachBatch(lambda df, bid: apply_form_batch(df, bid, orders(), reviews, rejects_path, send))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
