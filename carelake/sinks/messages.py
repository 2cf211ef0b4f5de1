"""Publishing table rows as keyless JSON messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carelake.functions.messages import MESSAGE_TIME_FORMAT, encode_messages


def publish_events(df: DataFrame, sink, topic: str, cols: Sequence[str] | None = None,
                   timestamp_format: str | None = MESSAGE_TIME_FORMAT, keep_nulls: bool = True) -> None:
    """Publish every row of ``df`` as one keyless UTF-8 JSON message to ``topic``.

    ``sink`` is a transport (:class:`carelake.streaming.transport.FileTopics` or
    :class:`carelake.streaming.transport.KafkaTopics`). There is no pacing: the
    whole table is written in one batch.
    """
    sink.write(encode_messages(df, cols, timestamp_format, keep_nulls), topic)
