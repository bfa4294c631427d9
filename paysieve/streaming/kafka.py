"""Kafka source for requests and sink for alerts. Requires Spark's Kafka connector at runtime."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.literals import to_named_columns
from paysieve.functions.times import to_utc


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to request messages. The id increases with the offset and is unique in the topic."""
    return records.select(
        *to_named_columns(
            message_id="shiftleft(`offset`, 16) + `partition`",
            account_id="try_cast(string(`key`) AS bigint)",
            sent_at=to_utc("`timestamp`"),
            payload="string(`value`)",
        )
    )


def to_kafka_records(responses: DataFrame) -> DataFrame:
    """Serialize each response as a JSON record keyed by its message id."""
    return responses.selectExpr(
        "string(message_id) AS key", "to_json(struct(*)) AS value"
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic and its bootstrap servers."""

    servers: str
    name: str

    @classmethod
    def at(cls, address: str) -> KafkaTopic | None:
        """Parse a ``kafka://servers/name`` address; return ``None`` for any other address."""
        match = re.fullmatch(r"kafka://([^/]+)/(.+)", address)
        return match and cls(*match.groups())

    def reader_options(
        self, group: str, batch_size: int | None = None
    ) -> dict[str, str]:
        """Return reader options for a consumer group, starting at the earliest offset so no backlog is lost.

        Spark stores the offsets in the stream's checkpoint directory, not on the brokers.
        """
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "kafka.group.id": group,
        }
        rate_limit = {"maxOffsetsPerTrigger": str(batch_size)} if batch_size else {}
        return {**options, "startingOffsets": "earliest", **rate_limit}

    def messages(
        self, spark: SparkSession, group: str, batch_size: int | None = None
    ) -> DataFrame:
        """Read the topic as a stream of request messages, at most ``batch_size`` per micro-batch."""
        return from_kafka_records(
            spark.readStream.load(
                format="kafka", **self.reader_options(group, batch_size)
            )
        )

    def append(self, rows: DataFrame, label: str) -> None:
        """Publish a batch of responses. Delivery is at-least-once, so consumers should deduplicate by key."""
        to_kafka_records(rows).write.save(
            format="kafka",
            **{"kafka.bootstrap.servers": self.servers, "topic": self.name},
        )
