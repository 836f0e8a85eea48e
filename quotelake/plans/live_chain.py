"""The live quote chain: parse vendor quotes, publish them as ticks, land them by hour."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotelake import schemas as S
from quotelake.operators.messages import TICK, published
from quotelake.operators.quotes import encode_quote_ticks, parse_quotes
from quotelake.sinks.lake import read_landed_ticks
from quotelake.sources.topics import Topic, as_messages, publish, read_topic
from quotelake.streaming.landing import DEFAULT_ROWS_PER_FILE, Landing, land_ticks

TICK_TOPIC = "mkt.ticks.v1"


@dataclass(frozen=True)
class ChainFolders:
    topic: str
    raw_zone: str
    quarantine: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> ChainFolders:
        root = root.rstrip("/")
        return cls(
            topic=f"{root}/topics/ticks",
            raw_zone=f"{root}/raw/realtime",
            quarantine=f"{root}/quarantine/ticks",
            checkpoint=f"{root}/checkpoints/land_ticks",
        )


def publish_quote_ticks(
    responses: DataFrame,
    topic: Topic,
    append_time: dt.datetime | None = None,
) -> None:
    """Parse stored responses and publish one tick message per parsed quote."""
    messages = as_messages(encode_quote_ticks(parse_quotes(responses)), topic.name, append_time)
    publish(messages, topic)


def published_ticks(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every message of the tick topic read back: tick fields beside each message's key and value."""
    return published(read_topic(spark, topic), TICK).select(*S.TICK_COLUMNS, "key", "value")


def run_chain(
    spark: SparkSession,
    responses: DataFrame,
    folders: ChainFolders,
    max_rows_per_file: int = DEFAULT_ROWS_PER_FILE,
) -> DataFrame:
    """Publish parsed quotes to a tick topic, then land it by the run's clock hour.

    Returns the landed rows read back.
    """
    topic = Topic(TICK_TOPIC, folders.topic)
    publish_quote_ticks(responses, topic)
    land_ticks(
        spark,
        topic,
        Landing(folders.raw_zone, folders.quarantine, folders.checkpoint),
        available_now=True,
        max_rows_per_file=max_rows_per_file,
        landing_time="clock",
    )
    return read_landed_ticks(spark, folders.raw_zone)
