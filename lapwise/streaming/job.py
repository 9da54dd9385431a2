"""Run a live view over a stream of timing messages.

A correction can arrive days after its lap, so no watermark could safely finalize a lap and Spark's state store would
have to hold the whole season. State is stored in Parquet tables instead. Each micro-batch upserts the state rows
that it changes and recomputes only the affected drives, windows or races.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapwise.operators.feed import unkeyed_messages
from lapwise.scaling.joins import join_summary, build_race_filter
from lapwise.sources import files
from lapwise.sources.constants import create_literal_df
from lapwise.sources.keyed_table import KeyedTable
from lapwise.sources.schemas import SCHEMAS
from lapwise.sources.workspace import cached, short_lived_tables
from lapwise.streaming.views import LiveView

# Number of micro-batches a reader of a live table can lag behind before its files may be deleted.
RETAINED_VERSIONS = 50


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed messages from a Parquet file, or from a folder that receives new files."""
    reader = spark.readStream.schema(SCHEMAS["lap_feed"])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a folder, whereas a glob can also match a single file.
    return reader.parquet(re.sub(r"(\w)$", r"[\1]", str(path)))


class LiveJob:
    """Maintains the tables of ``view`` in ``folder``, along with the stream's checkpoint.

    Each table is updated atomically, and applying a batch is idempotent. After an interruption at any point,
    Spark replays the unfinished batch, so no data is lost or duplicated.
    """

    def __init__(
        self,
        spark: SparkSession,
        view: LiveView,
        folder: str,
        kept_versions: int = RETAINED_VERSIONS,
    ):
        def open_table(name: str, keys: list[str]) -> KeyedTable:
            return KeyedTable(
                spark, files.join(folder, name), keys, kept_versions=kept_versions
            )

        self.spark = spark
        self.view = view
        self.checkpoint = files.join(folder, "checkpoint")
        self.quarantine = open_table("unkeyed_messages", ["msg_id"])
        self.ledger = open_table(view.ledger.name, view.ledger.keys)
        self.tables = [open_table(stage.name, stage.scope) for stage in view.stages]

    def start(self, messages: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the stream. ``trigger`` is forwarded to Spark, e.g. ``processingTime="10 seconds"``."""
        writer = messages.writeStream.foreachBatch(lambda batch, _: self.apply(batch))
        writer = writer.option("checkpointLocation", self.checkpoint)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, messages: DataFrame) -> DataFrame:
        """Process all messages that arrived since the last run, then stop and return the result."""
        self.start(messages, availableNow=True).awaitTermination()
        if not self.ledger.exists():
            self.apply(create_literal_df(self.spark, [], SCHEMAS["lap_feed"]))
        return self.result()

    def result(self) -> DataFrame:
        """Return the view's rows as of the last completed batch."""
        return self.view.present([self.ledger, *self.tables][-1].read())

    def apply(self, messages: DataFrame) -> None:
        """Merge one micro-batch of messages into the tables."""
        unkeyed = unkeyed_messages(messages)
        if not self.quarantine.exists() or not unkeyed.isEmpty():
            self.quarantine.replace(unkeyed)
        updates = self._distil(messages)
        with short_lived_tables(self.spark):
            if self.ledger.exists():
                with cached(updates):
                    self._update(updates)
            else:
                self._create(updates)

    def _distil(self, messages: DataFrame) -> DataFrame:
        """Reduce messages to state rows, sorted by race so later batches can skip the row groups of finished races."""
        return self.view.ledger.distil(messages).sortWithinPartitions("race_id")

    def _create(self, initial_state: DataFrame) -> None:
        self.ledger.overwrite(initial_state)
        for stage, source, target in zip(
            self.view.stages, [self.ledger, *self.tables], self.tables
        ):
            target.overwrite(stage.derive(source.read()))

    def _update(self, updates: DataFrame) -> None:
        race_filter = build_race_filter(updates)

        def read_affected_rows(table: KeyedTable, keys: list[str]) -> DataFrame:
            return join_summary(
                race_filter(table.read()),
                updates.select(*keys).distinct(),
                keys,
                "left_semi",
            )

        self.ledger.replace(
            self._distil(
                read_affected_rows(self.ledger, self.ledger.keys).unionByName(updates)
            )
        )
        for stage, source, target in zip(
            self.view.stages, [self.ledger, *self.tables], self.tables
        ):
            target.replace(
                stage.derive(read_affected_rows(source, target.keys)),
                updates.select(*target.keys).distinct(),
            )
