"""Landing and cleaning of arriving plays as two streams that run, stop and restart on their own.

The landing stage appends arriving rows to the raw layer. The cleaning stage reads only what landing has committed
there. Neither knows whether the other runs: each has its own checkpoint and goes on from it, so after any stops and
restarts both layers are what uninterrupted streams would have written.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from seasonvault.functions.audit import LOADED_AT
from seasonvault.operators.columns import ensure_partition_column
from seasonvault.sources.landing import landed_path
from seasonvault.sources.layers import Lake, in_column_order, layer_schema, read_table
from seasonvault.sources.workspace import fresh_lake
from seasonvault.streaming.plays import (
    AVAILABLE_NOW,
    PlayStreamLanding,
    arriving_files,
    clean_play_stream,
    land_play_stream,
    raw_layer_stream,
)


@dataclass(frozen=True)
class PlayStreamChain:
    """Two stages over one lake. ``schema`` is that of the arriving files."""

    spark: SparkSession
    lake: Lake
    schema: StructType

    def start_landing(self, arriving: DataFrame, trigger: Mapping[str, object] = AVAILABLE_NOW) -> PlayStreamLanding:
        """Land ``arriving`` rows from where the stage last stopped; rows without a key go to rejected rows."""
        raw = self.lake.bronze("pbp")
        return land_play_stream(arriving, raw, f"{raw}_rejected", self.lake.checkpoints("chain_landing"), trigger=trigger)

    def start_cleaning(self, trigger: Mapping[str, object] = AVAILABLE_NOW, max_files: int | None = None) -> StreamingQuery:
        """Clean what landing has committed since the stage last stopped; nothing may have been landed yet."""
        empty = self.spark.createDataFrame([], self.schema)
        schema = layer_schema(ensure_partition_column(empty, 0).schema)
        committed = raw_layer_stream(self.spark, self.lake.bronze("pbp"), schema=schema, max_files_per_trigger=max_files)
        return clean_play_stream(committed, self.lake.silver("pbp"), self.lake.checkpoints("chain_cleaning"), trigger=trigger)


def pbp_stream_chain(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Run the play files of a landing folder through both stages; returns the cleaned layer.

    Both stages start together. Cleaning stops when it has no more committed rows, and starts again once landing is done.
    """
    arriving = arriving_files(spark, landed_path(landing_dir, "pbp"))
    chain = PlayStreamChain(spark, lake or fresh_lake(spark), arriving.schema)
    landing = chain.start_landing(arriving)
    chain.start_cleaning().awaitTermination()
    landing.await_termination()
    chain.start_cleaning().awaitTermination()
    columns = [*arriving.columns, LOADED_AT]
    return in_column_order(read_table(spark, chain.lake.silver("pbp")), columns)
