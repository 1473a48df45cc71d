import pyarrow.parquet as pq
import pytest

from helpers import duck
from seasonvault.sources.layers import read_table, sink_bronze
from seasonvault.streaming.chain import PlayStreamChain, pbp_stream_chain
from seasonvault.streaming.plays import arriving_files, clean_play_stream, land_play_stream


@pytest.fixture
def arrivals(small_landing, tmp_path):
    """The landed plays cut into four files that arrive one after another."""
    table = pq.read_table(f"{small_landing}/pbp.parquet")
    folder = tmp_path / "arrivals"
    folder.mkdir()
    step = (table.num_rows + 3) // 4
    parts = [table.slice(i * step, step) for i in range(4)]
    return folder, parts, table


def _arrive(folder, parts, upto):
    for i, part in enumerate(parts[:upto]):
        path = folder / f"part-{i}.parquet"
        if not path.exists():
            pq.write_table(part, path)


def _bag(df, columns):
    return sorted(map(str, df.select(*columns).collect()))


def test_landing_stream_restarts_without_loss_or_repeats(spark, arrivals, lake, small_landing):
    folder, parts, table = arrivals
    _arrive(folder, parts, 2)
    schema = spark.read.parquet(str(folder)).schema
    run = land_play_stream(
        arriving_files(spark, str(folder), schema=schema, max_files_per_trigger=1),
        lake.bronze("pbp"), lake.bronze("rejected"), lake.checkpoints("land"),
    )
    run.await_termination()
    _arrive(folder, parts, 4)
    run = land_play_stream(
        arriving_files(spark, str(folder), schema=schema, max_files_per_trigger=1),
        lake.bronze("pbp"), lake.bronze("rejected"), lake.checkpoints("land"),
    )
    run.await_termination()

    landed = read_table(spark, lake.bronze("pbp"))
    columns = [c for c in schema.names]
    want = spark.read.parquet(f"{small_landing}/pbp.parquet").where("game_id IS NOT NULL AND play_id IS NOT NULL")
    want = want.withColumn("season", want.season.cast("int"))
    assert _bag(landed, columns) == _bag(want, columns)
    rejected = read_table(spark, lake.bronze("rejected"))
    expected_rejects = duck(small_landing).execute(
        "SELECT count(*) FROM pbp WHERE game_id IS NULL OR play_id IS NULL").fetchone()[0]
    assert rejected.count() == expected_rejects


def test_cleaning_stream_keeps_one_row_per_key_across_batches(spark, arrivals, lake, small_landing):
    folder, parts, _ = arrivals
    _arrive(folder, parts, 4)
    schema = spark.read.parquet(str(folder)).schema
    query = clean_play_stream(
        arriving_files(spark, str(folder), schema=schema, max_files_per_trigger=1),
        lake.silver("pbp"), lake.checkpoints("clean"),
    )
    query.awaitTermination()
    cleaned = read_table(spark, lake.silver("pbp"))
    assert cleaned.groupBy("season", "game_id", "play_id").count().where("count > 1").count() == 0
    distinct_keys = duck(small_landing).execute(
        """SELECT count(*) FROM (SELECT DISTINCT season, game_id, CAST(trunc(play_id) AS INTEGER)
           FROM pbp WHERE game_id IS NOT NULL AND play_id IS NOT NULL)""").fetchone()[0]
    assert cleaned.count() == distinct_keys
    assert dict(cleaned.dtypes)["play_id"] == "int" and dict(cleaned.dtypes)["week"] == "int"
    assert cleaned.where("posteam <> upper(posteam)").count() == 0

    # Every written row is one whole input row with the cleaning applied, never a mix.
    candidates = duck(small_landing).execute(CLEANED_CANDIDATES_SQL)
    names = [d[0] for d in candidates.description]
    allowed = {tuple(map(_value, row)) for row in candidates.fetchall()}
    written = {tuple(map(_value, row)) for row in cleaned.select(*names).collect()}
    assert written <= allowed


CLEANED_CANDIDATES_SQL = """
SELECT * REPLACE (CAST(trunc(play_id) AS INTEGER) AS play_id, CAST(season AS INTEGER) AS season,
                  CAST(trunc(week) AS INTEGER) AS week, CAST(trunc(qtr) AS INTEGER) AS qtr,
                  CAST(trunc(down) AS INTEGER) AS down, CAST(trunc(ydstogo) AS INTEGER) AS ydstogo,
                  CAST(trunc(yardline_100) AS INTEGER) AS yardline_100,
                  upper(posteam) AS posteam, upper(defteam) AS defteam)
FROM pbp WHERE game_id IS NOT NULL AND play_id IS NOT NULL
"""


def _value(v):
    return "nan" if isinstance(v, float) and v != v else v


def test_cleaning_stream_never_repeats_a_key_after_restart(spark, arrivals, lake):
    folder, parts, _ = arrivals
    schema = None
    for upto in (1, 3, 4):
        _arrive(folder, parts, upto)
        schema = schema or spark.read.parquet(str(folder)).schema
        clean_play_stream(
            arriving_files(spark, str(folder), schema=schema),
            lake.silver("pbp"), lake.checkpoints("clean"),
        ).awaitTermination()
    cleaned = read_table(spark, lake.silver("pbp"))
    assert cleaned.groupBy("season", "game_id", "play_id").count().where("count > 1").count() == 0


def test_cleaning_stream_with_bounded_state(spark, arrivals, lake, small_landing):
    folder, parts, _ = arrivals
    _arrive(folder, parts, 4)
    schema = spark.read.parquet(str(folder)).schema
    clean_play_stream(
        arriving_files(spark, str(folder), schema=schema),
        lake.silver("pbp"), lake.checkpoints("bounded"), forget_after="3650 days",
    ).awaitTermination()
    cleaned = read_table(spark, lake.silver("pbp"))
    assert cleaned.groupBy("season", "game_id", "play_id").count().where("count > 1").count() == 0
    distinct_keys = duck(small_landing).execute(
        """SELECT count(*) FROM (SELECT DISTINCT season, game_id, CAST(trunc(play_id) AS INTEGER)
           FROM pbp WHERE game_id IS NOT NULL AND play_id IS NOT NULL)""").fetchone()[0]
    assert cleaned.count() == distinct_keys


def test_stream_folder_for_file_and_folder_tables():
    from seasonvault.streaming.plays import _stream_folder

    assert _stream_folder("/l/pbp.parquet", "file:///l/pbp.parquet") == ("/l", "pbp.parquet")
    assert _stream_folder("/l/pbp.parquet/", "file:///l/pbp.parquet/part-0.parquet") == ("/l/pbp.parquet", None)
    assert _stream_folder("/l/arrivals", None) == ("/l/arrivals", None)


def test_cleaning_stream_chained_on_the_raw_layer(spark, arrivals, lake, small_landing):
    from seasonvault.streaming.plays import raw_layer_stream

    folder, parts, _ = arrivals
    _arrive(folder, parts, 2)
    schema = spark.read.parquet(str(folder)).schema
    for upto in (2, 4):
        _arrive(folder, parts, upto)
        land_play_stream(
            arriving_files(spark, str(folder), schema=schema),
            lake.bronze("pbp"), lake.bronze("rejected"), lake.checkpoints("land"),
        ).await_termination()
        clean_play_stream(
            raw_layer_stream(spark, lake.bronze("pbp")), lake.silver("pbp"), lake.checkpoints("clean"),
        ).awaitTermination()
    cleaned = read_table(spark, lake.silver("pbp"))
    assert cleaned.groupBy("season", "game_id", "play_id").count().where("count > 1").count() == 0
    distinct_keys = duck(small_landing).execute(
        """SELECT count(*) FROM (SELECT DISTINCT season, game_id, CAST(trunc(play_id) AS INTEGER)
           FROM pbp WHERE game_id IS NOT NULL AND play_id IS NOT NULL)""").fetchone()[0]
    assert cleaned.count() == distinct_keys


def test_a_stream_can_start_on_an_empty_folder(spark, tmp_path):
    folder = tmp_path / "arriving"
    folder.mkdir()
    stream = arriving_files(spark, str(folder), schema=spark.range(1).schema)
    query = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state")).start(str(tmp_path / "out"))
    try:
        spark.range(3).write.mode("append").parquet(str(folder))
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_chained_stages_stop_and_restart_on_their_own(spark, arrivals, lake, small_landing):
    folder, parts, table = arrivals
    _arrive(folder, parts, 1)
    schema = spark.read.parquet(str(folder)).schema
    chain = PlayStreamChain(spark, lake, schema)
    steady = {"processingTime": "100 milliseconds"}

    def arriving():
        return arriving_files(spark, str(folder), schema=schema, max_files_per_trigger=1)

    # Cleaning runs before anything has landed, and on while landing starts, stops and starts again.
    cleaning = chain.start_cleaning(steady)
    chain.start_landing(arriving()).await_termination()
    landing = chain.start_landing(arriving(), steady)
    _arrive(folder, parts, 2)
    landing.landed.processAllAvailable()
    landing.stop()
    cleaning.processAllAvailable()
    # Landing runs on while cleaning is stopped and started again.
    landing = chain.start_landing(arriving(), steady)
    cleaning.stop()
    _arrive(folder, parts, 4)
    landing.landed.processAllAvailable()
    landing.rejected.processAllAvailable()
    cleaning = chain.start_cleaning(steady, max_files=3)
    cleaning.processAllAvailable()
    landing.stop()
    cleaning.stop()

    raw = read_table(spark, lake.bronze("pbp"))
    keyed = spark.read.parquet(f"{small_landing}/pbp.parquet").where("game_id IS NOT NULL AND play_id IS NOT NULL")
    keyed = keyed.withColumn("season", keyed.season.cast("int"))
    assert _bag(raw, schema.names) == _bag(keyed, schema.names)
    assert read_table(spark, lake.bronze("pbp_rejected")).count() == table.num_rows - keyed.count()
    keys = ["season", "game_id", "play_id"]
    want = keyed.withColumn("play_id", keyed.play_id.cast("int")).select(keys).distinct()
    assert _bag(read_table(spark, lake.silver("pbp")), keys) == _bag(want, keys)


def test_batch_writes_keep_off_tables_of_a_stream(spark, lake, small_landing):
    assert pbp_stream_chain(spark, small_landing, lake).count() > 0
    for path in (lake.bronze("pbp"), lake.silver("pbp")):
        rows = read_table(spark, path)
        with pytest.raises(ValueError, match="stream"):
            sink_bronze(rows, path)
        assert read_table(spark, path).count() == rows.count()
