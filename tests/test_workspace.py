from seasonvault.sources.workspace import fresh_lake, shared_folder


def test_jobs_write_under_the_sessions_checkpoint_folder(spark):
    folder = shared_folder(spark)
    assert folder == spark.sparkContext.getCheckpointDir()
    first, second = fresh_lake(spark), fresh_lake(spark)
    assert first.root.startswith(folder) and second.root.startswith(folder)
    assert first.root != second.root
    assert first.bronze("pbp").endswith("/bronze/pbp") and first.silver("pbp").endswith("/silver/pbp")
