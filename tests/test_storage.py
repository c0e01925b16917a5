from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from stayscore.runtime.frames import sum_by_key
from stayscore.runtime.tasks import run_concurrently
from stayscore.storage.commits import (
    CommitLog,
    publish,
    get_published_folder,
    list_superseded_folders,
)
from stayscore.storage.documents import exists, path_segment, read_json, write_json
from stayscore.storage.scratch import materialize, get_scratch_root, scratch_scope
from stayscore.storage.tables import StoredTable


def test_publishes_only_completed_writes(spark, tmp_path):
    with publish(spark, str(tmp_path)) as first_dir:
        write_json(spark, f"{first_dir}/a.json", 1)
    with pytest.raises(InterruptedError), publish(spark, str(tmp_path)) as aborted_dir:
        write_json(spark, f"{aborted_dir}/a.json", 2)
        raise InterruptedError
    assert get_published_folder(spark, str(tmp_path)) == first_dir
    with publish(spark, str(tmp_path)) as second_dir:
        write_json(spark, f"{second_dir}/a.json", 3)
    assert read_json(spark, f"{get_published_folder(spark, str(tmp_path))}/a.json") == 3
    assert list_superseded_folders(spark, str(tmp_path)) == [first_dir, aborted_dir]


def test_commit_log_reads_latest_commit_and_rejects_stale_writer(spark, tmp_path):
    stale_log = CommitLog(spark, str(tmp_path))
    for version in range(1, 7):
        CommitLog(spark, str(tmp_path)).commit({"number": version})
        assert CommitLog(spark, str(tmp_path)).latest == {"number": version}
    with pytest.raises(FileExistsError):
        stale_log.commit({"number": 0})


def test_compaction_skips_large_batch_and_preserves_rows(spark, tmp_path):
    def sum_by_id(df):
        return sum_by_key(df.select("id", "n"), ["id"])

    table = StoredTable(spark, str(tmp_path), sum_by_id, max_folders=3)
    expected = Counter()
    for size in (20_000, 1, 2, 3):
        table.add(
            spark.range(size).selectExpr("id", "1 AS n", "'x' AS unused"), {size: True}
        )
        expected.update(range(size))
        assert dict(table.read().collect()) == expected
    superseded = [
        Path(folder).name[:6]
        for folder in list_superseded_folders(spark, str(tmp_path))
    ]
    assert superseded == ["v00002", "v00003"] and len(table.progress) == 4


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    [outer_file] = materialize(spark.range(3).coalesce(1)).inputFiles()
    with scratch_scope():
        [[scoped_file]] = run_concurrently(
            spark, lambda: materialize(spark.range(0)).inputFiles()
        )
    assert spark.conf.get("spark.checkpoint.dir") in outer_file
    assert exists(spark, outer_file) and not exists(spark, scoped_file)


def test_cluster_requires_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(sparkContext=mock_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_spark)


def test_path_segments_are_unique_and_safe():
    segments = list(map(path_segment, ["a-1", "..", ".", "", "a/b", "a%2Fb", "c:d"]))
    assert len(set(segments)) == len(segments) and segments[0] == "a-1"
    assert all(
        segment.strip(".") and not {"/", ":"} & set(segment) for segment in segments
    )
