import gzip
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pipekit.jobs import words
from pipekit.sources.topics import MESSAGE_SCHEMA
from pipekit.sources.upserts import UpsertTable
from pipekit.streaming.run import Until
from tests.support import assert_rows, at


def test_word_report_includes_plain_and_compressed_files(spark, tmp_path):
    (tmp_path / "in-1.txt").write_text("to be, To be\n\nbe")
    (tmp_path / "in-2.txt.gz").write_bytes(gzip.compress(b"be to\r\n"))
    paths = words.write_word_report(
        spark, f"{tmp_path}/in-*", f"{tmp_path}/report", "Counts", n_shards=1
    )
    header, blank, *lines = (
        Path(tmp_path, "report-00000-of-00001").read_text().splitlines()
    )
    assert (len(paths), header, blank) == (1, "Counts", "")
    assert sorted(lines) == ["be: 4", "✧･ﾟToﾟ･✧: 1", "❀･ﾟ✧･ﾟtoﾟ･✧ﾟ･❀: 2"]


def test_files_are_counted_exactly_once(spark, tmp_path, run_job, path, monkeypatch):
    paths = (f"{tmp_path}/*.txt", path("counts"))
    original_upsert = UpsertTable.upsert

    def upsert_then_crash(*args):
        original_upsert(*args)
        raise RuntimeError("power cut")

    (tmp_path / "1.txt").write_text("a a\nb")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(UpsertTable, "upsert", upsert_then_crash)
        run_job(words.update_word_counts, *paths)
    run_job(words.update_word_counts, *paths)
    for name in ("2.txt", "3.txt"):
        (tmp_path / name).write_text("a c")
    os.utime(tmp_path / "3.txt", (10**9, 10**9))
    for _ in range(2):
        run_job(words.update_word_counts, *paths)
    assert_rows(
        words.word_count_table(spark, path("counts")).read(),
        [("a", 4, 3), ("b", 1, 1), ("c", 2, 2)],
    )


def test_packed_text_file_spanning_parquet_files_is_counted_once(
    spark, feed, run_job, path
):
    source = feed(words.PACKED_LINES_SCHEMA)
    for batch in ([(1, "a a"), (1, "a b")], [(2, ""), (3, "a")], []):
        for line in batch:
            source.publish(line)
        run_job(
            words.update_word_counts,
            source.address,
            path("counts"),
            packed=True,
            limits={"maxFilesPerTrigger": 1},
        )
    assert_rows(
        words.word_count_table(spark, path("counts")).read(), [("a", 4, 2), ("b", 1, 1)]
    )


def test_windowed_counts_persist_across_restart(feed, run_job, path, stored):
    topic = feed(MESSAGE_SCHEMA)
    paths = topic.address, path("out"), path("dead")
    # The truncated UTF-8 sequence is synthetic test data.
    topic.publish(
        (1, at(0), "да да".encode()),
        (2, at(0), b"a \xd0"),
        (3, at(0), None),
        (4, at(0), b""),
    )
    run_job(words.count_words_per_window, *paths)
    topic.publish((5, at(59), "да".encode()), (6, at(60), "да".encode()))
    run_job(words.count_words_per_window, *paths, until=Until.DRAINED)
    assert_rows(stored("out"), [(at(0), at(60), "да", 3), (at(60), at(120), "да", 1)])
    assert_rows(stored("dead").select("payload"), [(b"a \xd0",), (None,)])
