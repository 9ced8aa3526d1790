"""Archives of many small files: how they are listed and compacted."""

from __future__ import annotations

from datetime import date

from orderlake.streaming.archive import LISTING_TASKS, compact_archive, read_archive


def _polls(root, count: int) -> str:
    """An archive with one folder and one line for each poll, made up for the test."""
    for n in range(count):
        folder = root / "topic=orders" / f"epoch={1782864000 + n}"
        folder.mkdir(parents=True)
        (folder / "part-0.txt").write_text(f"line {n}\n")
    return str(root)


def test_many_folders_are_listed_by_few_tasks(spark, tmp_path):
    most, before = 4 * spark.sparkContext.defaultParallelism, spark.conf.get(LISTING_TASKS)
    uri = _polls(tmp_path / "archive", most + 40)
    spark.sparkContext.setJobGroup("listing", "list an archive")
    try:
        archive = read_archive(spark, uri)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= most
    assert archive.count() == most + 40
    assert spark.conf.get(LISTING_TASKS) == before


def test_compaction_gathers_the_polls_of_a_day(spark, tmp_path):
    compacted = compact_archive(spark, _polls(tmp_path / "archive", 50), str(tmp_path / "compacted"), max_lines=20)
    assert sorted(map(tuple, compacted.collect())) == sorted((f"line {n}", "orders", date(2026, 7, 1)) for n in range(50))
    assert len(compacted.inputFiles()) == 3


def test_folders_are_read_without_partition_discovery(spark, tmp_path, capsys):
    """Discovery takes time with the square of the number of folders."""
    archive = read_archive(spark, _polls(tmp_path / "archive", 3)).where("epoch > 1782864000")
    assert sorted(map(tuple, archive.collect())) == [(f"line {n}", "orders", 1782864000 + n) for n in (1, 2)]
    archive.explain()
    assert "PartitionFilters: []" in capsys.readouterr().out


def test_only_folders_of_the_listed_topics_are_listed(spark, tmp_path):
    uri = _polls(tmp_path / "archive", 3)
    other = tmp_path / "archive" / "topic=orderitems" / "epoch=1782864000"
    other.mkdir(parents=True)
    (other / "part-0.txt").write_text("item\n")
    items = read_archive(spark, uri, ["orderitems", "absent"])
    assert [tuple(r) for r in items.collect()] == [("item", "orderitems", 1782864000)]
    assert len(items.inputFiles()) == 1
    assert read_archive(spark, uri, ["absent"]).count() == 0
