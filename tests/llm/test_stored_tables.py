"""Stored intermediates: what they leave on disk."""

import os
import time

from orderlake.llm.ngram_join import similar_links
from orderlake.llm.tables import CLEAN_SHUFFLES, store
from orderlake.session import work_root


def shuffle_files(spark) -> set[str]:
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
    return {name for name in (str(blocks.apply(i)) for i in range(blocks.size())) if name.startswith("shuffle_")}


def test_storing_a_table_deletes_its_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(CLEAN_SHUFFLES)
    counts = store(spark.range(1000).groupBy("id").count(), "counts")
    until = time.time() + 20
    while shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert counts.count() == 1000
    assert spark.conf.get(CLEAN_SHUFFLES) == setting


def test_compared_sets_are_deleted_once_the_links_are_known(spark):
    # Made-up texts: the second lacks the last word of the first.
    words = [f"w{i}" for i in range(60)]
    documents = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:-1])), (3, "other words")], "doc_id long, text string")
    folder = f"{work_root(spark).removeprefix('file:')}/orderlake"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    links = similar_links(documents)
    made = set(os.listdir(folder)) - before
    assert made and not [name for name in made if name.startswith("grams-")]
    assert [(r.overlap, r.joint) for r in links.collect()] == [(55, 56)]
