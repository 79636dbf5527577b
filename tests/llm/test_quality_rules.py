import re
from collections import Counter

import numpy as np
import pandas as pd

from vitrina.llm import quality_rules as q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    """Statistics of one text by plain loops."""
    words = WORD.findall(text or "")
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (
        len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
        len(lines) - len(set(lines)), len(covered),
    )


# Texts made up for the test: empty, blank, repeated, non-ASCII and long ones.
TEXTS = [
    None, "", " \n\t ", "a a a a a", "one two three\none two three\n\nfour one two three", "é è ê # $ | <b>",
    "x\ny\nx\ny\nx z", "Größe " * 3000, " ".join(f"w{i % 97} v{i % 89}" for i in range(40_000)), "a\r\nb\r\na\r",
    "tail", "tail",
]


def test_statistics_equal_plain_loops(documents):
    got = q.text_statistics(documents(*enumerate(TEXTS))).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in got] == [by_hand(t) for t in TEXTS]


def test_rules_find_the_planted_threshold_and_spare_the_rest():
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({r: rng.random(3000) for r in q.RATIOS})
    low = ((rows["symbols_per_word"] > 0.8) & (rows["repeat_share"] > 0.5)).to_numpy()
    rules = q.learn_rules(rows, low)
    hit = np.zeros(len(rows), bool)
    for rule in rules:
        hit |= q.covered(rule, rows)
    assert (hit & low).sum() > 0.9 * low.sum()
    assert (hit & ~low).sum() < 0.05 * hit.sum()


def test_no_labels_leaves_the_base_rule(spark, documents):
    good = " ".join(f"word{i}" for i in range(60))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = {r.doc_id: r for r in q.document_verdicts(spark, documents((1, good), (2, "few"), (3, None)), labels).collect()}
    assert [got[i].kept for i in (1, 2, 3)] == [True, False, False]
    assert q.document_verdicts(spark, documents(), labels).count() == 0


def test_held_out_labels(spark, data_root):
    """Rules learned from some labels reject few good documents among the others."""
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held = labels.where("doc_id % 5 = 0 and quality is not null")
    judged = q.document_verdicts(spark, docs, labels.where("doc_id % 5 != 0")).join(held, "doc_id").toPandas()
    judged = judged[~judged.base_failed]
    good, bad = judged[judged.quality == 1], judged[judged.quality == 0]
    assert good.kept.mean() > 0.98
    assert bad.kept.mean() < 0.5
