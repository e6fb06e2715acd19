"""Groups by common word n-grams, against all pairs compared."""

import itertools
import os
import random
import re

import pytest
from helpers import data_dir

from supplystar.llm.ngram_join import ngram_groups

SCHEMA = "doc_id bigint, text string, n bigint, `set` string, `a.b` int"


def all_pairs(texts, words, percent):
    sets = {}
    for i, text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k : k + words]) for k in range(len(found) - words + 1)} or ({tuple(found)} if found else set())
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return sorted((i, len(sets[i]), group[i]) for i in sets)


def found(spark, texts, words=5, percent=80):
    rows = [(i, text, 1, "x", 2) for i, text in texts]
    return sorted(map(tuple, ngram_groups(spark.createDataFrame(rows, SCHEMA), words, percent).collect()))


@pytest.mark.parametrize("words,percent", [(5, 80), (2, 60), (1, 90)])
def test_edited_copies(spark, words, percent):
    """Made-up texts: copies of a few sources with more and more words changed, and a passage that all share."""
    pick = random.Random(words)
    word = lambda: f"w{pick.randrange(5000)}"
    common = [word() for _ in range(12)]
    texts = []
    for source in range(4):
        original = [word() for _ in range(pick.choice([4, 9, 40, 120]) if source else 150)]
        for copy in range(45):
            text = [word() if pick.random() < copy / 900 else w for w in original]
            texts.append((len(texts) * 7 % 181, " ".join(text + common * (copy % 3 == 0))))
    assert found(spark, texts, words, percent) == all_pairs(texts, words, percent)


def test_test_documents(spark):
    table = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet"))
    texts = [(row.doc_id, row.text) for row in table.select("doc_id", "text").collect()]
    assert sorted(map(tuple, ngram_groups(table).collect())) == all_pairs(texts, 5, 80)


def test_odd_rows(spark):
    """Made-up rows: nulls, blanks, repeats, short and very long texts."""
    long = " ".join(f"w{i % 7000}" for i in range(60_000))
    texts = [(1, None), (2, ""), (3, " \t\n"), (5, "One two"), (4, "one two"), (6, "a b c d e f"), (6, "a b c d e f"), (7, "A b c d e f"), (8, long), (9, long + " end")]
    assert found(spark, texts) == [(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 2, 6), (6, 2, 6), (7, 2, 6), (8, 7000, 8), (9, 7001, 8)]
    rows = ngram_groups(spark.createDataFrame([(None, "a b c d e f", 1, "x", 2), (3, "a b c d e f", 1, "x", 2)], SCHEMA)).collect()
    assert sorted(map(tuple, rows), key=str) == [(3, 2, 3), (None, 2, None)]
    assert found(spark, []) == []
