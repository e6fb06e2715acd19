"""The n-gram filter holds everything, whatever the size of the corpus."""

import numpy as np

from supplystar.llm import language_model
from supplystar.llm.words import mix


def test_a_full_slice_keeps_its_rare_entries():
    keys = np.sort(mix(np.arange(5000)) >> np.uint64(12))  # all in the first part
    held = np.frombuffer(language_model.filter_slice(0, keys, np.ones(5000, np.int64), 32_000), np.uint8)
    assert (language_model.counts_in(held, 32_000, keys) > 0).all()


def test_scores_do_not_depend_on_the_number_of_blocks(spark, monkeypatch):
    texts = [(i, " ".join(f"w{i * k % 97}" for k in range(i % 40))) for i in range(200)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    scores = lambda: sorted(map(tuple, language_model.language_model_scores(documents).collect()))
    whole = scores()
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 16 << 10)
    assert np.allclose(scores(), whole)
