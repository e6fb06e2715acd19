"""Token counts of whole texts under a byte-level BPE vocabulary, mostly by looking words up.

Byte-level BPE first cuts a text into pre-tokens and then merges the bytes inside each. Most
vocabulary entries, encoded alone, come out as one token. That is proved once with the tokenizer
itself, before the job starts; pre-tokens equal to such an entry then count as one token, and only
the others are merged by the tokenizer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from supplystar.llm.words import slices, text_bytes

#: How byte-level BPE cuts texts: contractions, then letters, digits or symbols with a space before
#: them, then white space.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Characters outside these ranges may count as a letter in one Unicode version and not in another;
#: texts that hold any go to the tokenizer whole.
SETTLED = r"\u0000-՗א-תؠ-يऄ-हก-ฮḀ-ỿ‐-⁣₠-₿←-⏿─-➿、-〩ぁ-ゔァ-ヺ一-龥가-힣！-ｚ"
UNSETTLED = regex.compile(f"[^{SETTLED}]")

#: Counts remembered in a worker, so that a frequent word is looked at once.
KNOWN_WORDS = 1 << 20
#: Marks among those counts; a text with such a word sums to less than zero.
NEEDS_CONTEXT, NEEDS_TOKENIZER = -(1 << 40), -(1 << 80)


def whole_tokens(tokenizer: Tokenizer) -> tuple[str, ...]:
    """The pre-tokens that the vocabulary holds and that, encoded alone, give exactly one token."""
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size(with_added_tokens=False))]
    texts = [text for text in dict.fromkeys(texts) if text and PRE_TOKENS.fullmatch(text)]
    codes = tokenizer.encode_batch(texts, add_special_tokens=False)
    return tuple(text for text, code in zip(texts, codes) if len(code.ids) == 1)


@lru_cache(maxsize=1)
def counter(definition: str, whole: tuple[str, ...]) -> Callable[[str], int]:
    """A function that counts a text's tokens as the tokenizer does."""
    tokenizer = Tokenizer.from_str(definition)
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    one = frozenset(whole)

    def encoded(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False).ids)

    class Merged(dict):
        """Tokens of a pre-token; the tokenizer merges those that are not whole tokens."""

        def __missing__(self, word: str) -> int:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = n = 1 if word in one else encoded(word)
            return n

    merged = Merged()

    def cut(text: str) -> int:
        return sum(map(merged.__getitem__, PRE_TOKENS.findall(text)))

    class AfterSpace(dict):
        """Tokens of a word with the single space before it: no pre-token reaches across that space."""

        def __missing__(self, word: str) -> int:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            if UNSETTLED.search(word):
                n = NEEDS_TOKENIZER
            elif not word or word[0].isspace() or word[-1].isspace():
                n = NEEDS_CONTEXT
            else:
                n = cut(" " + word)
            self[word] = n
            return n

    known = AfterSpace()

    def count(text: str) -> int:
        if any(token in text for token in special):
            return encoded(text)
        first, *others = text.split(" ")
        total = min(known[first], 0) + sum(map(known.__getitem__, others))
        if total >= 0:
            return total + cut(first)
        return encoded(text) if total <= NEEDS_TOKENIZER else cut(text)

    return count


def token_counts(documents: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit`` tokens) of every row.

    No begin or end token is added; the names of special tokens inside a text count as the tokenizer
    counts them. A null text counts as empty: no bytes and no tokens. Repeated rows and null ids are
    counted like any other, columns other than ``doc_id`` and ``text`` are not read, and an empty
    table gives an empty result. ``tokenizer_file`` is read where this is called, not on executors.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    shared = documents.sparkSession.sparkContext.broadcast((definition, whole_tokens(Tokenizer.from_str(definition))))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(*shared.value)
        for batch in slices(batches):
            sizes = np.diff(text_bytes(batch.column("text"))[1])
            tokens = [count(text) if text else 0 for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    counted = documents.select("doc_id", "text").mapInArrow(counts, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
