"""Token counts under a unigram model, computed over a trie of distinct words.

A unigram tokenizer cuts a word where the summed log probabilities of the pieces are
highest. The best score up to a position depends only on the letters before it, so words
that begin alike share that work: the distinct words of a batch form a trie, and each of
its nodes is scored once. Where a word ends, its number of pieces is stored.

The trie is walked in sorted order, which visits each node once and holds one path.
"""

from __future__ import annotations

import math
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.shipping import ship_by_value
from shopfloor.llm.packing import default_tokenizer
from shopfloor.llm.tables import bound_batches, read_documents
from shopfloor.llm.vocabulary import PRETOKENS, load_vocabulary

ship_by_value(__name__)

#: Characters of the words that a task remembers.
CHARACTERS_REMEMBERED = 4_000_000


def piece_scores(tokenizer: str) -> dict[bytes, float]:
    """Log probabilities for a vocabulary listed by falling frequency, after Zipf's law."""
    ids = load_vocabulary(tokenizer).ids
    total = math.log(sum(1 / (i + 1) for i in ids.values()))
    return {piece: -math.log(i + 1) - total for piece, i in ids.items()}


def count_pieces(words: list[bytes], scores: dict[bytes, float]) -> dict[bytes, int]:
    """The number of pieces of each word's best segmentation; of equal scores the one with
    fewer pieces. Every single byte must have a score."""
    longest = max(map(len, scores))
    counts: dict[bytes, int] = {}
    best: list[tuple[float, int]] = [(0.0, 0)]  # score and minus the pieces, by depth of the path
    before = b""
    for word in sorted(words):
        shared = len(os.path.commonprefix((before, word)))
        del best[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            options = []
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None:
                    options.append((best[start][0] + score, best[start][1] - 1))
            best.append(max(options))
        counts[word], before = -best[len(word)][1], word
    return counts


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_words, n_tokens) for every row of ``docs``.

    Words are what byte-level vocabularies cut a text into, with the space before them. A
    null text counts as empty and has no tokens; repeated rows are counted alike.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(piece_scores(tokenizer))

    def count(batches):
        import regex

        scores, find = shared.value, regex.compile(PRETOKENS).findall
        known: dict[str, int] = {}
        held = 0
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [find(text or "") for text in part.column(1).to_pylist()]
                if held > CHARACTERS_REMEMBERED:
                    known.clear()
                    held = 0
                new = {word.encode(): word for word in set().union(*texts) - known.keys()}
                held += sum(map(len, new))
                known.update((new[word], n) for word, n in count_pieces(list(new), scores).items())
                tokens = [sum(map(known.__getitem__, words)) for words in texts]
                columns = [part.column(0), pa.array(map(len, texts), pa.int64()), pa.array(tokens, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The length of every document in words and in unigram tokens."""
    return count_tokens(read_documents(spark, tables_dir), default_tokenizer())
