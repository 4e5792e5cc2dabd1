"""Byte-pair encoding and decoding of whole texts.

A word starts as its bytes, linked in a list. A heap holds the rank of every neighbouring
pair that the vocabulary can merge. The best pair is merged first, leftmost among equals;
entries whose symbols have changed meanwhile are skipped when they come up. A word of n
bytes takes n log n steps, so text without spaces is no trap. Words are encoded once per
task and remembered. Decoding joins the byte strings of the ids.
"""

from __future__ import annotations

import heapq
from array import array

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.shipping import ship_by_value
from shopfloor.llm.packing import default_tokenizer
from shopfloor.llm.tables import bound_batches, read_documents
from shopfloor.llm.vocabulary import LONGEST_REMEMBERED, PRETOKENS, PieceEncoder, Vocabulary, load_vocabulary

ship_by_value(__name__)

WORDS_REMEMBERED = 400_000


def merge_table(vocabulary: Vocabulary) -> dict[tuple[int, int], tuple[int, int]]:
    """(left id, right id) -> (rank, id of both together)."""
    ids = vocabulary.ids
    return {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(vocabulary.merges)}


def encode_word(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge the ids of single bytes as far as the merges go."""
    count = len(symbols)
    following, previous = list(range(1, count + 1)), list(range(-1, count - 1))
    heap = []
    for at in range(count - 1):
        pair = symbols[at], symbols[at + 1]
        if pair in merges:
            heap.append((*merges[pair], at, *pair))
    heapq.heapify(heap)
    while heap:
        _, merged, at, left, right = heapq.heappop(heap)
        after = following[at]
        if symbols[at] != left or after >= count or symbols[after] != right:
            continue  # one of the two has been merged since
        symbols[at], symbols[after] = merged, -1
        following[at] = end = following[after]
        if end < count:
            previous[end] = at
            pair = merged, symbols[end]
            if pair in merges:
                heapq.heappush(heap, (*merges[pair], at, *pair))
        before = previous[at]
        if before >= 0:
            pair = symbols[before], merged
            if pair in merges:
                heapq.heappush(heap, (*merges[pair], before, *pair))
    return [s for s in symbols if s >= 0]


def text_encoder(ids: dict[bytes, int], special: dict[str, int], merges: dict) -> PieceEncoder:
    """From a text to its ids, as little-endian unsigned 32-bit integers in bytes."""
    import regex

    single = [ids[bytes([b])] for b in range(256)]
    words: dict[str, bytes] = {}
    pretokens = regex.compile(PRETOKENS)
    specials = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def encode(text: str) -> bytes:
        out = []
        for part in specials.split(text) if specials else [text]:
            if part in special:
                out.append(special[part].to_bytes(4, "little"))
                continue
            for word in pretokens.findall(part):
                known = words.get(word)
                if known is None:
                    if len(words) >= WORDS_REMEMBERED:
                        words.clear()
                    found = encode_word([single[b] for b in word.encode()], merges)
                    known = b"".join([i.to_bytes(4, "little") for i in found])
                    if len(word) <= LONGEST_REMEMBERED:
                        words[word] = known
                out.append(known)
        return b"".join(out)

    return PieceEncoder(encode)


def decode(ids: bytes, strings: list[bytes]) -> bytes:
    """The text of ``ids`` in UTF-8; bytes that form no character become U+FFFD."""
    joined = b"".join(map(strings.__getitem__, array("I", ids)))
    return joined.decode("utf-8", "replace").encode()


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) for every row of ``docs``.

    ids are little-endian unsigned 32-bit integers in bytes; decoded is the text that they
    stand for, in UTF-8. Special tokens written out in a text are encoded as themselves. A
    null text counts as empty and has no ids; repeated rows are encoded alike.
    """
    bound_batches(docs.sparkSession)
    known = load_vocabulary(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast((known.ids, known.special, merge_table(known)))

    def convert(batches):
        ids, special, merges = shared.value
        encode = text_encoder(ids, special, merges)
        strings = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for string, i in [*ids.items(), *((s.encode(), i) for s, i in special.items())]:
            strings[i] = string
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                encoded = [encode(text or "") for text in part.column(1).to_pylist()]
                decoded = [decode(e, strings) for e in encoded]
                columns = [part.column(0), pa.array([len(e) // 4 for e in encoded], pa.int64()), pa.array(encoded, pa.binary()), pa.array(decoded, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        convert, "doc_id long, n_tokens long, ids binary, decoded binary"
    )


def run_byte_pair_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    encoded = encode_texts(read_documents(spark, tables_dir), default_tokenizer())
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
