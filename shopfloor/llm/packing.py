"""Packing tokenized documents into training sequences of a fixed length and even cost.

Documents are tokenized and cut into pieces that fit a sequence. What a piece costs in
training grows with its length and, through attention, with the square of it. Longest
first, each piece goes to the sequence that costs least so far and still has room. A block
opens no more sequences than its tokens fill, so a piece that fits nowhere whole is cut
to fill the gaps, and a block of thousands of pieces leaves less than one sequence empty.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.shipping import ship_by_value
from shopfloor.llm.tables import bound_batches, read_documents
from shopfloor.llm.vocabulary import PRETOKENS, PieceEncoder, Vocabulary, load_vocabulary

ship_by_value(__name__)

MAX_TOKENS = 2048
END_OF_DOCUMENT = 1
#: Attention's share of the cost: a piece of n tokens costs n + n * n / EVEN_LENGTH.
EVEN_LENGTH = 1024
#: Text that is packed together in one task.
BLOCK_BYTES = 8 * 1024 * 1024

PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary"


def _pieces(docs: DataFrame, tokenizer: str, max_tokens: int) -> DataFrame:
    """Documents as pieces of at most ``max_tokens`` tokens; ids as unsigned 16- or 32-bit."""
    bound_batches(docs.sparkSession)
    known = load_vocabulary(tokenizer)
    kind = id_type(known)
    shared = docs.sparkSession.sparkContext.broadcast((known.ids, known.special))

    def cut(batches):
        import tiktoken

        ranks, special = shared.value
        encoding = tiktoken.Encoding("documents", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens=special)
        encode = PieceEncoder(lambda text: np.array(encoding.encode(text, allowed_special="all"), kind).tobytes())
        end, width = np.array([END_OF_DOCUMENT], kind).tobytes(), np.dtype(kind).itemsize
        for batch in batches:
            columns: list[list] = [[], [], [], [], []]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(text or "") + end
                total = len(ids) // width
                for start in range(0, total, max_tokens):
                    piece = ids[start * width : (start + max_tokens) * width]
                    for column, value in zip(columns, (doc_id, start, len(piece) // width, total, piece)):
                        column.append(value)
            types = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE)


def id_type(vocabulary: Vocabulary) -> str:
    """The narrowest unsigned integers that hold every id."""
    return "<u2" if max([*vocabulary.ids.values(), *vocabulary.special.values()]) < 2**16 else "<u4"


def assign(lengths: np.ndarray, max_tokens: int) -> list[tuple[int, int, int, int, int]]:
    """(piece, sequence, offset in it, start in the piece, length) for pieces of these lengths."""
    count = -(-int(lengths.sum()) // max_tokens)
    cost, room = np.zeros(count), np.full(count, max_tokens)
    placed = []
    for piece in np.argsort(-lengths, kind="stable"):
        start, left = 0, int(lengths[piece])
        while left:
            open_to = np.flatnonzero(room >= left)
            if not len(open_to):
                open_to = np.flatnonzero(room == room.max())
            to = int(open_to[np.argmin(cost[open_to])])
            part = min(left, int(room[to]))
            placed.append((int(piece), to, max_tokens - int(room[to]), start, part))
            room[to] -= part
            cost[to] += part + part * part / EVEN_LENGTH
            start, left = start + part, left - part
    return placed


def pack_documents(docs: DataFrame, tokenizer: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Pack every document into sequences of at most ``max_tokens`` tokens.

    One row per piece: doc_id, start (tokens of its document before it), length, doc_tokens,
    sequence_id, offset (in the sequence, without gaps), ids (little-endian unsigned 32-bit).
    Each document ends with ``END_OF_DOCUMENT``; a null or empty text is that token alone.
    Repeated rows are packed as often as they occur. An empty table gives no rows.

    Pieces are dealt into blocks by a hash, one for each ``BLOCK_BYTES`` of text, so tasks
    stay small however long documents are, and padding doesn't grow with the corpus.
    """
    pieces = _pieces(docs, tokenizer, max_tokens)
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 4)).first()[0] or 0
    blocks = max(1, size // BLOCK_BYTES)
    kind = id_type(load_vocabulary(tokenizer))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        placed = assign(np.asarray(table["length"]), max_tokens)
        doc, start, total, ids, block = (table[c].to_pylist() for c in ("doc_id", "start", "doc_tokens", "ids", "block"))
        part = lambda i, a, n: np.frombuffer(ids[i], kind)[a : a + n].astype("<u4").tobytes()
        return pa.table({
            "doc_id": pa.array([doc[i] for i, *_ in placed], pa.int64()),
            "start": pa.array([start[i] + a for i, _, _, a, _ in placed], pa.int64()),
            "length": pa.array([n for *_, n in placed], pa.int64()),
            "doc_tokens": pa.array([total[i] for i, *_ in placed], pa.int64()),
            "sequence_id": pa.array([(block[i] << 32) + to for i, to, *_ in placed], pa.int64()),
            "offset": pa.array([at for _, _, at, _, _ in placed], pa.int64()),
            "ids": pa.array([part(i, a, n) for i, _, _, a, n in placed], pa.binary()),
        })

    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "start", F.crc32("ids")), F.lit(blocks)))
    return dealt.groupBy("block").applyInArrow(
        pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its tokens."""
    packed = pack_documents(read_documents(spark, tables_dir), default_tokenizer())
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
