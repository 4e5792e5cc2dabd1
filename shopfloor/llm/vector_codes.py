"""Short codes for vectors: each part of a vector becomes the number of a typical one.

Vectors turn into whole numbers and are cut into equal parts. For each part position, a
codebook of a few entries is fitted to all vectors in rounds: every part goes to its nearest
entry, and every entry moves to the mean of its parts.

Parts are sorted along a Hilbert curve, so neighbours on it are alike, and stored in flat
blocks with their bounds and sums. In each round the distances between a block's box and the
entries leave a short list of entries that can be nearest to any of its parts. With one entry
left, the stored sums say everything; otherwise its parts are compared with the short list.
All arithmetic is in whole numbers, so results don't depend on how rows are spread.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.shipping import ship_by_value
from shopfloor.llm.tables import bound_batches, read_embeddings, stored
from shopfloor.session import new_work_dir

ship_by_value(__name__)

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Components are multiplied by this before they are rounded down.
SCALE = 4096
#: Parts in one block.
BLOCK = 512

_SOUND = """embedding IS NOT NULL AND size(embedding) > 0
            AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"""


def hilbert_places(cells: np.ndarray, bits: int) -> list[bytes]:
    """Where each row of ``cells`` (whole numbers of ``bits`` bits) lies on a Hilbert curve
    through all of them, as bytes that sort in this order."""
    x = cells.astype(np.int64).T.copy()
    # undo the turns and reflections of the curve's sub-cubes, from the largest down
    for low in (2**k - 1 for k in range(bits - 1, 0, -1)):
        for axis in x:
            flipped = axis & (low + 1) != 0
            swap = np.where(flipped, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(flipped, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for k in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> k & 1, 2**k - 1, 0)
    x ^= turn
    woven = [axis >> k & 1 for k in range(bits - 1, -1, -1) for axis in x]
    return [row.tobytes() for row in np.packbits(np.array(woven, np.uint8).T, axis=1)]


def shortlist(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Which ``entries`` can be nearest to a point of the box from ``low`` to ``high``."""
    least = (np.maximum(np.maximum(low - entries, entries - high), 0) ** 2).sum(axis=1)
    most = (np.maximum(np.abs(entries - low), np.abs(entries - high)) ** 2).sum(axis=1)
    return np.flatnonzero(least <= most.min())


def nearest(points: np.ndarray, listed: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of the ``listed`` entries to each point, ties to the first, and its distance."""
    distances = ((points[:, None, :] - entries[listed]) ** 2).sum(axis=2)
    best = distances.argmin(axis=1)
    return listed[best], distances[np.arange(len(points)), best]


def _blocks(numbers: DataFrame, width: int, largest: int) -> DataFrame:
    """The parts of all rows of ``numbers`` (row_no, numbers) in blocks along the curve."""
    bits = max(1, min(8, 64 // width))
    drop = max(0, int(largest).bit_length() + 1 - bits)

    def cut(batches):
        for batch in batches:
            values = np.asarray(batch.column(1).flatten()).reshape(batch.num_rows, -1)
            for part in range(PARTS):
                points = values[:, part * width : (part + 1) * width]
                places = hilbert_places((points + largest + 1) >> drop, bits)
                kept = [row.tobytes() for row in points.astype(np.int32)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(kept), part, np.int32)), pa.array(places, pa.binary()), batch.column(0), pa.array(kept, pa.binary())],
                    names=["part", "place", "row_no", "point"],
                )

    def gather(batches):
        for batch in batches:
            parts, numbers = np.asarray(batch.column(0)), np.asarray(batch.column(2))
            points = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.int32).reshape(len(parts), width)
            edges = [0, *(np.flatnonzero(parts[1:] != parts[:-1]) + 1), len(parts)]
            found = [
                (int(parts[i]), points[i:j].min(axis=0).tolist(), points[i:j].max(axis=0).tolist(),
                 points[i:j].sum(axis=0, dtype=np.int64).tolist(), numbers[i:j].tobytes(), points[i:j].tobytes())
                for start, end in zip(edges, edges[1:]) for i in range(start, end, BLOCK) for j in [min(i + BLOCK, end)]
            ]
            lists = pa.list_(pa.int64())
            kinds = [pa.int32(), lists, lists, lists, pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)],
                names=["part", "low", "high", "sums", "row_nos", "points"],
            )

    parts = numbers.mapInArrow(cut, "part int, place binary, row_no long, point binary")
    order = ["part", "place", "row_no"]  # the last one spreads equal parts over tasks
    return parts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        gather, "part int, low array<long>, high array<long>, sums array<long>, row_nos binary, points binary"
    )


def _read_blocks(batch: pa.RecordBatch, codebooks: list[np.ndarray]):
    """(part, entries, listed, sums, row numbers, points) of each block."""
    for part, low, high, sums, numbers, points in zip(*(batch.column(i).to_pylist() for i in range(6))):
        entries = codebooks[part]
        points = np.frombuffer(points, np.int32).reshape(-1, entries.shape[1]).astype(np.int64)
        listed = shortlist(np.array(low), np.array(high), entries)
        yield part, entries, listed, sums, np.frombuffer(numbers, np.int64), points


def next_codebooks(blocks: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Every entry moved to the mean of the parts nearest to it, rounded down; unused ones stay.

    Only sums come to the driver: one number for each component of each entry.
    """

    def add_up(batches):
        for batch in batches:
            counts = np.zeros((len(codebooks), ENTRIES), np.int64)
            totals = np.zeros((len(codebooks), ENTRIES, codebooks[0].shape[1]), np.int64)
            for part, entries, listed, sums, _, points in _read_blocks(batch, codebooks):
                if len(listed) == 1:
                    counts[part, listed[0]] += len(points)
                    totals[part, listed[0]] += sums
                else:
                    chosen, _ = nearest(points, listed, entries)
                    counts[part] += np.bincount(chosen, minlength=ENTRIES)
                    np.add.at(totals[part], chosen, points)
            part, entry = np.nonzero(counts)
            totals = pa.array(totals[part, entry].tolist(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]), totals],
                names=["part", "entry", "n", "totals"],
            )

    added = blocks.mapInArrow(add_up, "part int, entry int, n long, totals array<long>")
    added = added.select("part", "entry", "n", F.posexplode("totals").alias("at", "total"))
    added = added.groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    moved = [entries.copy() for entries in codebooks]
    for row in added.collect():
        moved[row.part][row.entry, row.at] = int(row.total) // row.n
    return moved


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """One row per sound vector: vec_id, code, error, label_error, codebooks_sha256.

    code has two hexadecimal digits for each part, the number of its entry; error is the sum of
    the squared distances to them, and label_error that sum over all vectors of the same label
    (those without one are together). codebooks_sha256 names the codebooks that the codes need.

    Vectors that are null or empty, or hold null or infinite components or NaN, are left out, and
    so are vectors of another length than the one with the smallest id. Repeated rows each get
    their code; null ids come after all others. An empty table gives no rows. That length must
    be a multiple of ``PARTS``, and components so small that squared distances fit 64 bits.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    work = new_work_dir(spark, "vector-codes")
    floors = F.expr(f"transform(embedding, x -> floor({SCALE} * double(x)))")
    rows = vectors.filter(_SOUND).select("vec_id", "label", "embedding")
    order = [F.col("vec_id").asc_nulls_last(), "embedding"]
    result = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
    first = rows.orderBy(*order).select(F.size("embedding").alias("length")).first()
    if first is None:
        return spark.createDataFrame([], result)
    if first.length % PARTS:
        raise ValueError(f"vectors of {first.length} components can't be cut into {PARTS} equal parts")
    rows, width = rows.filter(F.size("embedding") == first.length), first.length // PARTS
    reach = rows.agg(F.max(F.expr("array_max(transform(embedding, x -> abs(double(x))))"))).first()[0]
    largest = int(reach * SCALE) + 1
    if largest >= 2**31 or 4 * largest**2 * first.length >= 2**63:
        raise ValueError(f"components as large as {reach} can't be compared in 64-bit numbers")

    kept = stored(rows.select(F.monotonically_increasing_id().alias("row_no"), "vec_id", "label", floors.alias("numbers")), work, "vectors")
    blocks = stored(_blocks(kept.select("row_no", "numbers"), width, largest), work, "blocks")
    start = np.array([r.numbers for r in rows.orderBy(*order).limit(ENTRIES).select(floors.alias("numbers")).collect()])
    codebooks = [start[:, part * width : (part + 1) * width] for part in range(PARTS)]
    for _ in range(ROUNDS):
        codebooks = next_codebooks(blocks, codebooks)

    def assign(batches):
        for batch in batches:
            for part, entries, listed, _, numbers, points in _read_blocks(batch, codebooks):
                chosen, distances = nearest(points, listed, entries)
                columns = [numbers, np.full(len(numbers), part, np.int32), chosen.astype(np.int32), distances]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row_no", "part", "entry", "distance"])

    codes = blocks.mapInArrow(assign, "row_no long, part int, entry int, distance long").groupBy("row_no").agg(
        F.expr("array_join(transform(array_sort(collect_list(struct(part, entry))), p -> lower(lpad(hex(p.entry), 2, '0'))), '')").alias("code"),
        F.sum("distance").alias("error"),
    )
    coded = stored(kept.select("row_no", "vec_id", "label").join(codes, "row_no"), work, "codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    listed = ",".join(str(x) for entries in codebooks for x in entries.ravel().tolist())
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("vec_id").cast("long"), "code", "error", "label_error",
        F.lit(hashlib.sha256(listed.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def run_vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as a code of eight numbers, with what it loses."""
    return compress_vectors(read_embeddings(spark, tables_dir))
