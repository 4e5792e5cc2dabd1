"""Near-duplicate documents: banded MinHash candidates, Bayesian pruning, exact checks.

1. One pass over the texts gives each document a MinHash signature of its word shingles.
   Documents with the same shingle set become one class, so exact copies cost one row.
2. Classes that agree on a band of their signatures meet in a bucket. There, signatures are
   compared batch by batch, and a pair is dropped as soon as the posterior probability that
   its similarity reaches the threshold falls below ``MISS``. A bucket emits no pairs, only
   the links of a forest that spans what survives.
3. The forests join into clusters. In each cluster the full shingle sets are compared: a
   class is held against all others that aren't yet known to be connected with it, so every
   link that could join two groups is tested exactly, again without emitting pairs.

Buckets and clusters beyond a fixed size are dealt into blocks, and each pair of blocks is
compared on its own: nothing is capped, and no task holds more than two blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.shipping import ship_by_value
from shopfloor.llm.components import smallest_reachable
from shopfloor.llm.tables import bound_batches, mark_likely, read_documents, stored, whole, without
from shopfloor.llm.words import shingle_set
from shopfloor.session import new_work_dir

ship_by_value(__name__)

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Chance to miss a pair exactly at the threshold, in candidate search and in pruning each.
MISS = 1e-5
BAND_ROWS = 5
#: Signature values compared before a pair's posterior is looked at again.
BATCH = 20
#: Classes in one block of a bucket, and shingles in one block of a cluster.
BUCKET_BLOCK = 2_000
CLUSTER_BLOCK = 1_000_000


def bands_for(similarity: float) -> int:
    """Bands needed so that a pair at the threshold shares none with probability ``MISS``."""
    return math.ceil(math.log(MISS) / math.log(1 - similarity**BAND_ROWS))


def fewest_matches(compared: int, similarity: float) -> int:
    """Of ``compared`` signature values, how many must match for a pair to stay.

    With a uniform prior the posterior of the similarity after m matches of n is a beta
    distribution; its part above the threshold is P(Binomial(n + 1, threshold) <= m).
    """
    below = 0.0
    for m in range(compared + 1):
        below += math.comb(compared + 1, m) * similarity**m * (1 - similarity) ** (compared + 1 - m)
        if below >= MISS:
            return m
    return compared


def signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """For each multiplier the smallest product with any shingle, modulo 2**32."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(values), 512):
        np.minimum(lowest, (values[start : start + 512, None] * multipliers).min(axis=0), out=lowest)
    return lowest


def fingerprints(docs: DataFrame, similarity: float) -> DataFrame:
    """(doc_id, n_shingles, set_key, signature) per document; see ``shingle_set``."""
    bound_batches(docs.sparkSession)
    count = bands_for(similarity) * BAND_ROWS
    multipliers = np.random.default_rng(0).integers(0, 2**31, count).astype(np.uint32) * np.uint32(2) + np.uint32(1)

    def fingerprint(batches):
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                found = shingle_set(text or b"", SHINGLE_WORDS)
                sizes.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                signatures.append(signature(found, multipliers).tobytes() if len(found) else None)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_key", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        fingerprint, "doc_id long, n_shingles long, set_key binary, signature binary"
    )


def connect(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Component number of each of ``count`` members; ``linked(i, others)`` tells which of
    ``others`` are linked with i. Each member is compared only with those not yet reached."""
    root = np.full(count, -1)
    left = np.arange(count)
    while len(left):
        start, left = left[0], left[1:]
        root[start], reached = start, [start]
        while reached and len(left):
            hit = linked(reached.pop(), left)
            found, left = left[hit], left[~hit]
            root[found] = start
            reached.extend(found)
    return root


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each value of the first column, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.asarray(batch.column(0))
        ends = [*(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        if held and held[-1].column(0)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        start = 0
        for end in ends[:-1]:
            yield pa.Table.from_batches([*held, batch.slice(start, end - start)])
            held, start = [], end
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    columns = [pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)]
    return pa.RecordBatch.from_arrays(columns, names=["node_a", "node_b"])


def _in_blocks(members: DataFrame, key: str, blocks: Column) -> DataFrame:
    """``members`` with ``met``, the group in which they are compared: for a key of more than
    one block, one group for each pair of blocks, and each member in all pairs of its own."""
    own, other = F.pmod(F.xxhash64("class_id", F.lit(1)), F.col("_blocks")), F.col("_other")
    met = F.when(F.col("_blocks") == 1, F.col(key)).otherwise(
        F.xxhash64(F.col(key), F.least(own, other), F.greatest(own, other))
    )
    every = members.withColumn("_blocks", blocks.cast("long"))
    every = every.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    return every.withColumn("met", met).drop("_blocks", "_other")


def surviving_links(classes: DataFrame, similarity: float, work: str) -> DataFrame:
    """(node_a, node_b): a forest over the classes whose signatures may reach the threshold."""
    size = 4 * BAND_ROWS
    band = F.explode(F.sequence(F.lit(0), F.lit(bands_for(similarity) - 1)))
    banded = classes.select("class_id", "signature", band.alias("band")).select(
        "class_id", F.expr(f"xxhash64(band, substring(signature, 1 + band * {size}, {size}))").alias("bucket")
    )
    banded = stored(banded, work, "bands")
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    meeting = banded.join(shared, "bucket")
    meeting = _in_blocks(meeting, "bucket", F.ceil(F.col("members") / BUCKET_BLOCK)).select("met", "class_id")
    meeting = meeting.join(classes.select("class_id", "signature"), "class_id").select("met", "class_id", "signature")
    stops = [(n, fewest_matches(n, similarity)) for n in range(BATCH, bands_for(similarity) * BAND_ROWS + 1, BATCH)]

    def compare(batches):
        found: list[tuple[int, int]] = []
        for group in _groups(batches):
            ids = np.asarray(group.column(1))
            values = np.frombuffer(b"".join(group.column(2).to_pylist()), np.uint32).reshape(len(ids), -1)

            def may_be_similar(i: int, others: np.ndarray) -> np.ndarray:
                alive, matches = np.arange(len(others)), np.zeros(len(others), np.int64)
                for end, fewest in stops:
                    part = slice(end - BATCH, end)
                    matches = matches + (values[others[alive], part] == values[i, part]).sum(axis=1)
                    alive, matches = alive[matches >= fewest], matches[matches >= fewest]
                hit = np.zeros(len(others), bool)
                hit[alive] = True
                return hit

            root = connect(len(ids), may_be_similar)
            found += [(int(ids[i]), int(ids[r])) for i, r in enumerate(root) if ids[i] != ids[r]]
            if len(found) > 50_000:
                yield _links(found)
                found = []
        yield _links(found)

    return meeting.repartition("met").sortWithinPartitions("met").mapInArrow(compare, "node_a long, node_b long").distinct()


def exact_links(texts: DataFrame, similarity: float) -> DataFrame:
    """(node_a, node_b): a forest over the classes of each group ``met`` whose full shingle
    sets reach the threshold. ``texts`` has met, class_id, set_key and text."""
    percent = round(100 * similarity)

    def compare(batches):
        for group in _groups(batches):
            sets: dict[int, np.ndarray] = {}
            for class_id, key, text in zip(*(group.column(i).to_pylist() for i in (1, 2, 3))):
                found = shingle_set(text.encode(), SHINGLE_WORDS)
                # an id that is repeated with another text doesn't speak for this class
                if (class_id, key) not in sets and xxhash.xxh3_128_digest(found.tobytes()) == key:
                    sets[class_id, key] = found
            if len(sets) < 2:
                continue
            ids, members = [k[0] for k in sets], list(sets.values())
            sizes = np.array([len(m) for m in members])
            known, number = np.unique(np.concatenate(members), return_inverse=True)
            starts = np.concatenate([[0], np.cumsum(sizes)])
            marked = np.zeros(len(known), bool)

            def similar(i: int, others: np.ndarray) -> np.ndarray:
                marked[number[starts[i] : starts[i + 1]]] = True
                near = 100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])
                hit = np.zeros(len(others), bool)
                for at in np.flatnonzero(near):
                    other = others[at]
                    both = int(np.count_nonzero(marked[number[starts[other] : starts[other + 1]]]))
                    hit[at] = 100 * both >= percent * (sizes[i] + sizes[other] - both)
                marked[number[starts[i] : starts[i + 1]]] = False
                return hit

            root = connect(len(ids), similar)
            yield _links([(ids[i], ids[r]) for i, r in enumerate(root) if ids[i] != ids[r]])

    return texts.repartition("met").sortWithinPartitions("met").mapInArrow(compare, "node_a long, node_b long").distinct()


def find_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when their sets of five-word shingles overlap by ``similarity`` of
    their union or more, a whole number of percent; component_id is the smallest doc_id that
    links reach, and that document is kept. Null texts and texts without words are linked
    with nothing. Ids name documents: rows that repeat an id belong together. Rows without
    an id stay alone, with a null component, and are kept. An empty table gives no rows.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "near-copies")
    prints = stored(fingerprints(docs, similarity), work, "fingerprints")
    named = prints.filter("doc_id IS NOT NULL AND set_key IS NOT NULL")
    classes = named.groupBy("set_key", "signature").agg(
        F.min("doc_id").alias("class_id"), F.max("n_shingles").alias("n_shingles")
    )
    classes = stored(classes, work, "classes")

    clusters = smallest_reachable(surviving_links(classes, similarity, work), f"{work}/clusters")
    members = classes.join(clusters, classes.class_id == clusters.node).select("class_id", "set_key", "n_shingles", "component")
    weight = members.groupBy("component").agg(F.sum("n_shingles").alias("weight"))
    members = _in_blocks(members.join(weight, "component"), "component", F.ceil(F.col("weight") / CLUSTER_BLOCK))
    members = stored(members.select("class_id", "set_key", "met"), work, "members")
    texts = docs.select(F.col("doc_id").cast("long").alias("class_id"), "text").filter("text IS NOT NULL")
    texts = mark_likely(texts, ["class_id"], members, "_likely").filter("_likely")
    texts = texts.join(members, "class_id").select("met", "class_id", "set_key", "text")
    components = smallest_reachable(exact_links(texts, similarity), f"{work}/components")

    # copies of one set, and rows of one id, follow their class
    shared = named.groupBy("set_key").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("copies"))
    shared = shared.join(components, shared.class_id == components.node, "left")
    shared = shared.filter("copies > 1 OR component IS NOT NULL").select(
        "set_key", F.coalesce("component", "class_id").alias("component")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return prints.join(shared, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def drop_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near copies, all columns as they were."""
    dropped = find_near_copies(docs, similarity).filter("NOT kept").select("doc_id").distinct()
    dropped = stored(dropped, new_work_dir(docs.sparkSession, "near-copies"), "dropped")
    return without(docs.select(whole(docs), F.col("doc_id").cast("long")), dropped, ["doc_id"]).select("doc.*")


def run_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies at 85 percent of shared shingles."""
    return find_near_copies(read_documents(spark, tables_dir), 0.85)
