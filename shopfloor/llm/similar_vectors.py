"""Near-duplicate embeddings, found with 8-bit products and confirmed in double precision.

Vectors of one label are dealt into blocks, and each pair of blocks is a tile that one task
compares. There, vectors are scaled to length one and rounded to 8-bit codes, whose products
are cheap. What rounding can change in a cosine is known for each vector, so most pairs are
surely above or surely below the threshold; only pairs in between are computed in full.

A tile returns no pairs. It adds up how many vectors each one is linked with, and names the
links of a forest that connects them. Equal vectors are one row with a count from the start.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.shipping import ship_by_value
from shopfloor.llm.components import smallest_reachable
from shopfloor.llm.near_dedup import connect
from shopfloor.llm.tables import read_embeddings, stored
from shopfloor.session import new_work_dir

ship_by_value(__name__)

SIMILARITY = 0.98
#: Different vectors in one block; a tile holds two blocks and one byte for each pair.
BLOCK = 4096

#: Products of 8-bit codes are exact in 32-bit floats for this many components.
_EXACT_COMPONENTS = 1024
_ROWS_AT_ONCE, _PAIRS_AT_ONCE = 512, 65_536

_SOUND = """embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))
            AND exists(embedding, x -> x != 0)"""


class Codes:
    """Vectors as 8-bit codes, with the length of what rounding took from each."""

    def __init__(self, vectors: np.ndarray):
        # by a power of two, so that squares of very large or small components stay in range
        _, exponents = np.frexp(np.abs(vectors).max(axis=1))
        self.vectors = np.ldexp(vectors, -exponents[:, None])
        self.lengths = np.sqrt(np.einsum("ij,ij->i", self.vectors, self.vectors))
        unit = self.vectors / self.lengths[:, None]
        self.steps = np.abs(unit).max(axis=1) / 127
        codes = np.rint(unit / self.steps[:, None])
        lost = unit - codes * self.steps[:, None]
        self.lost = np.sqrt(np.einsum("ij,ij->i", lost, lost)) + 1e-9
        self.codes = codes.astype(np.float32)  # whole numbers up to 127, for fast exact products


def linked_pairs(left: Codes, right: Codes, similarity: float) -> np.ndarray:
    """For each vector of ``left`` and ``right`` whether their cosine reaches ``similarity``."""
    hits = np.zeros((len(left.codes), len(right.codes)), bool)
    for start in range(0, len(hits), _ROWS_AT_ONCE):
        rows = slice(start, start + _ROWS_AT_ONCE)
        products = np.zeros(hits[rows].shape)
        for at in range(0, left.codes.shape[1], _EXACT_COMPONENTS):
            part = slice(at, at + _EXACT_COMPONENTS)
            products += left.codes[rows, part] @ right.codes[:, part].T
        products *= left.steps[rows, None] * right.steps
        slack = left.lost[rows, None] + (1 + left.lost[rows, None]) * right.lost
        hits[rows] = products - slack >= similarity
        unsure_i, unsure_j = np.nonzero((products + slack >= similarity) & ~hits[rows])
        for first in range(0, len(unsure_i), _PAIRS_AT_ONCE):
            i, j = unsure_i[first : first + _PAIRS_AT_ONCE] + start, unsure_j[first : first + _PAIRS_AT_ONCE]
            cosines = np.einsum("ij,ij->i", left.vectors[i], right.vectors[j]) / (left.lengths[i] * right.lengths[j])
            hits[i, j] = cosines >= similarity
    return hits


def tile_links(vectors: np.ndarray, copies: np.ndarray, on_right: np.ndarray, similarity: float) -> tuple:
    """(links, root) for each vector of a tile: how many vectors it is linked with, copies
    counted, and one member of its component. A tile without a right side is a block held
    against itself; other tiles compare across their sides only."""
    at_left, at_right = np.flatnonzero(~on_right), np.flatnonzero(on_right)
    left = Codes(vectors[at_left])
    alone = not len(at_right)
    hits = linked_pairs(left, left if alone else Codes(vectors[at_right]), similarity)
    if alone:
        hits |= hits.T  # a pair on the threshold may round differently from its other side
        np.fill_diagonal(hits, False)
        at_right = at_left
    links = np.zeros(len(vectors), np.int64)
    for start in range(0, len(hits), _ROWS_AT_ONCE):
        part = hits[start : start + _ROWS_AT_ONCE].astype(float)
        links[at_left[start : start + _ROWS_AT_ONCE]] += (part @ copies[at_right]).astype(np.int64)
        if not alone:
            links[at_right] += (copies[at_left[start : start + _ROWS_AT_ONCE]] @ part).astype(np.int64)
    place = np.zeros(len(vectors), np.int64)
    place[at_left] = np.arange(len(at_left))
    if not alone:
        place[at_right] = np.arange(len(at_right))
    met = np.flatnonzero(links)

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        i, others = met[i], met[others]
        if alone:
            return hits[place[i], place[others]]
        if on_right[i]:
            return ~on_right[others] & hits[np.where(on_right[others], 0, place[others]), place[i]]
        return on_right[others] & hits[place[i], np.where(on_right[others], place[others], 0)]

    root = np.arange(len(vectors))
    root[met] = met[connect(len(met), linked)]
    return links, root


def _tiles(classes: DataFrame) -> DataFrame:
    """``classes`` once for each tile of their block: tile_low, tile_high, and on_right."""
    sizes = classes.groupBy("label", "width").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    dealt = classes.join(sizes, ["label", "width"]).withColumn("own", F.pmod(F.xxhash64("class_no"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return dealt.select(
        "label", "width", F.least("own", "other").alias("tile_low"), F.greatest("own", "other").alias("tile_high"),
        (F.col("own") > F.col("other")).alias("on_right"), "class_no", "copies", "embedding",
    )


def find_similar_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors of one label (never null) and length are linked when their cosine, in double
    precision, is at least ``similarity``. n_links counts the other vectors linked directly;
    component_id is the smallest vec_id that links reach, and that vector is kept. Vectors that
    are null, empty or zero, or hold null or infinite components or NaN, link with nothing.
    Rows that repeat an id are vectors of their own; a null id is never the smallest, and is
    kept where no link leads to another. An empty table gives no rows. Other columns aren't read.
    """
    work = new_work_dir(vectors.sparkSession, "similar-vectors")
    sound = F.expr(_SOUND) & F.col("label").isNotNull()
    rows = vectors.select(
        "vec_id", "label", "embedding",
        # two hashes name a vector; they are null where it can have no links
        F.when(sound, F.xxhash64("embedding")).alias("hash_a"), F.when(sound, F.xxhash64(F.lit(1), "embedding")).alias("hash_b"),
    )
    name = ["label", "hash_a", "hash_b"]
    classes = rows.filter("hash_a IS NOT NULL").groupBy(*name).agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.any_value("embedding").alias("embedding")
    )
    classes = classes.withColumns({"class_no": F.monotonically_increasing_id(), "width": F.size("embedding")})
    classes = stored(classes, work, "classes")

    def compare(tile: pa.Table) -> pa.Table:
        number, copies, on_right = (np.asarray(tile[c]) for c in ("class_no", "copies", "on_right"))
        on_right = on_right.astype(bool)
        found, root = np.zeros(len(number), np.int64), number
        if tile["tile_low"][0] == tile["tile_high"][0] or 0 < on_right.sum() < len(on_right):
            values = np.concatenate([np.asarray(c.flatten(), np.float64) for c in tile["embedding"].chunks])
            found, root = tile_links(values.reshape(len(number), -1), copies, on_right, similarity)
            root = number[root]
        met = found > 0
        return pa.table({"class_no": number[met], "links": found[met], "root": root[met]})

    links = _tiles(classes).groupBy("label", "width", "tile_low", "tile_high").applyInArrow(
        compare, "class_no long, links long, root long"
    )
    links = stored(links, work, "links")
    reached = smallest_reachable(links.select(F.col("class_no").alias("node_a"), F.col("root").alias("node_b")), f"{work}/components")
    members = classes.select(*name, "class_no", "first_id", "copies").join(reached, F.col("class_no") == F.col("node"), "left")
    members = stored(members.filter("copies > 1 OR component IS NOT NULL").drop("node"), work, "members")
    smallest = members.groupBy("component").agg(F.min("first_id").alias("smallest")).filter("component IS NOT NULL")
    counted = links.groupBy("class_no").agg(F.sum("links").alias("links"))
    facts = members.join(counted, "class_no", "left").join(smallest, "component", "left").select(
        *name, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("smallest", "first_id").alias("component_id"),
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.drop("embedding").join(facts, name, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        F.when(component.isNull(), True).otherwise(F.col("vec_id").eqNullSafe(component)).alias("kept"),
    )


def run_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its group of near copies."""
    return find_similar_vectors(read_embeddings(spark, tables_dir))
