"""Phrases whose words occur together far more often than each by itself.

Counting every run of words would need a counter for nearly each place in the corpus. So
frequent runs are found first, with Misra-Gries summaries: runs are dealt by hash into slots,
and each slot keeps a bounded number of counters. When it has too many, all of them lose as
much as it takes to be rid of the excess. A slot whose capacity exceeds its mass divided by
the threshold never loses as much as the threshold, so every frequent run survives. Summaries
of different texts add up, in any order.

1. A pass over the texts summarises single words and pairs.
2. Longer runs can be frequent only if all their pairs are. A second pass summarises those.
3. A last pass counts exactly what has survived, by its text.

Which runs survived is told to the passes by a bitmap of bounded size. It may let others
through, which are counted and dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.shipping import ship_by_value
from shopfloor.llm.tables import bound_batches, read_documents, stored
from shopfloor.llm.words import hash_windows, hash_words
from shopfloor.session import new_work_dir

ship_by_value(__name__)

MOST_WORDS = 5
LEAST_COUNT = 100
PHRASES_PER_LANGUAGE = 2000

#: Counters that a slot has at first; it gets more where the guarantee asks for them.
CAPACITY = 250_000
#: Text that is cut into words at once, and bytes of text for each slot.
_BYTES_AT_ONCE, _BYTES_PER_SLOT = 2**21, 2**25
#: Bits of the bitmap for each survivor, and at most.
_BITS_EACH, _MOST_BITS = 32, 2**28

#: Parts into which the phrases of a language are dealt before they are ranked together.
_RANKED_APART = 256

#: Stands where a piece of text ends: a byte that UTF-8 never uses.
_END = b"\xff"
_FOLD = bytes(
    0xFF if c in b".,;:!?\n\x0b\x0c\r" else 0x20 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256)
)


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """(language, words, hashes) of the texts of ``batches`` (lang, text), some MB at a time.
    ``_END`` stands between pieces."""
    end_hash = hash_words([_END])[0]
    for batch in batches:
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            texts.setdefault(lang, []).append(text.translate(_FOLD))
        for lang, pieces in texts.items():
            whole, start = _END.join(pieces), 0
            while start < len(whole):
                stop = whole.find(_END, start + _BYTES_AT_ONCE)
                stop = len(whole) if stop < 0 else stop + 1
                words = whole[start:stop].replace(_END, b" \xff ").split(b" ")
                words = [w for w in words if w]
                hashes = hash_words(words)
                hashes[hashes == end_hash] = 0
                yield lang, words, hashes
                start = stop


def _runs(lang: str, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``size`` words start that cross no end, and a hash for each."""
    ends = np.concatenate([[0], np.cumsum(hashes == 0)])
    starts = np.flatnonzero(ends[size:] == ends[: len(ends) - size]) if len(hashes) >= size else np.empty(0, np.int64)
    found = hash_windows(hashes, size)[starts] ^ np.uint64(xxhash.xxh3_64_intdigest(lang.encode(), seed=size))
    return starts, found * np.uint64(0x9E3779B97F4A7C15)


class Survivors:
    """A bitmap in which the hashes of all survivors are marked, and a few others by chance."""

    def __init__(self, bitmap: bytes):
        self.bitmap = np.frombuffer(bitmap, np.uint8)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & np.uint64(8 * len(self.bitmap) - 1)
        return (self.bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


class Summary:
    """A Misra-Gries summary: counters by hash, and how much each may have lost."""

    def __init__(self, threshold: int, capacity: int = CAPACITY):
        self.threshold, self.capacity, self.lost = threshold, capacity, 0
        self.hashes, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Take in the counters of another summary that has lost nothing."""
        self.waiting.append((hashes, counts))
        if sum(len(h) for h, _ in self.waiting) > self.capacity:
            self._settle()

    def _settle(self) -> None:
        hashes, counts = zip((self.hashes, self.counts), *self.waiting)
        self.hashes, place = np.unique(np.concatenate(hashes), return_inverse=True)
        self.counts = np.bincount(place, np.concatenate(counts), len(self.hashes)).astype(np.int64)
        self.waiting = []
        while len(self.counts) > self.capacity:
            excess = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            if self.lost + excess >= self.threshold:
                self.capacity *= 2  # its mass has outgrown it
                continue
            self.lost += excess
            left = self.counts > excess
            self.hashes, self.counts = self.hashes[left], self.counts[left] - excess

    def frequent(self) -> np.ndarray:
        """All hashes that may have reached the threshold; none that has is missing."""
        self._settle()
        return self.hashes[self.counts + self.lost >= self.threshold]


def _survivors(texts: DataFrame, sizes: list[int], threshold: int, slots: int, pairs: Broadcast | None) -> DataFrame:
    """(hash): the runs of ``sizes`` words that can be frequent. pairs: those that can."""

    def summarise(batches):
        for lang, _, hashes in _by_language(batches):
            if pairs is not None:
                starts, found = _runs(lang, hashes, 2)
                apart = np.ones(len(hashes), np.int64)
                apart[starts[pairs.value(found)]] = 0
                apart = np.concatenate([[0], np.cumsum(apart)])
            every = []
            for size in sizes:
                starts, found = _runs(lang, hashes, size)
                if pairs is not None:
                    found = found[apart[starts + size - 1] == apart[starts]]
                every.append(found)
            found, counts = np.unique(np.concatenate(every), return_counts=True)
            slot = found % np.uint64(slots)
            order = np.argsort(slot, kind="stable")
            found, counts = found[order], counts[order].astype(np.uint32)
            edges = np.searchsorted(slot[order], np.arange(slots + 1))
            rows = [(k, found[a:b].tobytes(), counts[a:b].tobytes()) for k, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
            kinds = [pa.int32(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], names=["slot", "hashes", "counts"])

    def merge(batches):
        now, summary = None, Summary(threshold)
        give = lambda: pa.RecordBatch.from_arrays([pa.array(summary.frequent().view(np.int64))], names=["hash"])
        for batch in batches:
            for slot, hashes, counts in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if slot != now:
                    yield give()
                    now, summary = slot, Summary(threshold)
                summary.add(np.frombuffer(hashes, np.uint64), np.frombuffer(counts, np.uint32).astype(np.int64))
        yield give()

    summaries = texts.mapInArrow(summarise, "slot int, hashes binary, counts binary")
    return summaries.repartition("slot").sortWithinPartitions("slot").mapInArrow(merge, "hash long")


def _as_bitmap(survivors: DataFrame) -> Survivors:
    bits, wanted = 2**15, _BITS_EACH * survivors.count()
    while bits < min(wanted, _MOST_BITS):
        bits *= 2
    place = F.col("hash").bitwiseAND(F.lit(bits - 1))
    parts = survivors.select((place / 2**15).cast("int").alias("part"), (place % 2**15).alias("place"))
    bitmap = bytearray(bits // 8)
    for row in parts.groupBy("part").agg(F.bitmap_construct_agg("place").alias("bitmap")).collect():
        bitmap[row.part * 2**12 : (row.part + 1) * 2**12] = row.bitmap
    return Survivors(bytes(bitmap))


def frequent_runs(docs: DataFrame, threshold: int = LEAST_COUNT) -> DataFrame:
    """(lang, phrase, size, times): every run of up to ``MOST_WORDS`` words that occurs at least
    ``threshold`` times in a language, and how often. A row with a null phrase for each
    language has the count of all words. See ``find_phrases`` for what a run is."""
    spark = docs.sparkSession
    bound_batches(spark)
    work = new_work_dir(spark, "phrases")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter("text IS NOT NULL")
    slots = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _BYTES_PER_SLOT
    short = stored(_survivors(texts, [1, 2], threshold, slots, None), work, "short")
    among = spark.sparkContext.broadcast(_as_bitmap(short))
    longer = stored(_survivors(texts, list(range(3, MOST_WORDS + 1)), threshold, slots, among), work, "long")
    survivors = spark.sparkContext.broadcast(_as_bitmap(short.unionByName(longer)))

    def count(batches):
        for lang, words, hashes in _by_language(batches):
            phrases, sizes, times = [None], [0], [int(np.count_nonzero(hashes))]
            for size in range(1, MOST_WORDS + 1):
                starts, found = _runs(lang, hashes, size)
                may = survivors.value(found)
                _, first, counts = np.unique(found[may], return_index=True, return_counts=True)
                phrases += [b" ".join(words[i : i + size]).decode() for i in starts[may][first]]
                sizes += [size] * len(first)
                times += counts.tolist()
            kinds = [pa.string(), pa.string(), pa.int32(), pa.int64()]
            columns = [[lang] * len(times), phrases, sizes, times]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["lang", "phrase", "size", "times"])

    counted = texts.mapInArrow(count, "lang string, phrase string, size int, times long").groupBy("lang", "phrase", "size")
    return stored(counted.agg(F.sum("times").alias("times")).filter((F.col("times") >= threshold) | (F.col("size") == 0)), work, "frequent")


def find_phrases(docs: DataFrame, threshold: int = LEAST_COUNT, most: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The ``most`` strongest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are folded to lower case (A-Z), cut at punctuation and line ends, and then at
    blanks. A phrase has two to ``MOST_WORDS`` words in a row and occurs a >= ``threshold``
    times in the language, which has n words. Cut in two, its sides occur l and r times; its
    score, 1000 a n / (l r) rounded down, is that of the cut that scores lowest. A phrase that
    hardly ever stands outside of a longer one is left out.

    A null language counts as ``und``, a null text as empty; repeated rows all count. An empty
    table gives no rows. Other columns of ``docs`` are not read.
    """
    every = frequent_runs(docs, threshold)
    runs = every.filter("size > 0").select("lang", "phrase", "size", "times")
    total = every.filter("size = 0").select("lang", F.col("times").alias("n"))
    total = stored(total, new_work_dir(docs.sparkSession, "phrases"), "words")  # its size is known: a row per language
    phrases = runs.filter("size > 1").withColumn("words", F.split("phrase", " "))
    # what any longer phrase says about a part of it, one that is a word longer says too
    inner = F.array(F.expr("array_join(slice(words, 1, size - 1), ' ')"), F.expr("array_join(slice(words, 2, size - 1), ' ')"))
    within = phrases.filter("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("times").alias("longer"))
    within = within.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    cuts = phrases.withColumn("cut", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "lang", "phrase", "times", "cut",
        F.expr("array_join(slice(words, 1, cut), ' ')").alias("left"),
        F.expr("array_join(slice(words, cut + 1, size - cut), ' ')").alias("right"),
    )
    side = lambda of, name: runs.select("lang", F.col("phrase").alias(of), F.col("times").alias(name))
    cuts = cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).join(total, "lang")
    exact = lambda name: f"CAST({name} AS DECIMAL(18, 0))"
    score = F.expr(f"(1000 * {exact('times')} * {exact('n')}) DIV ({exact('l')} * {exact('r')})")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "cut", F.col("times").alias("a"), "l", "r", "n")).alias("best")
    )
    lowest = lowest.join(within, ["lang", "phrase"], "left").filter("longer IS NULL OR longer < best.a")
    ranked = lowest.select("lang", "phrase", "best.*", F.pmod(F.xxhash64("phrase"), F.lit(_RANKED_APART)).alias("dealt"))
    for group in ("lang, dealt", "lang"):  # so one task never ranks all phrases of a language
        place = F.expr(f"row_number() OVER (PARTITION BY {group} ORDER BY score DESC, a DESC, phrase)")
        ranked = ranked.withColumn("rank", place).filter(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def run_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return find_phrases(read_documents(spark, tables_dir))
