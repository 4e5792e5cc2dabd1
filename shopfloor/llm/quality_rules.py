"""Quality rules whose cutoffs follow the corpus.

A document fails at once when it has too few words or mostly repeats itself. What is left
is held against its own kind: per language and source, mergeable quantile sketches (KLL)
describe how documents usually measure, and a document is rejected where a measure lies
far outside of that. The range of a source is blended with that of its language, and the
range of a language with that of the whole corpus: the more documents a group has, the more
its own range counts. However many a source has, its fences lie at most ``MOST_BEYOND`` usual
spreads outside of its language's, so a source full of junk doesn't set its own standard.
Languages differ by nature (in word length, say) and have no such bound.

A cutoff is a fence, not a share: it lies several times the usual spread beyond the usual
range, so a source of good documents loses none.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.shipping import ship_by_value
from shopfloor.llm.tables import FILE, ROW, bound_batches, located, read_documents, stored, without
from shopfloor.llm.words import hash_windows, hash_words
from shopfloor.session import new_work_dir

ship_by_value(__name__)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Documents with which a group's own range counts as much as the wider one.
EVEN_GROUP = 300
#: How many usual spreads of its language a source's fence may lie outside of the language's.
MOST_BEYOND = 0.5
#: How many times the usual spread a measure may lie beyond the usual range.
REACH = 3.0

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals", "n_lines"]
MEASURES = "_quality_measures"

#: What is compared with the fences: the measure, and the least spread a group is taken to
#: have, so that groups in which a measure hardly varies don't reject its first variation.
RATES = {
    "word_length": ("word_chars / greatest(n_words, 1)", 1.0),
    "symbol_rate": ("n_symbols / greatest(n_words, 1)", 0.05),
    "mark_rate": ("n_marks / greatest(n_words, 1)", 0.15),
    "capital_rate": ("n_capitals / greatest(word_chars, 1)", 0.05),
    "dup_line_rate": ("n_dup_lines / greatest(n_lines, 1)", 0.2),
    "repeat_rate": ("n_repeat_words / greatest(n_words, 1)", 0.15),
}


def measure_text(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text in UTF-8."""
    words = text.split()
    in_words = sum(map(len, words))
    characters = np.frombuffer(text, np.uint8)
    continued = int(np.count_nonzero((characters & 0xC0) == 0x80))
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = hash_windows(hash_words(words), 3)
    repeated = 0
    if len(windows):
        _, index, counts = np.unique(windows, return_inverse=True, return_counts=True)
        again = counts[index] > 1
        if again.any():
            covered = np.zeros(len(words), bool)
            for i in range(3):
                covered[i : i + len(again)] |= again
            repeated = int(np.count_nonzero(covered))
    without = lambda marks: len(text) - len(text.translate(None, marks))
    return (
        len(words), in_words - continued, without(SYMBOLS), len(lines) - len(set(lines)), repeated,
        without(PUNCTUATION), without(CAPITALS), len(lines),
    )


def with_measures(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (by default all) and a struct column ``MEASURES`` with
    the counts of each text; a null text counts as empty."""
    bound_batches(docs.sparkSession)
    keep = docs.columns if keep is None else keep
    text_at, kept_at = docs.columns.index("text"), [docs.columns.index(name) for name in keep]
    added = T.StructType([T.StructField(name, T.LongType()) for name in COUNTS])
    schema = T.StructType([*[docs.schema.fields[i] for i in kept_at], T.StructField(MEASURES, added)])
    kind = pa.struct([(name, pa.int64()) for name in COUNTS])

    def measure(batches):
        for batch in batches:
            texts = batch.column(text_at).cast(pa.binary()).to_pylist()
            rows = [dict(zip(COUNTS, measure_text(t or b""))) for t in texts]
            columns = [*[batch.column(i) for i in kept_at], pa.array(rows, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, MEASURES])

    return docs.mapInArrow(measure, schema)


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def _usual_range(sketch: str, least: float) -> Column:
    """The fences of one group, and the spreads they are set by."""
    q = lambda rank: F.kll_sketch_get_quantile_double(sketch, F.lit(rank))
    below, above = F.greatest(q(0.5) - q(0.25), F.lit(least)), F.greatest(q(0.75) - q(0.5), F.lit(least))
    return F.struct(
        (q(0.25) - REACH * below).alias("low"), (q(0.75) + REACH * above).alias("high"),
        below.alias("below"), above.alias("above"),
    ).alias(sketch)


def _blended(own: str, n: str, wider: str, beyond: float = math.inf) -> Column:
    """The ranges ``own`` of a group of ``n`` documents, drawn towards the ranges ``wider`` and
    at most ``beyond`` spreads outside of them."""
    weight = F.col(n) / (F.col(n) + EVEN_GROUP)
    ranges = []
    for name in RATES:
        of = lambda group, part: F.col(f"{group}.{name}.{part}")
        mixed = lambda part: weight * of(own, part) + (1 - weight) * of(wider, part)
        ranges.append(F.struct(
            F.greatest(mixed("low"), of(wider, "low") - beyond * of(wider, "below")).alias("low"),
            F.least(mixed("high"), of(wider, "high") + beyond * of(wider, "above")).alias("high"),
            mixed("below").alias("below"), mixed("above").alias("above"),
        ).alias(name))
    return F.when(F.col(n) > 0, F.struct(*ranges)).otherwise(F.col(wider))


def fences(measured: DataFrame) -> DataFrame:
    """The allowed range of every measure for each lang_key and source_key.

    ``measured`` has the counts and both keys. One row per pair, each measure of ``RATES``
    a struct (low, high). Only documents that pass the base rules are described.
    """
    names = list(RATES)
    sketches = measured.filter(~base_failed()).groupBy("lang_key", "source_key").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(F.expr(rate)).alias(name) for name, (rate, _) in RATES.items()]
    )
    sketches = stored(sketches, new_work_dir(measured.sparkSession, "quality-sketches"), "sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in names]]
    # without any sound document there is nothing to ask the sketches
    ranges = F.when(F.col("n") > 0, F.struct(*[_usual_range(name, RATES[name][1]) for name in names]))
    everywhere = sketches.agg(*merged).select(ranges.alias("of_all"))
    of_languages = sketches.groupBy("lang_key").agg(*merged).select("lang_key", F.col("n").alias("n_lang"), ranges.alias("own_lang"))
    of_sources = sketches.select("lang_key", "source_key", F.col("n").alias("n_source"), ranges.alias("own_source"))
    found = (
        measured.select("lang_key", "source_key").distinct()
        .join(of_sources, ["lang_key", "source_key"], "left")
        .join(of_languages, "lang_key", "left")
        .crossJoin(F.broadcast(everywhere))  # one row
    )
    found = found.withColumn("of_lang", _blended("own_lang", "n_lang", "of_all"))
    found = found.select("lang_key", "source_key", _blended("own_source", "n_source", "of_lang", MOST_BEYOND).alias("ranges"))
    return found.select("lang_key", "source_key", "ranges.*")


def _keys(of: str = "") -> list[Column]:
    return [F.coalesce(F.col(f"{of}{c}"), F.lit("")).alias(f"{c}_key") for c in ("lang", "source")]


def _verdict() -> Column:
    """True where no measure lies outside of its fence; without any sound document there is none."""
    inside = F.lit(True)
    for name, (rate, _) in RATES.items():
        inside = inside & F.coalesce(F.expr(rate).between(F.col(f"{name}.low"), F.col(f"{name}.high")), F.lit(True))
    return ~base_failed() & inside


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the counts, base_failed and kept.

    A null text counts as empty and fails, a null language or source counts as an empty one,
    repeated rows are judged alike, and an empty table gives no rows.
    """
    work = new_work_dir(docs.sparkSession, "quality")
    rows = with_measures(docs.select("doc_id", *_keys(), "text"), ["doc_id", "lang_key", "source_key"])
    rows = stored(rows.select("doc_id", "lang_key", "source_key", f"{MEASURES}.*"), work, "measures")
    limits = stored(fences(rows), work, "fences")
    return rows.join(limits, ["lang_key", "source_key"]).select(
        "doc_id", *COUNTS, base_failed().alias("base_failed"), _verdict().alias("kept")
    )


def drop_poor(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``judge`` rejects, all columns as they were."""
    work = new_work_dir(docs.sparkSession, "quality")
    placed = located(docs, work)
    names = ["lang_key", "source_key", FILE, ROW]
    rows = with_measures(placed.select(*_keys("doc."), "doc.text", FILE, ROW), names)
    rows = stored(rows.select(*names, f"{MEASURES}.*"), work, "measures")
    judged = rows.join(stored(fences(rows), work, "fences"), ["lang_key", "source_key"])
    rejected = stored(judged.filter(~_verdict()).select(FILE, ROW), work, "rejected")
    return without(placed, rejected, [FILE, ROW]).select("doc.*")


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its measures and whether the rules keep it."""
    return judge(read_documents(spark, tables_dir))
