"""Finding personal data, and the terms that give it away, and writing texts without either.

Patterns find addresses and numbers. A corpus-wide pass then asks which words reveal them:
for a word that stands beside an address or number, -log2 of the share of its uses that do
so is what remains uncertain, in bits, about who is meant once the word is read. Shares are
smoothed: each value that the word stands beside, and none, counts as seen once more, so few
uses prove less than many. Words that leave at most ``REMOVE_BITS`` are removed wherever
they occur, and words that leave at most ``GENERALISE_BITS`` are replaced by a general mark.

Everything runs as Spark SQL expressions. Offsets count code points; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.tables import FILE, ROW, join_some, located, mark_likely, read_documents, stored, without
from shopfloor.session import new_work_dir

_PART = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

#: Kind, the character without which a text holds none, pattern, and what a match {m} must
#: also fulfil. Loops are possessive and runs are entered at their start or where the last
#: match ended, so long runs take linear time.
KINDS = [
    ("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "{m} IS NOT NULL"),
    ("ip", ".", r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}", rf"{{m}} RLIKE r'^{_PART}(?:\.{_PART}){{{{3}}}}$'"),
    ("card", "", r"[0-9](?:[\x20-]?[0-9]){13,}+",
     "length(translate({m}, ' -', '')) <= 19 AND luhn_check(translate({m}, ' -', ''))"),
    ("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", "length(translate({m}, '+ ().-', '')) BETWEEN 10 AND 15"),
]
TERM = r"\p{L}++"

#: Code points on each side of a protected value in which whole words count as standing beside it.
CONTEXT = 60
REMOVE_BITS = 0.5
GENERALISE_BITS = 1.0

_SPANS = "array<struct<start:int,kind_no:int,end:int,kind:string>>"

#: Steps whose results are gathered before they join the others, and code points in a block of
#: text. Adding to one long array at each step, or counting to a place from the start of a long
#: text, would take quadratic time.
_STEPS, _BLOCK = 256, 4096


def _walk(count: str, at: str, parts: str, kind: str, result: str) -> str:
    """Go through i = 0 to ``count`` - 1 with a position ``seen.at``, which ``at`` moves on.
    ``result`` is made of the last position, ``done.at``, and all arrays ``parts`` (of type
    ``kind``) in ``flatten(done.parts)``."""
    return f"""
        aggregate(
          sequence(0, ({count} - 1) DIV {_STEPS}),
          named_struct('at', 0, 'parts', CAST(array() AS array<{kind}>)),
          (done, group) -> aggregate(
            sequence(group * {_STEPS}, least(group * {_STEPS} + {_STEPS}, {count}) - 1),
            named_struct('at', done.at, 'parts', CAST(array() AS {kind})),
            (seen, i) -> named_struct('at', {at}, 'parts', concat(seen.parts, {parts})),
            seen -> named_struct('at', seen.at, 'parts', concat(done.parts, array(seen.parts)))),
          done -> {result})"""


def _with_blocks(text: str, result: str) -> str:
    """``result``, in which ``blocks`` are the blocks of ``text``, cut once."""
    return f"transform(array(regexp_extract_all({text}, r'(?s).{{1,{_BLOCK}}}', 0)), blocks -> {result})[0]"


def _cut(start: str, length: str) -> str:
    """So many code points from ``start`` on, counted from 0, of the text in ``blocks``."""
    inside = f"({start}) % {_BLOCK}"
    held = f"slice(blocks, CAST(({start}) DIV {_BLOCK} AS INT) + 1, CAST(({inside} + {length}) DIV {_BLOCK} AS INT) + 1)"
    return f"substring(array_join({held}, ''), {inside} + 1, {length})"


def _with_spans(rows: DataFrame, pattern: str, kind_no: int, kind: str, valid: str, where: str) -> DataFrame:
    """Add the spans of one kind to the array column ``spans``: leftmost matches that don't
    overlap, without those that fail ``valid``, which aren't tried again. Only texts of rows
    for which ``where`` holds are searched."""
    cut = rows.withColumn("_found", F.when(F.expr(where), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))))
    cut = cut.withColumn("_between", F.when(F.size("_found") > 0, F.split("text", pattern, -1)))
    start = "seen.at + length(_between[i])"
    span = f"named_struct('start', {start}, 'kind_no', {kind_no}, 'end', {start} + length(_found[i]), 'kind', '{kind}')"
    parts = f"IF({valid.format(m='_found[i]')}, array({span}), CAST(array() AS {_SPANS}))"
    spans = F.expr(_walk("size(_found)", f"{start} + length(_found[i])", parts, _SPANS, "flatten(done.parts)"))
    found = F.when(F.size("_found") > 0, F.concat("spans", spans)).otherwise(F.col("spans"))
    return cut.withColumn("spans", found).drop("_found", "_between")


def with_base_spans(rows: DataFrame) -> DataFrame:
    """``rows`` (with a text that isn't null) and ``spans``: what the patterns find."""
    rows = rows.withColumn("spans", F.expr(f"CAST(array() AS {_SPANS})"))
    for number, (kind, needed, pattern, valid) in enumerate(KINDS):
        rows = _with_spans(rows, pattern, number, kind, valid, f"contains(text, '{needed}')")
    return rows.withColumn("spans", F.array_sort("spans"))


def _copies(rows: DataFrame, work: str) -> DataFrame:
    """The places of all rows whose text another row holds too, but for one row per text."""
    hashes = [F.xxhash64("text").alias("hash_a"), F.xxhash64(F.lit(1), "text").alias("hash_b")]
    hashed = stored(rows.select(FILE, ROW, *hashes), work, "hashes")
    place = F.struct(FILE, ROW)
    first = hashed.groupBy("hash_a", "hash_b").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times"))
    first = stored(first.filter("times > 1").drop("times"), work, "repeated")
    return stored(hashed.join(first, ["hash_a", "hash_b"]).filter(place != F.col("first")).select(FILE, ROW), work, "copies")


def revealing_terms(found: DataFrame, texts: DataFrame) -> DataFrame:
    """(term, bits): the words after which at most ``GENERALISE_BITS`` remain uncertain.

    ``found`` has, per document, the protected values with the words around them; ``texts``
    is the whole corpus. Both uses of a word and those beside a value are counted in
    different texts, so copies change neither.
    """
    work = new_work_dir(texts.sparkSession, "terms")
    copies = _copies(texts, work)
    mentions = found.filter(F.size("mentions") > 0).join(copies, [FILE, ROW], "left_anti")
    mentions = mentions.select(FILE, ROW, F.explode("mentions").alias("m")).select(FILE, ROW, "m.value", "m.words")
    beside = mentions.withColumn("term", F.explode("words")).drop("words").distinct().groupBy("term", "value").agg(
        F.count(F.lit(1)).alias("together")
    )
    beside = beside.groupBy("term").agg(F.max("together").alias("together"), F.count(F.lit(1)).alias("n_values"))
    beside = stored(beside, work, "beside")
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))
    uses = without(texts, copies, [FILE, ROW]).select(F.explode(words).alias("term"))
    uses = uses.groupBy("term").agg(F.count(F.lit(1)).alias("uses"))
    bits = F.log2((F.col("uses") + F.col("n_values") + 1) / (F.col("together") + 1))
    return beside.join(uses, "term").select("term", bits.alias("bits")).filter(F.col("bits") <= GENERALISE_BITS)


def _analyse(rows: DataFrame, work: str) -> tuple[DataFrame, DataFrame | None]:
    """The base spans of each stored row, and the revealing terms in each row that has any."""
    # the text with blanks for protected values, whose parts are no words beside another value
    before = "greatest(spans[i].start - seen.at, 0)"
    blank = "repeat(' ', greatest(spans[i].end - greatest(spans[i].start, seen.at), 0))"
    bare = F.expr(_with_blocks("text", _walk(
        "size(spans)", "greatest(seen.at, spans[i].end)", f"array({_cut('seen.at', before)}, {blank})", "array<string>",
        "concat(array_join(flatten(done.parts), ''), substring(text, done.at + 1))",
    )))
    # one code point more on each side, or a blank, shows whether the outermost word is cut
    left = _cut(f"greatest(s.start - {CONTEXT}, 0)", f"least(s.start, {CONTEXT}) + 1")
    right = _cut("s.end + 1", f"{CONTEXT} + 1")
    words = rf"concat(regexp_replace({left}, r'^\p{{L}}++', ''), ' ', regexp_replace({right}, r'\p{{L}}+\z', ''))"
    value = _cut("s.start", "s.end - s.start")
    values = F.expr(_with_blocks("text", f"transform(spans, s -> lower({value}))"))
    around = F.expr(_with_blocks("concat(' ', _bare, ' ')", f"""
        zip_with(spans, _values, (s, value) -> named_struct(
          'value', value, 'words', array_distinct(regexp_extract_all(lower({words}), r'{TERM}', 0))))"""))
    some = F.size("spans") > 0
    found = with_base_spans(rows).withColumns({"_bare": F.when(some, bare), "_values": F.when(some, values)})
    mentions = F.when(some, around).alias("mentions")
    found = stored(found.select("doc_id", FILE, ROW, "spans", mentions), work, "spans")
    terms = stored(revealing_terms(found, rows), work, "revealing")
    if terms.isEmpty():
        return found, None
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))
    uses = mark_likely(rows.select(FILE, ROW, F.explode(words).alias("term")), ["term"], terms, "_likely")
    holding = uses.filter("_likely").join(terms, "term").groupBy(FILE, ROW).agg(
        F.collect_list(F.when(F.col("bits") <= REMOVE_BITS, F.col("term"))).alias("removed"),
        F.collect_list(F.when(F.col("bits") > REMOVE_BITS, F.col("term"))).alias("generalised"),
    )
    return found, stored(holding, work, "holding")


def _with_term_spans(rows: DataFrame) -> DataFrame:
    for number, (kind, terms) in enumerate((("removed", "removed"), ("term", "generalised")), len(KINDS)):
        rows = _with_spans(rows, r"\p{L}++", number, kind, f"array_contains({terms}, lower({{m}}))", f"size({terms}) > 0")
    return rows.withColumn("spans", F.array_sort("spans"))


def _texts(placed: DataFrame) -> DataFrame:
    return placed.select("doc.doc_id", F.coalesce("doc.text", F.lit("")).alias("text"), FILE, ROW)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, base_spans and spans, arrays of (start, kind_no, end, kind).

    base_spans come from the patterns; spans also hold revealing terms, as kinds ``removed``
    and ``term``. Both are sorted by start, then kind. Null and empty texts have none;
    repeated rows are analysed alike; an empty table gives no rows.
    """
    work = new_work_dir(docs.sparkSession, "personal-data")
    rows = _texts(located(docs, work))
    found, holding = _analyse(rows, work)
    found = found.select("doc_id", FILE, ROW, F.col("spans").alias("base_spans"))
    if holding is None:
        return found.select("doc_id", "base_spans", F.col("base_spans").alias("spans"))
    more = mark_likely(rows, [FILE, ROW], holding, "_likely").filter("_likely").drop("_likely")
    more = more.join(holding, [FILE, ROW]).withColumn("spans", F.expr(f"CAST(array() AS {_SPANS})"))
    more = _with_term_spans(more).select(FILE, ROW, F.col("spans").alias("more"))
    joined = found.join(more, [FILE, ROW], "left")
    every = F.when(F.col("more").isNull(), F.col("base_spans")).otherwise(F.array_sort(F.concat("base_spans", "more")))
    return joined.select("doc_id", "base_spans", every.alias("spans"))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, as in ``[EMAIL]``, and
    revealing terms replaced by ``[TERM]`` or removed; all other columns as they were."""
    work = new_work_dir(docs.sparkSession, "personal-data")
    placed = located(docs, work)
    _, holding = _analyse(_texts(placed), work)
    rows = placed.select("doc", F.coalesce("doc.text", F.lit("")).alias("text"), FILE, ROW)
    if holding is not None:
        rows = join_some(rows, holding, [FILE, ROW])
    rows = with_base_spans(rows)
    if holding is not None:
        rows = _with_term_spans(rows)
    mark = "IF(spans[i].kind = 'removed', '', concat('[', upper(spans[i].kind), ']'))"
    parts = f"array({_cut('seen.at', 'spans[i].start - seen.at')}, {mark})"
    rebuilt = F.expr(_with_blocks("text", _walk(
        "size(spans)", "greatest(seen.at, spans[i].end)",
        f"IF(spans[i].start >= seen.at, {parts}, CAST(array() AS array<string>))", "array<string>",
        "concat(array_join(flatten(done.parts), ''), substring(text, done.at + 1))",
    )))
    clean = F.when(F.size("spans") > 0, rebuilt).otherwise(F.col("doc.text"))
    return rows.select(*[clean.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with counts of what was found and the places of it."""
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(read_documents(spark, tables_dir)).select(
        "doc_id",
        *[count(kind) for kind, *_ in KINDS],
        F.sha2(joined("base_spans"), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )
