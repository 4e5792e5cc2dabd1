"""Removing passages that were already seen, line by line.

Lines are cut further where a sentence ends, so passages are also found within long lines
and between different neighbours. Every three consecutive pieces with text form a window,
compared without blanks at the ends of pieces. A window that occurs more than once
in the corpus stays where it occurs first: in the document with the smallest id, at the
earliest place. Its later occurrences are removed. Overlapping windows merge, so a long
repeated passage goes as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.tables import join_some, read_documents, stored, whole
from shopfloor.session import new_work_dir

#: Two 64-bit hashes name a row or a window; one alone would meet itself in a large corpus.
_ROW = ["_row_a", "_row_b"]

#: Where texts are cut: after each line, and after a sentence whose last 20 characters hold no
#: other end mark, which spares initials and abbreviations. What stands before a place alone
#: decides, so a passage is cut alike wherever it stands.
_CUT = r"(?<=\n)|(?<=[.!?] )(?<=[^.!?\n]{20}[.!?] )|(?<=[。！？])(?<=[^。！？\n]{20}[。！？])(?!\n)"


def _with_row_name(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({_ROW[0]: F.xxhash64("doc_id", text), _ROW[1]: F.xxhash64(text, F.lit(1), "doc_id")})


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The stretches of lines to remove: row name and ``stretches``, an array of structs
    (first, last) of piece numbers from 0, per document that has any."""
    work = new_work_dir(docs.sparkSession, "line-windows")
    lines = F.expr(f"""
        filter(transform(split(text, r'{_CUT}'), (piece, i) -> struct(i, trim(TRAILING ' \\n' FROM piece) AS line)),
               l -> trim(l.line) != '')""")
    rows = _with_row_name(docs.select("doc_id", "text")).select("doc_id", *_ROW, lines.alias("lines"))
    windows = F.expr("""
        transform(sequence(0, size(lines) - 3), k -> struct(
          xxhash64(lines[k].line, lines[k + 1].line, lines[k + 2].line) AS hash_a,
          xxhash64(lines[k + 2].line, 1, lines[k + 1].line, lines[k].line) AS hash_b,
          lines[k].i AS first, lines[k + 2].i AS last))""")
    windows = rows.filter(F.size("lines") >= 3).select("doc_id", *_ROW, F.explode(windows).alias("w"))
    windows = stored(windows.select("doc_id", *_ROW, "w.*"), work, "windows")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", *_ROW, "first")
    earliest = windows.groupBy("hash_a", "hash_b").agg(F.min(place).alias("earliest"), F.count(F.lit(1)).alias("times"))
    earliest = stored(earliest.filter("times > 1").drop("times"), work, "repeated")
    later = windows.join(earliest, ["hash_a", "hash_b"]).filter(~place.eqNullSafe(F.col("earliest")))
    merged = F.expr("""
        aggregate(array_sort(found), CAST(array() AS array<struct<first:int,last:int>>),
          (done, w) -> IF(size(done) > 0 AND w.first <= element_at(done, -1).last + 1,
            concat(slice(done, 1, size(done) - 1), array(named_struct(
              'first', element_at(done, -1).first, 'last', greatest(element_at(done, -1).last, w.last)))),
            concat(done, array(w))))""".replace("element_at(done, -1)", "get(done, size(done) - 1)"))
    return later.groupBy(*_ROW).agg(F.collect_set(F.struct("first", "last")).alias("found")).select(
        *_ROW, merged.alias("stretches")
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages removed from ``text``, and ``n_removed_lines``.

    Documents with fewer than three pieces of text, and null texts, stay as they are. A line
    of which a part is left isn't counted as removed. Rows
    repeated in full are one document and are cleaned alike; a null id comes after all
    others. An empty table gives no rows. A column n_removed_lines in ``docs`` is replaced.
    """
    work = new_work_dir(docs.sparkSession, "repeated-lines")
    stretches = stored(repeated_lines(docs), work, "stretches")
    # a stretch from within a line to the end of a line leaves the line break
    kept = F.expr(r"""
        aggregate(stretches, named_struct('at', 0, 'parts', CAST(array() AS array<array<string>>)),
          (done, s) -> named_struct('at', s.last + 1, 'parts', concat(done.parts, array(
            slice(_pieces, done.at + 1, s.first - done.at),
            array(IF(s.first > 0 AND NOT endswith(get(_pieces, s.first - 1), '\n') AND endswith(get(_pieces, s.last), '\n'),
                     '\n', ''))))),
          done -> IF(done.at < size(_pieces),
            array_join(concat(flatten(done.parts), slice(_pieces, done.at + 1, size(_pieces))), ''),
            regexp_replace(array_join(flatten(done.parts), ''), r'[ \n]\z', '')))""")
    breaks = lambda text: F.length(text) - F.length(F.translate(text, "\n", ""))
    all_of_it = F.expr("stretches[0].first = 0 AND stretches[0].last = size(_pieces) - 1").cast("int")
    rows = _with_row_name(docs.select(whole(docs), "doc_id", "text"))
    joined = join_some(rows, stretches, _ROW)
    joined = joined.withColumn("_pieces", F.when(F.col("stretches").isNotNull(), F.split("text", _CUT)))
    joined = joined.withColumn("_kept", F.when(F.col("stretches").isNotNull(), kept))
    removed = (breaks("text") - breaks("_kept") + all_of_it).cast("long")
    columns = {"text": F.when(F.col("stretches").isNull(), F.col("text")).otherwise(F.col("_kept"))}
    return joined.select(
        *[columns.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns if c != "n_removed_lines"],
        F.coalesce(removed, F.lit(0).cast("long")).alias("n_removed_lines"),
    )


def run_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return drop_repeated_lines(read_documents(spark, tables_dir)).select("doc_id", "n_removed_lines", "text")
