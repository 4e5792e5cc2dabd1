"""Each operator against a plain version of itself, on small rows that include odd ones.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfloor.llm import bpe, exact_dedup, line_dedup, near_dedup, packing, pii, quality_rules, token_counts, url_filter, warc
from shopfloor.llm.components import smallest_reachable
from shopfloor.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, kept string"
WORDS = [f"w{i}x" for i in range(400)]
BASE = " ".join(WORDS[:200])


def edited(text: str, at: int) -> str:
    words = text.split()
    words[at] = "changed"
    return " ".join(words)


ROWS = [
    (1, BASE, "en", "a", "x"),
    (2, BASE, "en", "a", None),
    (3, edited(BASE, 100), "en", None, "x"),
    (4, edited(edited(BASE, 100), 30), None, "b", "x"),
    (5, None, "en", "a", "x"),
    (6, "", "en", "a", "x"),
    (7, "one two", "de", "b", "x"),
    (7, "one two", "de", "b", "x"),
    (8, "  spaced  out\n\n\t text <|endoftext|> café \U0001f600  ", "en", "a", "x"),
    (9, "z" * 3000, "en", "a", "x"),
    (None, "no id", "en", "a", "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("digest", [None, lambda sha: F.substring(sha, 1, 0)])
def test_exact_copies_even_where_all_digests_collide(docs, digest):
    found = exact_dedup.find_copies(docs, digest).collect()
    groups = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        groups[text or ""].append(doc_id)
    assert len(found) == len(ROWS)
    for text, ids in groups.items():
        sha = hashlib.sha256(text.encode()).hexdigest()
        rows = [r for r in found if r.text_sha256 == sha]
        assert {r.group_size for r in rows} == {len(ids)}
        assert {r.keep_id for r in rows} == {max(ids, key=lambda i: -1 if i is None else i)}
        assert sum(r.kept for r in rows) == 1


def test_filters_keep_all_columns(docs, empty):
    for keep in (exact_dedup.drop_copies, near_dedup.drop_near_copies, quality_rules.drop_poor, pii.sanitise):
        assert keep(docs).schema.names == docs.schema.names
        assert keep(empty).count() == 0
    assert exact_dedup.drop_copies(docs).count() == len({r[1] or "" for r in ROWS})
    assert {r.doc_id for r in quality_rules.drop_poor(docs).collect()} == {1, 2, 3, 4}
    assert {r.doc_id for r in near_dedup.drop_near_copies(docs).collect()} == {1, 5, 6, 7, 8, 9, None}


def test_near_copies(docs):
    found = {r.doc_id: r for r in near_dedup.find_near_copies(docs, 0.9).collect()}
    # one changed word of 200 touches 5 of 196 shingles, two touch 10
    assert [found[i].component_id for i in (1, 2, 3, 4)] == [1, 1, 1, 1]
    assert found[1].n_shingles == 196 and found[7].n_shingles == 1 and found[5].n_shingles == 0
    assert all(found[i].component_id == i for i in (5, 6, 7, 8, 9)) and found[None].component_id is None


def test_near_copies_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BUCKET_BLOCK", 3)
    monkeypatch.setattr(near_dedup, "CLUSTER_BLOCK", 600)
    chain, rows = BASE, []
    for i in range(12):  # neighbours are alike, the ends are not
        rows.append((i, chain))
        chain = edited(edited(chain, 7 + 14 * i), 14 + 14 * i)
    found = near_dedup.find_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 0.85).collect()
    assert {r.component_id for r in found} == {0}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "node_a long, node_b long")
    found = {r.node: r.component for r in smallest_reachable(links, new_work_dir(spark, "chain")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_quality_without_any_sound_document(docs, empty):
    poor = quality_rules.judge(docs.filter("doc_id > 4")).collect()
    assert len(poor) == 6 and all(r.base_failed and not r.kept for r in poor)
    assert quality_rules.judge(empty).count() == 0 and quality_rules.drop_poor(empty).collect() == []


def test_a_large_poor_source_does_not_set_its_own_standard(spark):
    counts = dict.fromkeys(quality_rules.COUNTS, 0) | {"n_words": 100, "word_chars": 500, "n_lines": 9}
    poor = F.expr("source_key = 'big' AND id % 10 < 3")  # made-up measures of texts full of symbols
    rows = spark.range(3000).withColumn("source_key", F.when(F.col("id") < 1000, "big").otherwise("other"))
    rows = rows.select("id", F.lit("en").alias("lang_key"), "source_key", poor.alias("poor"), *[
        (F.when(poor, 60 + F.col("id") % 7).otherwise(F.col("id") % 4) if name == "n_symbols" else F.lit(value)).alias(name)
        for name, value in counts.items()
    ])
    judged = rows.join(quality_rules.fences(rows), ["lang_key", "source_key"])
    assert judged.filter(quality_rules._verdict() == F.col("poor")).count() == 0


def test_quality_measures():
    measured = dict(zip(quality_rules.COUNTS, quality_rules.measure_text("a b c x\né# b c\na b c x".encode())))
    assert measured == {
        "n_words": 11, "word_chars": 12, "n_symbols": 1, "n_dup_lines": 1, "n_repeat_words": 8,
        "n_marks": 1, "n_capitals": 0, "n_lines": 3,
    }


def test_encoding_matches_the_library(docs, empty, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    found = {(r.doc_id, r.n_tokens, bytes(r.ids), r.decoded.decode()) for r in bpe.encode_texts(docs, tokenizer).collect()}
    expected = set()
    for doc_id, text, *_ in ROWS:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.add((doc_id, len(ids), np.array(ids, "<u4").tobytes(), text or ""))
    assert found == expected
    assert bpe.encode_texts(empty, tokenizer).count() == 0


def test_packing_places_every_token_once(docs, empty, tokenizer):
    whole = {(r.doc_id, bytes(r.ids) + (1).to_bytes(4, "little")) for r in bpe.encode_texts(docs, tokenizer).collect()}
    pieces = packing.pack_documents(docs.dropDuplicates(["doc_id"]), tokenizer, 64).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        texts[p.doc_id].append((p.start, bytes(p.ids)))
    assert {(i, b"".join(ids for _, ids in sorted(parts))) for i, parts in texts.items()} == whole
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(sequences) == -(-sum(p.length for p in pieces) // 64)
    assert packing.pack_documents(empty, tokenizer).count() == 0


def test_unigram_counts_match_trying_every_segmentation(docs, tokenizer):
    scores = {b"a": -3.0, b"b": -3.5, b"c": -4.0, b"ab": -5.0, b"bc": -4.5, b"abc": -9.5, b"ca": -7.0}

    def best(word: bytes) -> tuple[float, int]:
        options = [
            (scores[word[:n]] + rest[0], rest[1] - 1)
            for n in range(1, len(word) + 1) if word[:n] in scores for rest in [best(word[n:])]
        ]
        return max(options) if word else (0.0, 0)

    words = [b"a", b"abc", b"abca", b"abcab", b"bca", b"cacabb", b"abcabcab"]
    assert token_counts.count_pieces(words, scores) == {w: -best(w)[1] for w in words}
    counted = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, tokenizer).collect()}
    assert counted[5] == counted[6] == 0 and counted[1] == counted[2] > 200


def test_repeated_lines(spark):
    rows = [
        (1, "a\nb\nc\nd\nown"), (2, "first\na\n\nb\nc\nd\nlast"), (3, "a\nb"), (4, None),
        (5, "x\nx\nx\nx\nx"), (6, "q\nr\ns"), (6, "q\nr\ns"),
    ]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = {r.doc_id: (r.text, r.n_removed_lines) for r in found}
    assert len(found) == len(rows)
    assert texts == {
        1: (rows[0][1], 0), 2: ("first\nlast", 5), 3: ("a\nb", 0), 4: (None, 0), 5: ("x", 4), 6: ("q\nr\ns", 0),
    }


def test_passages_repeated_within_lines(spark):
    passage = "The first sentence is long enough. Here J. R. R. Smith walks to the harbour. And then the boats go out again."
    rows = [
        (1, f"An opening that nobody else has. {passage} It ends in its own way."), (2, f"Other words come before it here. {passage}\nlast"),
        (3, passage), (4, f"Once more, but after another start. {passage}"), (5, "By J. R. R. Smith"), (6, "For J. R. R. Smith"),
    ]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in found} == {
        1: (rows[0][1], 0), 2: ("Other words come before it here. \nlast", 0), 3: ("", 1),
        4: ("Once more, but after another start.", 0), 5: (rows[4][1], 0), 6: (rows[5][1], 0),
    }


def test_personal_data_is_found_and_replaced(spark):
    text = "\U0001f600 mail a.b@c-d.example.org, 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111, call +1 (499) 555-0100."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "1" * 5000)], "doc_id long, text string")
    spans = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.spans] for r in pii.find_personal_data(docs).collect()}
    assert spans == {
        1: [("email", "a.b@c-d.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (499) 555-0100")],
        2: [], 3: [],
    }
    clean = {r.doc_id: r.text for r in pii.sanitise(docs).collect()}
    assert clean[1] == "\U0001f600 mail [EMAIL], [IP] or 10.0.0.256, card [CARD], call [PHONE]."
    assert clean[2] is None and clean[3] == "1" * 5000


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """What the patterns say, read literally."""
    digits = lambda match: re.sub(r"[^0-9]", "", match)

    def luhn(number: str) -> bool:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    found = [
        (m.start(), number, m.end(), kind)
        for number, (kind, (pattern, valid)) in enumerate(kinds.items())
        for m in re.finditer(pattern, text) if valid(m.group())
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_personal_data_in_random_texts(spark):
    pick = np.random.default_rng(5)
    parts = ["1", "2", "0", "25", "7", "10.0.0.7", "1.2.3.", "4111 1111 1111 1111", "378282246310005", ".", ".", "-", " ", "+", "+1 ", "@", "a", "b@c.d", "_", "(", ")", "é"]
    texts = {i: "".join(pick.choice(parts, pick.integers(1, 60))) for i in range(3000)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end, s.kind) for s in r.base_spans] for r in pii.find_personal_data(docs).collect()}
    expected = {i: plain_spans(text) for i, text in texts.items()}
    assert found == expected
    assert {kind for spans in expected.values() for *_, kind in spans} == {"email", "ip", "card", "phone"}


def test_terms_that_reveal_someone_are_removed(spark):
    topics = ["apples", "bridges", "clouds", "dancing", "engines", "forests", "gardens", "harbours"]
    beside = [(i, f"Quixley writes from q@mail.example.org about {topic}") for i, topic in enumerate(topics)]
    rows = [*beside, (20, "yesterday Quixley was here"), (21, "nobody writes from anywhere")] + [
        (30 + i, f"others writes from about {i}") for i in range(30)
    ]
    clean = {r.doc_id: r.text for r in pii.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[20] == "yesterday  was here" and clean[21] == rows[9][1]


def test_terms_seen_beside_one_value_reveal_at_any_count(spark):
    common = "and this is what others write about it, as they do on most days and in most places"
    rows = [(10 + i, f"{common} {i}") for i in range(9)] + [
        (1, "as others write, Ng is q@mail.example.org and this is it"), (2, "about Ng 2"),
        (3, "this is Quixley, others write, +1 (499) 555-0100"), (4, "this is Quixley, as others do, +1 (499) 555-0100"),
        (5, "it is Quixley"), (6, "overlong" + " and" * 14 + " r@mail.example.org"), (7, "ong"),
    ]
    clean = {r.doc_id: r.text for r in pii.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[1] == "as others write, [TERM] is [EMAIL] and this is it" and clean[2] == "about [TERM] 2"
    assert clean[3] == "this is [TERM], others write, [PHONE]" and clean[5] == "it is [TERM]"
    # the rest of a word that is cut where the surroundings end is no word
    assert clean[7] == "ong" and clean[10] == f"{common} 0"


def test_copies_do_not_hide_a_revealing_term(spark):
    beside = [(i, f"Quixley writes from q@mail.example.org about topic {i}") for i in range(6)]
    rows = [*beside, *[(100 + i, beside[0][1]) for i in range(40)], (20, "yesterday Quixley was here")] + [
        (30 + i, f"others writes from about topic {i}") for i in range(30)
    ]
    clean = {r.doc_id: r.text for r in pii.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[20] == "yesterday  was here"
    assert clean[100] == clean[0] == " writes from [EMAIL] about topic 0"


def test_archives_round_trip_and_are_the_same_each_time(spark):
    long = "<p>" + "text " * 300
    rows = [
        (1, "http://a.example/é x", long), (2, None, long), (3, "http://b.example/", long), (4, "u", "short"),
        (5, "u", "short"), (6, "u", None), (None, "u", long), (3, "http://b.example/", long),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    sizes = []
    for _ in range(2):
        folder = new_work_dir(spark, "archives")
        manifest = warc.write_archives(pages, folder, file_bytes=700)
        sizes.append(sorted((r.file, r.records, r.bytes, r.first_key) for r in manifest.collect()))
        found = warc.read_archives(spark, folder).collect()
        assert len(found) == len(rows)
        assert [(r.page_id, r.refers_to) for r in found if r.record_type == "response" and r.payload_bytes > 999] == [(3, None)]
        assert sorted((r.page_id or 0, r.refers_to) for r in found if r.record_type == "revisit") == [(0, 3), (1, 3), (2, 3), (3, 3)]
        assert {bytes(r.payload) for r in found if r.payload is not None} == {long.encode(), b"short", b""}
    assert sizes[0] == sizes[1] and len(sizes[0]) > 1


def test_url_rules_and_reputation(spark):
    urls = {
        1: "https://WWW.Example.com/en/1", 2: "http://m.example.com/en/", 3: "http://x.net/es/?a", 4: "http://x.net/en/#top",
        5: None, 6: "no host", 7: "http://bad.org/x", 8: "http://notexample.com/en/", 9: "http://new.org?q=/",
    }
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    labelled = [("bad.org", False)] * 60 + [("good.org", True)] * 60 + [("x.net", True)] * 5 + [(None, True), ("x.net", None)]
    found = {r.page_id: r for r in url_filter.filter_urls(pages, spark.createDataFrame(labelled, "host string, good boolean")).collect()}
    assert {i: (r.rule, r.verdict) for i, r in found.items()} == {
        1: ("www.example.com/en/", "allow"), 2: ("example.com/en/", "block"), 3: ("net/es/", "block"), 4: (None, "allow"),
        5: (None, "allow"), 6: (None, "allow"), 7: (None, "block"), 8: ("com/", "allow"), 9: (None, "allow"),
    }
    assert (found[5].host, found[5].path, found[9].host, found[9].path) == ("", "", "new.org", "")
    nothing = spark.createDataFrame([], "host string, good boolean")
    assert url_filter.filter_urls(pages, nothing).count() == len(urls)


#: Names that operators use for columns of their own.
CLASHING = ["doc", "_stored_in", "_stored_at", "_likely", "_part", "_place", "_bitmap", "stretches", "keep", "digest",
            "_pieces", "_kept", "lang_key", "source_key", "spans", "_found", "_row_a", "set_key", "component", "n_words"]


def test_columns_of_any_name_pass_through(spark, tmp_path):
    rows = [(i, t, "en", "a", *[f"{c}{i}" for c in CLASHING]) for i, (_, t, *_) in enumerate(ROWS)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {' string, '.join(CLASHING)} string")
    docs.write.parquet(str(tmp_path / "docs"))
    for table in (docs, spark.read.parquet(str(tmp_path / "docs"))):
        for operator in (
            exact_dedup.drop_copies, near_dedup.drop_near_copies, quality_rules.drop_poor, pii.sanitise, line_dedup.drop_repeated_lines,
        ):
            out = operator(table)
            assert out.columns[: len(docs.columns)] == docs.columns
            found = out.collect()
            assert found or operator is quality_rules.drop_poor
            for row in found:
                assert [row[c] for c in CLASHING] == [f"{c}{row.doc_id}" for c in CLASHING]


def test_rows_that_share_a_place_in_a_file_stay_apart(spark, tmp_path):
    spark.createDataFrame([(1, "a b|c d|a b"), (2, "c d|e f|x@y.org")], "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))
    passages = stored.select("doc_id", F.explode(F.split("text", r"\|")).alias("text"))
    joined = stored.join(passages.withColumnRenamed("text", "passage"), "doc_id").select("doc_id", F.col("passage").alias("text"))
    for docs in (passages, joined):
        assert sorted(r.text for r in exact_dedup.drop_copies(docs).collect()) == ["a b", "c d", "e f", "x@y.org"]
        assert exact_dedup.find_copies(docs).count() == 6
        assert sorted(r.text for r in pii.sanitise(docs).collect()) == ["[EMAIL]", "a b", "a b", "c d", "c d", "e f"]
