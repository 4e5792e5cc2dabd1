"""Operators on random small tables against plain versions that compare everything with everything.

All texts, pages and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import corpus_pipeline
from shopfloor.llm import near_dedup, quality_rules, url_filter, warc
from shopfloor.session import new_work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    folded = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    words = WORD.findall(folded)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {i: shingles(text) for i, text in texts.items()}
    component = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return component


def random_documents(dice: random.Random) -> dict[int, str | None]:
    """Families of texts, each member one edit further from the first, in random order."""
    texts: list[str | None] = [None, "", " \n", "Two words", "two WORDS", "É é", "é é"]
    for _ in range(12):
        words = [f"{dice.choice('abcdefgh')}{dice.randrange(300)}" for _ in range(dice.choice((6, 60, 200)))]
        for _ in range(dice.randrange(1, 7)):
            texts.append(dice.choice((" ", "  ", "\n")).join(words))
            words = [*words]
            words[dice.randrange(len(words))] = "Edited"
    dice.shuffle(texts)
    return dict(enumerate(texts))


def test_near_copies(spark):
    texts = random_documents(random.Random(1))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_dedup.find_near_copies(docs, 0.85).collect()
    assert {r.doc_id: r.component_id for r in found} == plain_components(texts)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(text)) for i, text in texts.items()}


def test_quality_counts():
    dice = random.Random(2)
    for _ in range(300):
        text = "".join(dice.choices(["a", "b", "é", "\U0001f600", "#", "|", " ", " ", "\t", "\n", "\r", "\xa0"], k=dice.randrange(60)))
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
        )
        assert quality_rules.measure_text(text.encode())[:5] == expected, repr(text)


def plain_rule(host: str, path: str) -> str | None:
    fits = [
        (len(rule_host + rule_path), rule_host + rule_path) for rule_host, rule_path, _ in url_filter.RULES
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(rule_path)
    ]
    return max(fits)[1] if fits else None


def test_url_parts_and_rules(spark):
    dice = random.Random(3)
    hosts = ["example.com", "WWW.Example.com", "a.www.example.com", "notexample.com", "com", "x.net", "net", "x.org", ""]
    paths = ["", "/", "/en", "/en/", "/en/a?b=/c", "/es/a#b", "/fr/?q", "?/en/", "#/en/", "/EN/"]
    urls = [f"{dice.choice(('http', 'https'))}://{host}{path}" for host in hosts for path in paths]
    urls += [None, "", "example.com/en/", "http:/example.com/en/", "://net/es/", "a://b://net/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    no_outcomes = spark.createDataFrame([], "host string, good boolean")
    for row in url_filter.filter_urls(pages, no_outcomes).collect():
        after = (urls[row.page_id] or "").partition("://")[2]
        host, path = re.match(r"([^/?#]*)([^?#]*)", after).groups()
        assert (row.host, row.path, row.rule) == (host.lower(), path, plain_rule(host.lower(), path)), urls[row.page_id]


def test_archived_records(spark):
    dice = random.Random(4)
    payloads = [None, "", "short", "é" * 499, "é" * 500, "x" * 1000, "y" * 5000]
    pages = {i: dice.choice(payloads) for i in range(80)}
    folder = new_work_dir(spark, "archives")
    rows = [(i, f"http://example.com/{i}", html) for i, html in pages.items()]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    last = {html: i for i, html in pages.items()}
    found = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert found.keys() == pages.keys()
    for i, html in pages.items():
        payload = (html or "").encode()
        refers_to = last[html] if len(payload) >= 1000 and last[html] != i else None
        row = found[i]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == ("response" if refers_to is None else "revisit", refers_to)


def test_pipeline_keeps_one_of_each_group(spark, tmp_path):
    dice = random.Random(5)
    prose = lambda: " ".join("".join(dice.choices("abcdefghij", k=dice.randrange(2, 9))) for _ in range(150))
    texts = [prose() for _ in range(40)]
    texts += [texts[0], texts[0], texts[1] + " more", "too short", "", None]
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {piece.doc_id for piece in pieces}
    assert kept == {1, *range(2, 40), 41}  # of equal texts the last stays, of near copies the first
    for doc_id in kept:
        own = [piece for piece in pieces if piece.doc_id == doc_id]
        assert sum(piece.length for piece in own) == own[0].doc_tokens
