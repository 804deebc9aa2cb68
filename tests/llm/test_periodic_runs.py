"""Periodic runs against a plain search at every distance (texts made up for the tests)."""

import hashlib
import random

from larder.llm import periodic_runs

SCHEMA = "doc_id long, text string, runs int, collapsed string"


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_words(r):
    words = []
    for _ in range(r.randint(0, 6)):
        unit = [str(r.randrange(r.choice([2, 3, 50]))) for _ in range(r.randint(1, r.choice([3, 20, 90])))]
        words += (unit * 8)[: int(len(unit) * r.uniform(1, 8))]
        if words and r.random() < 0.3:
            words += words[-r.randint(1, 80) :] * r.randint(1, 6)
    return words


def test_runs_equal_a_plain_search():
    r = random.Random(3)
    for _ in range(25):
        texts = [made_up_words(r) for _ in range(20)]
        results = periodic_runs.runs_of_texts([" ".join(words).encode() for words in texts])
        for words, (runs, collapsed) in zip(texts, results):
            expected = plain_runs(words)
            assert [tuple(run) for run in runs.tolist()] == expected
            assert collapsed.decode() == plain_collapsed(words, expected)


def test_long_runs_of_every_scale():
    for period in (1, 7, 8, 15, 16, 100, 1023, 1024, 6000):
        words = [f"a{i}" for i in range(5)] + [f"w{i}" for i in range(period)] * 4 + ["end"]
        ((runs, _),) = periodic_runs.runs_of_texts([" ".join(words).encode()])
        assert runs.tolist() == ([[5, 4 * period, period]] if period > 1 else [])


def test_missing_short_and_repeated_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (4, "one"), (None, "a b " * 5), (6, "a b\n" * 5 + "c")]
    docs = spark.createDataFrame([(*row, 0, "") for row in rows], SCHEMA)
    found = {(r.doc_id, r.text): r for r in periodic_runs.with_periodic_runs(docs).collect()}
    assert found[4, "one"].collapsed == "one" and found[1, None].collapsed == found[3, " \n\t"].collapsed == ""
    assert [tuple(run) for run in found[None, "a b " * 5].runs] == [(0, 10, 2)]
    assert found[6, "a b\n" * 5 + "c"].collapsed == "a b c"
    assert periodic_runs.with_periodic_runs(docs).count() == len(rows)
    assert periodic_runs.with_periodic_runs(docs.limit(0)).count() == 0


def test_digests_of_runs_and_words(spark):
    words = "x x x x x x y z z z z z z v".split()  # two runs of the same length
    docs = spark.createDataFrame([(1, " ".join(words)), (2, "no run")], "doc_id long, text string")
    one, two = periodic_runs.run_digests(docs).orderBy("doc_id").collect()
    assert one[:6] == (1, 2, 0, 6, 1, 6000)
    assert one.runs_sha256 == hashlib.sha256(b"0,6,1\n7,6,1\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"x y z v").hexdigest()
    assert two[:6] == (2, 0, None, None, None, None)
    assert two.runs_sha256 == hashlib.sha256(b"").hexdigest()
