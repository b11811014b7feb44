"""Periodic runs against every period of every stretch.  All texts are made up for the tests."""

import hashlib
import random
from fractions import Fraction

import pytest

from dalens.llm import jobs, repeats


def runs_by_definition(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            if words[at] != words[at - period]:
                at += 1
                continue
            first = at
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            run = words[first - period : at]
            smaller = any(run[q:] == run[:-q] for q in range(1, period))
            if len(run) >= max(6, 4 * period) and not smaller:
                found.append((first - period, len(run), period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    found = [None, "", " \t\n", "one", "A a A a A a A a", "a " * 5, "a " * 6, "é\x1c é\x1c " * 4, "x y z " * 4000]
    for _ in range(500):
        letters = "abcdefgh"[: rng.choice([1, 2, 2, 3, 8])]
        words = []
        while len(words) < rng.randint(1, 80):
            words += (rng.choices(letters, k=rng.randint(1, 9)) * rng.randint(1, 7))[: rng.randint(1, 50)]
        found.append(rng.choice([" ", "  ", "\n"]).join(words) + rng.choice(["", " "]))
    return found


def test_runs_and_collapsed_texts(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    digests = {r.doc_id: r for r in jobs.repeat_digests(docs).collect()}
    for row in repeats.without_repeats(docs).collect():
        words = (texts[row.doc_id] or "").replace("\x1c", "~").split()
        words = [w.replace("~", "\x1c") for w in words]
        want = runs_by_definition(words) if len(words) < 1000 else [(0, 12000, 3)]
        assert row.n_words == len(words)
        assert [tuple(r) for r in row.runs] == want
        assert row.text == collapsed(words, want)
        digest = digests[row.doc_id]
        assert digest.n_runs == len(want)
        assert digest.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % r for r in want).encode()).hexdigest()
        assert digest.collapsed_sha256 == hashlib.sha256(row.text.encode()).hexdigest()
        best = min(want, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        assert (digest.start, digest.length, digest.period) == best
        assert digest.exponent_milli == (1000 * best[1] // best[2] if want else None)


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([(None, "a b", 5, "n"), (None, "a b", 5, "n")], "doc_id long, text string, runs int, start string")
    found = repeats.without_repeats(docs)
    assert found.columns == ["doc_id", "start", "text", "n_words", "runs"]
    assert [(r.start, r.text, r.runs) for r in found.collect()] == [("n", "a b", [])] * 2
    assert repeats.without_repeats(docs.where("false")).collect() == []
