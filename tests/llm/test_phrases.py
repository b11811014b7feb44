"""Phrases against counts of all phrases of all texts.  The texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from dalens.llm import jobs, phrases


def by_definition(rows, least, best):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = []
    for lang, count in counts.items():
        common = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        around = Counter()
        for phrase, a in common.items():
            for k in range(2, len(phrase)):
                for i in range(len(phrase) - k + 1):
                    around[phrase[i : i + k]] = max(around[phrase[i : i + k]], a)
        ranked = []
        for phrase, a in common.items():
            if phrase not in around or 100 * around[phrase] < 80 * a:
                score, cut = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), count[phrase[:cut]], count[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = "The the on and of É é x\x1cy a b new york city straße".split(" ")
    found = [(None, None), ("en", ""), ("en", " \t"), ("en", "new york city " * 3000), ("fr", "Ab " * 40), (None, "a b\nc. d")]
    for _ in range(250):
        picked = rng.choices(words, k=rng.randint(1, 60))
        found.append((rng.choice(["en", "en", "de", None]), "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n"]) for w in picked)))
    return found


@pytest.mark.parametrize(("least", "best"), [(30, 2000), (5, 12), (100_000, 5)])
def test_phrases(spark, rows, least, best):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, size int").repartition(5)
    assert sorted(map(tuple, phrases.collocations(docs, least, best=best).collect())) == by_definition(rows, least, best)


def test_an_empty_table_has_no_phrases(spark, rows):
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert phrases.collocations(docs.where("false")).collect() == []


def test_large_counts_score_exactly(spark):
    assert spark.range(1).selectExpr("2000000 * cast(9000000000000000000 as decimal(20,0)) div (cast(9000000000000000000 as decimal(20,0)) + 9000000000000000001L) as s").first().s == 999999


def test_whole_documents_table(spark, odd):
    table = spark.read.parquet(f"{odd}/documents.parquet").select("lang", "text")
    assert sorted(map(tuple, jobs.document_phrases(spark, odd).collect())) == by_definition(map(tuple, table.collect()), 30, 2000)
