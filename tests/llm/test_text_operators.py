"""Each text operator against a brute-force version, an exact round trip or held-out accuracy.

All texts, ids and personal data here are made up for the tests.
"""

import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from dalens.llm import boilerplate, bpe, decontaminate, grading, memory, neardup, personal, scoring, shards, tokenfiles, vectors
from dalens.llm.attention import add_neighbours
from dalens.llm.fmindex import FMIndex
from dalens.llm.pieces import column_encoder
from dalens.llm.rangecoder import packed, unpacked
from dalens.llm.words import text_buffers
from dalens.session import materialize

SYLLABLES = "ka lo mi ren tu vas po shi dor el na qui zu bra".split()
ODD_TEXTS = [None, "", "   ", "one", "Straße ΑΣ it's 12%% é <|endoftext|>x", "a\x1cb c\n\nd", "z" * 300, "word " * 3000]


def sentence(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    found = [sentence(rng, rng.randint(1, 120)) for _ in range(120)]
    for i in range(40):  # near copies, chains of them, and copies
        words = found[i % 8].split()
        words[rng.randrange(len(words))] = "changed"
        found.append(" ".join(words) if i % 4 else found[i % 8])
    return ODD_TEXTS + found + ODD_TEXTS


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with columns whose names also occur inside the operators."""
    return spark.createDataFrame([(i, t, f"site{i % 3}", i) for i, t in enumerate(texts)], "doc_id long, text string, site string, node long").repartition(3)


def test_encoding_matches_library_and_decodes(docs, texts):
    vocabulary = bpe.vocabulary()
    library = Tokenizer.from_str(vocabulary)
    rows = bpe.encoded_and_decoded(docs, vocabulary).collect()
    assert len(rows) == len(texts) and "node" in rows[0]
    for row in rows:
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == want
        assert row.decoded == library.decode(want, skip_special_tokens=False)


def test_encoding_of_every_character_matches_library():
    vocabulary = bpe.vocabulary()
    texts = [f"a{chr(c)}B {chr(c)}" for c in range(1, 0x20000) if not 0xD800 <= c < 0xE000]
    found = bpe.WordPairEncoder(vocabulary).encode(texts)
    wanted = Tokenizer.from_str(vocabulary).encode_batch(texts, add_special_tokens=False)
    assert [t for t, ids, want in zip(texts, found, wanted, strict=True) if np.frombuffer(ids, np.int32).tolist() != want.ids] == []


@pytest.mark.parametrize("kind", [bpe.WordPairEncoder, bpe.LibraryEncoder])
def test_usual_words_are_encoded_once(kind, monkeypatch):
    """Also when more words pass by than are kept."""
    monkeypatch.setattr(bpe, "CACHED_BYTES", 100 * bpe.ENTRY_BYTES)
    tool, seen = kind(bpe.vocabulary()), Counter()
    encode = tool.encode_pieces
    monkeypatch.setattr(tool, "encode_pieces", lambda pieces: seen.update(pieces) or encode(pieces))
    syllable = lambda i: SYLLABLES[i % 13] + SYLLABLES[i // 13 % 13] + SYLLABLES[i // 169]
    for i in range(0, 1000, 20):
        tool.encode(["Usual, words été: " + " ".join(map(syllable, range(i, i + 20)))])
    assert len(seen) > 900 and {seen[w] for w in ("usual", "words", ",", "été", ":")} == {1}


def test_library_encoding_of_every_character():
    vocabulary = bpe.vocabulary()
    texts = [f"a{chr(c)}B {chr(c)}" for c in range(1, 0x20000) if not 0xD800 <= c < 0xE000]
    wanted = Tokenizer.from_str(vocabulary).encode_batch(texts, add_special_tokens=False)
    found = bpe.LibraryEncoder(vocabulary).encode(texts)
    assert [t for t, ids, want in zip(texts, found, wanted, strict=True) if np.frombuffer(ids, np.uint16).tolist() != want.ids] == []


def test_packed_files_return_every_id_in_order(docs, texts, tmp_path, spark):
    vocabulary, folder = bpe.vocabulary(), str(tmp_path / "packed")
    tokenfiles.write_tokens(docs, folder, vocabulary, end_id=1)
    library, start = Tokenizer.from_str(vocabulary), 0
    for row, text in zip(tokenfiles.read_tokens(spark, folder).orderBy("key").collect(), texts, strict=True):
        assert row.ids == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert row.start == start
        start += len(row.ids)


def test_columns_encode_like_the_library():
    """Texts made up of letters, marks, signs and control strings that touch."""
    vocabulary, rng = bpe.vocabulary(), random.Random(5)
    parts = [*"aB1 2,.'s\n\t<|é́界!≠²½  \u0085ÀßİΣσ×ÿ", "<|endoftext|>", "<|ENDOFTEXT|>", "word", "'s"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(5000)] + [f"a1,{chr(c)},b" for c in range(1, 0x3000)]
    at, data = text_buffers(pa.array(texts))
    ids, sizes = column_encoder(vocabulary).encode(data, at)
    wanted = Tokenizer.from_str(vocabulary).encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [w.ids for w in wanted]


def test_words_stay_known_after_a_task(monkeypatch):
    tool, seen = column_encoder(bpe.vocabulary()), []
    at, data = text_buffers(pa.array(["usual words, été 12"]))
    first = tool.encode(data, at)[0].tolist()
    memory.give_back()
    coded = tool.tool.coded
    monkeypatch.setattr(tool.tool, "coded", lambda pieces: seen.extend(pieces) or coded(pieces))
    assert tool.encode(data, at)[0].tolist() == first and seen == []


@pytest.mark.parametrize("ids", [np.zeros(50_000, int), np.full(5000, 65535), np.arange(70_000) % 65536, np.tile([5, 6, 7, 65535], 20_000), np.zeros(0, int), np.random.default_rng(4).integers(0, 65536, 100_000)])
def test_range_coder_returns_extreme_ids(ids):
    blocks, sums = packed(ids)
    assert (unpacked(blocks, sums, len(ids)) == ids).all()


def test_range_coder_finds_damage():
    ids = np.random.default_rng(1).zipf(1.3, 9000) % 65536
    blocks, sums = packed(ids)
    assert (unpacked(blocks, sums, len(ids)) == ids).all()
    blocks[1] = blocks[1][:100] + bytes([blocks[1][100] ^ 1]) + blocks[1][101:]  # corrupted on purpose
    with pytest.raises(ValueError, match="block 1"):
        unpacked(blocks, sums, len(ids))


def test_range_coder_needs_little_memory():
    ids = np.random.default_rng(2).zipf(1.3, 400_000) % 65536
    tracemalloc.start()
    try:
        blocks, sums = packed(ids)
        coding = tracemalloc.get_traced_memory()[1]
        tracemalloc.reset_peak()
        assert (unpacked(blocks, sums, len(ids)) == ids).all()
        reading = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert max(coding, reading) < 33 * len(ids), (coding / len(ids), reading / len(ids))


def test_placing_subwords_needs_little_memory():
    """Ids of many repeated words are put in place bit by bit."""
    block = scoring._words(pa.chunked_array([["made up " + "the word " * 2000] * 200]))
    _, first, which = np.unique(block.keys, return_index=True, return_inverse=True)
    tool = Tokenizer.from_str(bpe.vocabulary())
    tracemalloc.start()
    try:
        ids, sizes = scoring._subwords(tool, block, first, which, 0)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert ids[: sizes[0]].tolist() == tool.encode("made up " + "the word " * 2000, add_special_tokens=False).ids + [0]
    assert most < 40 * len(ids)


def test_a_block_encodes_only_words_that_earlier_blocks_lack(monkeypatch):
    table = lambda text: pa.table({"id": [1], "text": [text], "held": [False], "round": pa.array([0], pa.int32()), "block": [0]})
    coded, tool, seen = scoring._coded_block(SimpleNamespace(value=bpe.vocabulary()), 0), Tokenizer.from_str(bpe.vocabulary()), []
    monkeypatch.setattr(scoring, "_tokenizer", lambda vocabulary: tool)
    coded(table("usual words, again"))
    pieces = scoring._column_encoder(tool).tool
    encode = pieces.coded
    monkeypatch.setattr(pieces, "coded", lambda new: seen.extend(new) or encode(new))
    coded(table("usual zuvosdor words, again"))
    assert seen == ["zuvosdor"]


def test_a_full_block_of_texts_needs_little_memory():
    rows = scoring.BLOCK_BYTES // 6000
    number = np.arange(rows)
    texts = pa.table({"id": number, "text": ["made up " + "the word " * 665] * rows, "held": number % 10 == 0, "round": (number % 8).astype(np.int32), "block": number * 0})
    coded = scoring._coded_block(SimpleNamespace(value=bpe.vocabulary()), 0)
    tracemalloc.start()
    try:
        coded(texts)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 130 << 20


def test_shards_balance_and_keep_groups(spark):
    rng = random.Random(2)
    rows = [(i, 7 if i % 3 == 0 else rng.randrange(10**6), rng.randint(1, 900)) for i in range(3000)] + [(5, None, None)]
    placed = shards.in_shards(spark.createDataFrame(rows, "id long, g long, size long"), "id", "g", ["size"], 6).collect()
    assert len(placed) == len(rows)
    sizes, homes, slots = Counter(), {}, {}
    for row in placed:
        sizes[row.shard] += row["size"] or 0
        homes.setdefault(row.g, set()).add(row.shard)
        slots.setdefault(row.shard, []).append(row.slot)
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(len(h) == 1 for g, h in homes.items() if g != 7)  # a third of all rows cannot share one shard
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_fitting_gives_memory_back(spark, monkeypatch):
    told = []
    monkeypatch.setattr(memory, "_caches", [lambda: told.append("emptied")])
    rows = [(i, f"text {i % 2}", i % 2) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rating int")
    grading.fitted_grader(docs, docs)
    assert told == ["emptied"]


def test_grades_on_held_out_texts(spark):
    rng = random.Random(3)
    rows = []
    for i in range(900):
        grade, words = i % 3, sentence(rng, rng.randint(20, 60)).split()
        for _ in range(4 if grade < 2 else 0):
            words[rng.randrange(len(words))] = "badword" if grade == 0 else "meh%%"
        rows.append((i, " ".join(words), grade))
    docs = spark.createDataFrame(rows, "doc_id long, text string, rating int")
    grader = grading.fitted_grader(docs, docs.where("doc_id < 600"))
    tested = grading.graded(docs, grader).where("doc_id >= 600").collect()
    assert np.mean([(r.top_chance > 0.5) == (r.rating == 2) for r in tested]) > 0.95
    by_grade = [np.mean([r.expected_grade for r in tested if r.rating == g]) for g in range(3)]
    assert by_grade == sorted(by_grade)
    assert grading.graded(spark.createDataFrame([(None,), ("",)], "text string"), grader).count() == 2
    assert grading.fitted_grader(docs, docs.limit(0)).weights.any() == False


def test_fitting_grades_holds_few_copies_of_the_features(spark):
    words = "array_join(transform(sequence(1, 400), i -> 'w' || (i * 7 + id * i) % 5000), ' ')"
    docs = materialize(spark.range(2000).selectExpr("id as doc_id", f"{words} as text", "cast(id % 3 as int) as rating"), "test")
    features = sum(len(r.features) for r in docs.select("rating", "text").mapInArrow(grading._feature_lists, "rating int, features array<int>").collect())
    tracemalloc.start()
    grading.fitted_grader(docs, docs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 32 * features


def test_scores_beat_chance_and_baseline_is_exact(docs, texts):
    rows = scoring.scored(docs.selectExpr("doc_id", "text", "doc_id % 5 = 0 as held"), "held", bpe.vocabulary()).collect()
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    counts = Counter(w for i, own in enumerate(words) if i % 5 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for row in rows:
        own = words[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own))
        assert row.score < 0


def test_scores_learn_from_every_training_text(spark):
    """Two topics of equal size and form, told by the sign of a hash of the id, score alike on held-out texts."""
    rng = random.Random(12)
    topics = ["red blue green white black brown".split(), "north south east west left right".split()]
    ids = spark.range(4000).selectExpr("id", "cast(xxhash64(id) > 0 as int) as topic").collect()
    rows = [(r.id, " ".join(rng.choices(topics[r.topic], k=12)), r.id % 10 == 0, r.topic) for r in ids]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean, topic int")
    found = scoring.scored(docs, "held", bpe.vocabulary()).where("held").join(docs.select("doc_id", "topic"), "doc_id")
    means = {r.topic: r.mean for r in found.groupBy("topic").agg({"score": "mean"}).toDF("topic", "mean").collect()}
    assert means[1] == pytest.approx(means[0], rel=0.15)


def test_blocks_encode_like_whole_texts(texts):
    """Distinct words are encoded once; control strings keep their case."""
    vocabulary = bpe.vocabulary()
    shown = [t or "" for t in texts] + ["a<|endoftext|>b <|ENDOFTEXT|>", "<|endoftext|>", "<| x|> <|"]
    block = scoring._words(pa.chunked_array([shown]))
    _, first, which = np.unique(block.keys, return_index=True, return_inverse=True)
    ids, sizes = scoring._subwords(scoring._tokenizer(vocabulary), block, first, which, 7)
    library = Tokenizer.from_str(vocabulary)
    expected = [[*library.encode(t, add_special_tokens=False).ids, 7] for t in shown]
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == expected


def test_counting_neighbours_takes_no_second_table():
    ids, common, vocabulary = np.array([5, 1, 5, 2, 9, 1], np.int32), np.array([1, 2]), 50_000
    table = np.zeros(vocabulary * 2 * len(common), np.int64)
    tracemalloc.start()
    add_neighbours(table, ids, common, vocabulary)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    counted = table.reshape(vocabulary, 2, 2)
    assert counted[5].tolist() == [[1, 0], [1, 1]] and counted[9].tolist() == [[0, 1], [1, 0]] and counted.sum() == 5
    assert peak < table.nbytes


def test_attention_ignores_what_follows():
    from dalens.llm.attention import CLASSES, Attention

    classes = np.random.default_rng(0).integers(0, CLASSES, 200)
    changed = classes.copy()
    changed[120:] = 3
    model, bounds = Attention(), np.array([0, 200])
    assert np.allclose(model.scores(classes, bounds)[:120], model.scores(changed, bounds)[:120], atol=1e-5)


def test_personal_data_patterns(spark):
    cases = {
        "write to ann.lee@mail.example.com now": [("email", 9, 33)],
        "from 10.0.0.255 or 10.0.0.256": [("ip", 5, 15)],
        "é card 4539 1488 0343 6467.": [("card", 7, 26)],
        "call +1 (614) 555-8001 x": [("phone", 5, 22)],
        "@ a@b 1.2.3 +12 99": [],
    }
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*cases, None, ""])], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.pattern] for r in personal.with_personal_data(rows).collect()}
    assert [found[i] for i in range(len(found))] == [*cases.values(), [], []]


def test_tagger_gradients():
    from dalens.llm.tagger import Tagger

    rng, tagger = np.random.default_rng(0), Tagger(3)
    tagger.p = {n: v.astype(np.float64) for n, v in tagger.p.items()}
    x, y = rng.integers(0, 130, (4, 9)), rng.integers(0, 3, (4, 9))
    _, gradients = tagger.step(x, y)
    for name in ("hf", "hb", "o", "t"):
        place = (1, 2)
        old = tagger.p[name][place]
        losses = []
        for change in (1e-3, -1e-3):
            tagger.p[name][place] = old + change
            losses.append(tagger.step(x, y)[0])
        tagger.p[name][place] = old
        assert gradients[name][place] == pytest.approx((losses[0] - losses[1]) / 2e-3, abs=2e-3)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(5)
    text = rng.integers(0, 4, 3000)
    index = FMIndex(text, 4)
    phrases = rng.integers(1, 4, (40, 4))
    low, high = index.search(phrases)
    for phrase, a, b in zip(phrases, low, high):
        want = [i for i in range(len(text) - 3) if (text[i : i + 4] == phrase).all()]
        assert sorted(index.locate(np.arange(a, b))) == want


def test_benchmark_passages_are_cut(spark):
    rng = random.Random(6)
    item = sentence(rng, 30)
    words = item.split()
    rows = [(0, "before " + item.upper() + " after"), (1, sentence(rng, 50)), (2, None), (3, " ".join(words[3:12])), (4, "- tiny item!"), (5, " ".join(words[3:13]) + ". end"), (5, "")]
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, "Tiny, item"), (3, None), (4, "..."), (None, "before")], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.n_words): r for r in decontaminate.with_passages(docs, benchmark, cut=True).collect()}
    assert found[0, 32].text == " after" and found[0, 32]["items"] == [1]
    assert found[3, 9].removed == [] and found[2, 0].text is None
    assert found[4, 2].text == "- !" and found[4, 2]["items"] == [2]
    assert found[5, 11].text == ". end" and found[5, 0].text == ""


def classes_by_all_pairs(texts, size=5, percent=80):
    """Shingle count and least linked position of every text, by comparing each with each."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return {i: (len(s), top(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (4, 85)])
def test_near_duplicate_classes_match_all_pairs(docs, texts, size, percent):
    rows = neardup.near_duplicate_classes(docs, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == classes_by_all_pairs(texts, size, percent)


def test_marks_never_differ_in_more_bits_than_sets_in_shingles():
    rng = np.random.default_rng(5)
    keys = rng.integers(0, 2**63, 400, dtype=np.uint64)
    for changed in (0, 1, 7, 60, 200):
        differing = neardup.set_marks(keys[changed:]) ^ neardup.set_marks(keys[: len(keys) - changed])
        assert sum(int(x).bit_count() for x in differing.view(np.uint64)) <= 2 * changed


def test_near_duplicate_classes_of_one_large_group(spark):
    """Copies of one text with few to many changed words, more than one round compares at once."""
    rng = random.Random(9)
    base, texts = sentence(rng, 100).split(), []
    for i in range(5 * neardup.FIRST_SLICE):
        words = base[: rng.randint(80, 100)]
        for at in rng.sample(range(len(words)), rng.randint(0, 5)):
            words[at] = f"changed{rng.randrange(50)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    expected = classes_by_all_pairs(texts)
    assert 1 < len({root for _, root in expected.values()}) < len(texts)
    rows = neardup.near_duplicate_classes(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected


def test_nearest_vectors_match_all_products(spark):
    rng = np.random.default_rng(8)
    table = rng.normal(size=(900, 8)).round(3)
    table[5] = table[6]
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + [(1000, None), (1001, [1.0] * 7 + [None]), (1002, [float("nan")] * 8), (None, [1.0] * 8)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    scaled = np.floor(table * 1024).astype(np.int64)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vectors.nearest(data, data.where("vec_id % 50 = 0")).collect()}
    for q in range(0, 900, 50):
        products = scaled @ scaled[q]
        order = [i for i in np.lexsort((np.arange(900), -products)) if i != q][:10]
        assert [got[q, k + 1] for k in range(10)] == [(i, products[i]) for i in order]
    assert len(got) == 180


def test_boilerplate_lines_leave_their_site_only(spark):
    rows = [(i, "a" if i < 20 else None, f"menu\nown {i}\n\nmenu", "x") for i in range(40)] + [(90, "b", "menu\nother", "x"), (91, "b", None, "x"), (92, "b", "", "x")]
    pages = spark.createDataFrame(rows, "id long, host string, text string, line_key string")
    got = {r.id: (r.text, r.n) for r in boilerplate.without_boilerplate(pages, "host", dropped="n").collect()}
    assert got[3] == ("own 3\n", 2) and got[30] == ("own 30\n", 2)
    assert got[90] == ("menu\nother", 0) and got[91] == (None, 0) and got[92] == ("", 0)
    assert len(got) == len(rows)


def test_long_menus_leave_pages_with_little_text_of_their_own(spark):
    rng = random.Random(12)
    menu = "\n".join(sentence(rng, 30) for _ in range(10))
    own = [sentence(rng, 40) for _ in range(400)]
    rows = [(i, f"{menu}\n{text}" if i % 2 else text, "site") for i, text in enumerate(own)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, site string").repartition(3)
    assert [r.text for r in boilerplate.without_boilerplate(pages, "site").orderBy("doc_id").collect()] == own


def test_shards_differ_by_few_bytes():
    rng = np.random.default_rng(3)
    size = rng.lognormal(6, 1, 1000).astype(int) + 16.0
    need = np.stack([size, size // 5, np.ones(1000)], axis=1)
    load = np.bincount(shards.placed(need, 40), size, 40)
    assert np.ptp(load) < 0.001 * load.mean()
    alone = np.array([[1000.0, 1.0]] + [[10.0, 1.0]] * 90)  # one row above a shard's share
    assert sorted(np.bincount(shards.placed(alone, 4), alone[:, 0], 4)) == [300, 300, 300, 1000]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, site string")
    other = spark.createDataFrame([], "item_id long, text string")
    assert bpe.encoded_and_decoded(docs, bpe.vocabulary()).count() == 0
    assert decontaminate.with_passages(docs, other).count() == 0
    assert neardup.near_duplicate_classes(docs).count() == 0
    assert boilerplate.without_boilerplate(docs, "site").count() == 0
    assert personal.with_personal_data(docs).count() == 0
    assert scoring.scored(docs.selectExpr("*", "true as held"), "held", bpe.vocabulary()).count() == 0
    assert shards.in_shards(docs.selectExpr("doc_id", "doc_id as g", "1 as size"), "doc_id", "g", ["size"], 4).count() == 0
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.nearest(empty, empty).count() == 0
