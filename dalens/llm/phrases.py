"""Phrases whose words stand together more often than apart, by dynamic itemset counting.

The corpus is cut into shards that are scanned in turn, round and round.  Single words are
counted from the start.  As soon as both shorter phrases inside a longer one (all words but
the last, and all but the first) have reached the threshold, the longer one is counted too,
from the next shard on, for one full round.  So phrases of all lengths are counted side by
side, and a few rounds do for what length after length would need a round each.

Which phrases are active is told by a bitmap of fixed size over the keys of all phrases that
have reached the threshold.  Keys that share a bit make a phrase active too early, never too
late, and it is still counted for exactly one round: at each step a phrase counts if it is
active now and was not yet when the shard was last scanned.  Counts carry nothing but keys; the
words behind the frequent ones are looked up in one last scan.  On a corpus whose frequent
phrases fill the bitmap, more rare phrases are counted than needed, with the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dalens.llm.words import Words, mixed, words_of
from dalens.session import materialize, scratch_folder

LONGEST = 4
SHARDS = 2
MAP_BITS = 25  # the bitmap takes 4 MB
BLOCK_BYTES = 2 << 20
SALTS = 256  # parts in which the best phrases of a language are sought first

#: Bytes that end a piece of text, which no phrase crosses.
PIECE_ENDS = np.zeros(256, dtype=bool)
PIECE_ENDS[[*b".,;:!?", *range(10, 14)]] = True
#: Bytes that end a word.
WORD_ENDS = PIECE_ENDS.copy()
WORD_ENDS[[9, 32]] = True

_PHRASE = ["key", "head", "tail", "size", "lang", "word"]
_COUNTED = "key long, n long, mark long"
_DESCRIBED = "key long, head long, tail long, size int, lang string, word string, n long"


_TURNS = (0, 32)  # a phrase's place is noted under two keys: a chance hit of both is rare


def _held(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = (keys >> np.uint64(64 - MAP_BITS)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _stamps(words: Words) -> np.ndarray:
    """31 bits for each text of a block, told from its words."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.keys)])
    return mixed(sums[words.bounds[1:]] - sums[words.bounds[:-1]]) >> np.uint64(33)


def _phrases(words: Words, salts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``size, places, keys, heads, tails`` of all phrases of each size; a place is that of the first word."""
    text = np.repeat(np.arange(words.texts), np.diff(words.bounds))
    piece = np.cumsum(PIECE_ENDS[words.data])[words.start] + text
    single = shorter = mixed(words.keys + salts[text])
    yield 1, np.arange(len(single)), single, single, single
    for size in range(2, LONGEST + 1):
        total = max(0, len(single) - size + 1)
        head, tail = shorter[:total], shorter[1 : total + 1]
        shorter = mixed(head * np.uint64(3) + single[size - 1 :][:total] + np.uint64(size))
        at = np.flatnonzero(piece[:total] == piece[size - 1 :][:total])
        yield size, at, shorter[at], head[at], tail[at]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray, pa.Array]]:
    """Blocks of words with a key and the name of each text's language."""
    for batch in batches:
        names = batch.column("lang").dictionary_encode()
        salt = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest()) for n in names.dictionary.to_pylist()], dtype=np.uint64)
        for words in words_of(batch.column("text"), WORD_ENDS, BLOCK_BYTES):
            own = names.slice(words.first, words.texts)
            yield words, salt[own.indices.to_numpy()], own


def _scan(step: int, shards: int, shared: list):
    """Counts of the phrases that are active at this step.

    ``mark`` holds the step since which a phrase is active and, in its low 31 bits, the stamp
    of a text with the phrase.
    ``shared`` holds the bitmaps of this step and of the ones before it, back to the shard's last scan.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maps = [np.frombuffer(bits.value, dtype=np.uint8) for bits in reversed(shared)]
        for words, salts, _ in _blocks(batches):
            stamp = np.repeat(_stamps(words), np.diff(words.bounds)).astype(np.int64)
            for size, at, keys, head, tail in _phrases(words, salts):
                since = np.zeros(len(keys), dtype=np.int64)
                if size > 1:
                    for age, bits in enumerate(maps):
                        both = _held(bits, head) & _held(bits, tail)
                        if age == shards:  # counted when the shard was last scanned
                            both = ~both
                        else:
                            since = np.where(both, step - age, since)
                        if age in (0, shards):
                            at, keys, head, tail, since = at[both], keys[both], head[both], tail[both], since[both]
                elif step >= shards:
                    continue
                keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts), pa.array(since[first] << 31 | stamp[at[first]])], names=["key", "n", "mark"])

    return run


def _describe(often, places):
    """Parts of every phrase in the bitmap ``often``, and the number of words of each language (``size`` 0).

    A phrase is told only where its text's stamp is the one noted in ``places``, so hardly more than once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, noted = (np.frombuffer(shared.value, dtype=np.uint8) for shared in (often, places))
        for words, salts, names in _blocks(batches):
            total = np.bincount(names.indices.to_numpy(), np.diff(words.bounds), len(names.dictionary)).astype(np.int64)
            none = pa.nulls(len(total), pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, none, pa.array(np.zeros(len(total), np.int32)), names.dictionary, pa.nulls(len(total), pa.string()), pa.array(total)], names=[*_PHRASE, "n"])
            stamp = np.repeat(_stamps(words), np.diff(words.bounds))
            for size, at, keys, head, tail in _phrases(words, salts):
                some = np.flatnonzero(_held(bits, keys) & _held(bits, head) & _held(bits, tail))
                for turn in _TURNS:
                    some = some[_held(noted, keys[some] << np.uint64(turn) ^ stamp[at[some]] << np.uint64(33))]
                keys, first = np.unique(keys[some], return_index=True)
                first = some[first]
                none = pa.nulls(len(keys), pa.int64())
                columns = [pa.array(keys.view(np.int64)), none, none, pa.array(np.full(len(keys), size, np.int32)), pa.nulls(len(keys), pa.string()), pa.nulls(len(keys), pa.string()), none]
                if size > 1:
                    columns[1:3] = pa.array(head[first].view(np.int64)), pa.array(tail[first].view(np.int64))
                else:
                    raw, place = words.data.tobytes().lower(), at[first]  # of bytes, this changes A-Z alone
                    found = [raw[a:b] for a, b in zip(words.start[place].tolist(), words.stop[place].tolist())]
                    text = np.searchsorted(words.bounds, place, side="right") - 1
                    columns[4:6] = names.dictionary.take(names.indices.take(pa.array(text))), pa.array(found, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(columns, names=[*_PHRASE, "n"])

    return run


def _bitmap(often: DataFrame, old: bytes) -> bytes:
    """``old`` with the bits of more phrases set."""
    bit = F.shiftrightunsigned("key", 64 - MAP_BITS) + 1
    # Dealt by part first, so that each part of the bitmap is made once and not in every task.
    placed = often.select(F.bitmap_bucket_number(bit).alias("part"), F.bitmap_bit_position(bit).alias("place")).repartition("part")
    whole = np.frombuffer(old, dtype=np.uint8).copy()
    for part, bits in placed.groupBy("part").agg(F.bitmap_construct_agg("place")).collect():  # never more bytes than the bitmap has
        whole[(part - 1) * len(bits) : part * len(bits)] |= np.frombuffer(bits, dtype=np.uint8)
    return whole.tobytes()


def frequent_phrases(docs: DataFrame, least: int, lang: str = "lang", text: str = "text", shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to four words found ``least`` times in its language, and ``lang, n`` of all words.

    The first has ``key, head, tail, size, lang, word, a``: ``head`` and ``tail`` are the keys of
    the phrase without its last and first word, ``a`` its number of occurrences; ``lang`` and
    ``word`` are given for single words.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "phrases")
    rows = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    rows.withColumn("shard", F.monotonically_increasing_id() % shards).write.partitionBy("shard").option("compression", "zstd").parquet(folder)
    stored = spark.read.schema("lang string, text string, shard int").parquet(folder)
    since = F.shiftright("mark", 31)
    maps, tables = [bytes(1 << MAP_BITS - 3)], []
    sent = [spark.sparkContext.broadcast(maps[0])]
    while len(maps) <= shards or maps[-1] != maps[-1 - shards]:
        step = len(tables)
        found = stored.where(F.col("shard") == step % shards).select("lang", "text").mapInArrow(_scan(step, shards, sent), _COUNTED)
        if tables:  # phrases in the midst of their round bring what was counted before
            found = found.union(tables[-1].where(since > step - shards))
        counted = found.groupBy("key").agg(F.sum("n").alias("n"), F.min("mark").alias("mark"))
        tables.append(materialize(counted.where((since > step + 1 - shards) | (F.col("n") >= least)), "phrases"))
        maps.append(_bitmap(tables[-1].where(F.col("n") >= least), maps[-1]))
        sent.append(spark.sparkContext.broadcast(maps[-1]))
        if len(sent) > shards + 1:  # no later step looks back that far
            sent.pop(0).destroy()
    # A phrase's last count is its whole count, and its highest.
    often = reduce(DataFrame.union, [t.where(F.col("n") >= least) for t in tables])
    totals = materialize(often.groupBy("key").agg(F.max("n").alias("a"), F.min("mark").alias("mark")), "phrases")
    places = [F.shiftleft("key", turn).bitwiseXOR(F.shiftleft("mark", 33)) for turn in _TURNS]
    noted = spark.sparkContext.broadcast(_bitmap(totals.select(F.explode(F.array(*places)).alias("key")), bytes(len(maps[0]))))
    described = stored.select("lang", "text").mapInArrow(_describe(sent[-1], noted), _DESCRIBED)
    described = materialize(described.groupBy(*_PHRASE).agg(F.sum("n").alias("n")), "phrases")
    words = described.where("size = 0").select("lang", "n")
    return materialize(described.where("size > 0").drop("n").join(totals, "key"), "phrases"), words


def _spelled(frequent: DataFrame) -> DataFrame:
    """Phrases of two words and more with ``lang, words`` and the counts of their first and last words.

    ``firsts[i]`` and ``lasts[i]`` count the phrase's first and last ``i + 1`` words.
    """
    level = frequent.where("size = 1").select("key", "head", "tail", "size", "a", "lang", F.array("word").alias("words"), F.array("a").alias("firsts"), F.array("a").alias("lasts"))
    levels = []
    for size in range(2, LONGEST + 1):
        head = level.select(F.col("key").alias("head"), "lang", "words", "firsts")
        tail = level.select(F.col("key").alias("tail"), F.element_at("words", -1).alias("final"), "lasts")
        level = frequent.where(F.col("size") == size).select("key", "head", "tail", "size", "a").join(head, "head").join(tail, "tail")
        level = level.select("key", "head", "tail", "size", "a", "lang", F.array_append("words", F.col("final")).alias("words"), F.array_append("firsts", F.col("a")).alias("firsts"), F.array_append("lasts", F.col("a")).alias("lasts"))
        level = materialize(level, "phrases")
        levels.append(level)
    return reduce(DataFrame.union, levels)


def _exact(count: Column | str) -> Column:
    return F.col(count).cast("decimal(20,0)") if isinstance(count, str) else count.cast("decimal(20,0)")


def collocations(docs: DataFrame, least: int = 30, covered_percent: int = 80, best: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``best`` phrases of two to four words in each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase occurs ``a`` times, at least ``least``; cut in two it scores 2,000,000 ``a`` /
    (``l`` + ``r``), rounded down, with ``l`` and ``r`` the occurrences of its two sides, and
    its lowest-scoring cut counts (ties: the first).  ``n`` is the number of words in the
    language.  A phrase goes if a longer one around it occurs ``covered_percent`` % as often.
    Ties in score fall to the more frequent phrase, then to the first by its bytes.

    Words lie between spaces and tabs, A-Z count as a-z, and no phrase crosses a line end or
    one of ``.,;:!?``.  A null language is ``und``; a null or empty text has no words.
    """
    frequent, words = frequent_phrases(docs, least, lang, text)
    phrases = _spelled(frequent)
    # The longer phrase that counts most around a phrase is always just one word longer.
    around = phrases.where("size > 2").select(F.explode(F.array("head", "tail")).alias("key"), "a").groupBy("key").agg(F.max("a").alias("longer"))
    kept = phrases.join(around, "key", "left").where(F.col("longer").isNull() | (_exact("longer") * 100 < _exact("a") * covered_percent))
    scored = F.expr(
        "array_min(transform(sequence(1, size - 1), i -> named_struct("
        "'score', 2000000 * cast(a as decimal(20,0)) div (cast(firsts[i - 1] as decimal(20,0)) + lasts[size - i - 1]),"
        "'cut', i, 'l', firsts[i - 1], 'r', lasts[size - i - 1])))"
    )
    ranked = kept.select("lang", F.array_join("words", " ").alias("phrase"), "a", scored.alias("s")).select("lang", "phrase", "a", "s.l", "s.r", "s.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salted = ranked.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    part = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))).where(F.col("rank") <= best)
    first = part.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    return first.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
