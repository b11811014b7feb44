"""Log-probabilities of texts: an attention model over subwords beside a word frequency baseline.

Documents are dealt into blocks.  Each block gives its distinct words with their counts in
training documents; the counts are summed over the whole corpus, and every block gets back
the totals of its own words.  So what moves is one row per block and distinct word, not one
per word of text, and no vocabulary has to fit into one place.

The attention layer learns from every training document too.  A block also stores the
subwords of its documents, encoded once for training and scoring, in pieces dealt to
rounds.  In a round each piece trains its own copy of the weights, and the mean of the
copies starts the next round.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dalens.llm.attention import CLASSES, Attention, add_neighbours, subword_classes
from dalens.llm.memory import one_thread_a_task, tidy, tidy_group
from dalens.llm.pieces import ColumnEncoder, column_encoder
from dalens.llm.words import SPACES, text_buffers, words_of
from dalens.session import materialize

BLOCK_BYTES = 6 << 20  # of texts that one task holds together; a longer text stands alone
PLACED_WORDS = 100_000  # whose subwords are put in place at once
ROUNDS = 8
LEAST_STEPS = 88  # of a piece in a round
COMMON = 96  # most frequent subwords, which tell the classes of those beside them
_END = np.uint64(0)  # stands for the end of a text among the word keys


_tools: dict[int, Tokenizer] = {}


def _tokenizer(vocabulary_json: str) -> Tokenizer:
    """The tokenizer of a vocabulary in this Python process, made once."""
    name = hash(vocabulary_json)
    if name not in _tools:
        tool = Tokenizer.from_str(vocabulary_json)
        tool.no_truncation()
        tool.no_padding()
        _tools[name] = tool
    return _tools[name]


_encoders: dict[int, tuple[Tokenizer, ColumnEncoder]] = {}


def _column_encoder(tool: Tokenizer) -> ColumnEncoder:
    """The column encoder with a tokenizer's vocabulary, made once."""
    if id(tool) not in _encoders:
        _encoders[id(tool)] = tool, column_encoder(tool.to_str())
    return _encoders[id(tool)][1]


def _in_order(texts: pa.Table) -> pa.Table:
    """Texts of a block in an order that does not depend on how they arrived."""
    return texts.sort_by([("id", "ascending"), ("text", "ascending"), ("held", "ascending")])


class _Block(NamedTuple):
    """Words of all texts of a block."""

    keys: np.ndarray
    start: np.ndarray  # bytes in ``data``
    stop: np.ndarray
    bounds: np.ndarray  # bounds[i]..bounds[i+1]: the words of text i
    data: np.ndarray


def _words(column: pa.ChunkedArray) -> _Block:
    column = pa.chunked_array([column.combine_chunks().cast(pa.large_string())]).combine_chunks()
    offsets, data = text_buffers(column)
    parts, sizes = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))], [np.zeros(1, np.int64)]
    for words in words_of(column, SPACES):
        parts.append((words.keys, words.start + offsets[words.first], words.stop + offsets[words.first]))
        sizes.append(np.diff(words.bounds))
    return _Block(*map(np.concatenate, zip(*parts)), np.cumsum(np.concatenate(sizes)), data)


def _subwords(tool: Tokenizer, block: _Block, first: np.ndarray, which: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of all texts, each with its end, and their number in each text.

    Each distinct word is encoded once: no subword spans white space.  ``first`` has a place
    of each distinct word, ``which`` the distinct word at each place.  Words that may hold a
    control string are taken one by one, as its case counts.
    """
    marks = np.flatnonzero((block.data[:-1] == ord("<")) & (block.data[1:] == ord("|")))
    marked = np.unique(np.searchsorted(block.start, marks, side="right") - 1)
    which = which.copy()
    which[marked] = len(first) + np.arange(len(marked))
    places = np.concatenate([first, marked])
    length = block.stop[places] - block.start[places]
    at = np.concatenate([[0], np.cumsum(length)])
    shown = block.data[np.arange(at[-1]) + np.repeat(block.start[places] - at[:-1], length)]
    ids, size = _column_encoder(tool).encode(shown, at)
    ids, size = np.append(ids.astype(np.int32), np.int32(end)), np.append(size, 1)
    texts = len(block.bounds) - 1
    order = np.insert(which, block.bounds[1:], len(size) - 1)
    each, begin = size[order], np.cumsum(size) - size
    out, done = np.empty(each.sum(), np.int32), 0
    for i in range(0, len(order), PLACED_WORDS):
        own, some = order[i : i + PLACED_WORDS], each[i : i + PLACED_WORDS]
        total = int(some.sum())
        out[done : done + total] = ids[np.arange(total) + np.repeat(begin[own] - (np.cumsum(some) - some), some)]
        done += total
    return out, np.add.reduceat(each, block.bounds[:-1] + np.arange(texts))


_CODED = "block long, word long, subword boolean, n long, round int, ids array<int>, sizes array<int>, places array<int>"


def _coded_block(shared, end: int) -> object:
    """Counts and subword ids of a block.

    One row for each distinct word, and one for each subword, with its count in training
    texts; and one row for each round, and for the texts held out, with their subword ids.
    """

    def run(table: pa.Table) -> pa.Table:
        number, table = table.column("block")[0].as_py(), _in_order(table)
        held, turn = table.column("held").to_numpy(), table.column("round").to_numpy()
        block = _words(table.column("text"))
        keys, first, which = np.unique(block.keys, return_index=True, return_inverse=True)
        trains = np.repeat(~held, np.diff(block.bounds))
        used = np.bincount(which[trains], minlength=len(keys))
        one_thread_a_task()
        ids, sizes = _subwords(_tokenizer(shared.value), block, first, which, end)
        del block, which, first, trains
        subwords = np.bincount(ids[np.repeat(~held, sizes)])
        some = np.flatnonzero(subwords)
        words = np.concatenate([[_END], keys]).view(np.int64)
        rows = len(words) + len(some)
        counts = pa.table({
            "block": pa.array(np.full(rows, number), pa.int64()),
            "word": pa.array(np.concatenate([words, some])),
            "subword": pa.array(np.arange(rows) >= len(words)),
            "n": pa.array(np.concatenate([[np.count_nonzero(~held)], used, subwords[some]]).astype(np.int64)),
        })
        group = np.where(held, -1, turn)
        rounds = np.unique(group)
        lists = lambda parts: pa.array([x.astype(np.int32) for x in parts], pa.list_(pa.int32()))
        texts = pa.table({
            "block": pa.array(np.full(len(rounds), number), pa.int64()),
            "round": pa.array(rounds, pa.int32()),
            "ids": lists(ids[np.repeat(group == r, sizes)] for r in rounds),
            "sizes": lists(sizes[group == r] for r in rounds),
            "places": lists(np.flatnonzero(group == r) for r in rounds),
        })
        names = [part.split()[0] for part in _CODED.split(", ")]
        return pa.concat_tables([counts, texts], promote_options="default").select(names)

    return tidy_group(run)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and text bounds of every piece."""
    for batch in batches:
        for ids, sizes in zip(batch.column("ids"), batch.column("sizes")):
            yield ids.values.to_numpy(), np.concatenate([[0], np.cumsum(sizes.values.to_numpy())])


def _trained(pieces: DataFrame, counts: np.ndarray) -> tuple[np.ndarray, Attention]:
    """Subword classes and an attention layer learned from all pieces."""
    context = pieces.sparkSession.sparkContext
    common = np.argsort(-counts, kind="stable")[:COMMON]

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(counts) * 2 * COMMON, dtype=np.int64)
        for ids, _ in _rows(batches):
            add_neighbours(total, ids, common, len(counts))
        cells = np.flatnonzero(total)
        if len(cells):
            yield pa.RecordBatch.from_pydict({"cell": cells, "n": total[cells]})

    found = pieces.select("ids", "sizes").mapInArrow(tidy(neighbours), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(len(counts) * 2 * COMMON, dtype=np.float32)
    table[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    classes = subword_classes(counts, common, table.reshape(len(counts), -1))

    model = Attention()
    for i in range(ROUNDS):
        learned = context.broadcast((classes, model.p))

        def train(batches: Iterator[pa.RecordBatch], i: int = i, learned=learned) -> Iterator[pa.RecordBatch]:
            own, weights = learned.value
            for ids, bounds in _rows(batches):
                copy = Attention()
                copy.p = {n: x.copy() for n, x in weights.items()}
                seen = copy.train(own[ids], bounds, i / ROUNDS, (i + 1) / ROUNDS, LEAST_STEPS)
                flat = np.concatenate([x.ravel() for x in copy.p.values()]).astype(np.float64)
                yield pa.RecordBatch.from_pydict({"place": np.arange(len(flat)), "total": flat * seen, "seen": np.full(len(flat), seen)})

        copies = pieces.where(F.col("round") == i).select("ids", "sizes").mapInArrow(tidy(train), "place long, total double, seen long")
        mean = copies.groupBy("place").agg((F.sum("total") / F.sum("seen")).alias("mean")).toArrow().sort_by("place").column("mean").to_numpy()
        if len(mean):
            cuts = np.cumsum([x.size for x in model.p.values()])[:-1]
            model.p = {n: part.reshape(x.shape).astype(np.float32) for (n, x), part in zip(model.p.items(), np.split(mean, cuts))}
    return classes, model


def scored(docs: DataFrame, held_out: str, vocabulary_json: str, key: str = "doc_id", text: str = "text", end_token: str = "<|endoftext|>") -> DataFrame:
    """``<key>, <held_out>, n_tokens, n_known, train_tokens, base_score, score`` of every row.

    The models learn from rows whose ``held_out`` column is false.  Tokens are words between
    ASCII white space (A-Z count as a-z) and one end.  ``base_score`` sums
    log10((c + 0.1) / (N + 0.1 (V + 1))) over them, with a token's count c, all N and distinct
    V training tokens; ``n_known`` tokens have c > 0.  ``score`` is the attention model's log10
    probability of the text's subwords and its end.  A null text counts as empty, a null
    ``held_out`` as true.  Repeated rows are scored, and learned from, one by one.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(held_out), F.lit(True)).alias("held"))
    blocks = (rows.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0) // BLOCK_BYTES + 1
    turn = F.pmod(F.xxhash64("id", F.lit(ROUNDS)), F.lit(ROUNDS)).cast("int")
    dealt = rows.withColumn("round", turn).withColumn("block", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(blocks)))
    context = docs.sparkSession.sparkContext
    vocabulary = context.broadcast(vocabulary_json)
    tool = _tokenizer(vocabulary_json)
    end = tool.token_to_id(end_token)
    coded = materialize(dealt.groupBy("block").applyInArrow(_coded_block(vocabulary, end), _CODED), "scoring")

    everywhere = Window.partitionBy("word")  # a row for each block at most
    totals = F.sum("n").over(everywhere).alias("c"), F.min("block").over(everywhere).alias("least")
    words = materialize(coded.where("not subword").select("block", "word", "n", *totals), "scoring")
    known = words.agg(F.sum("n"), F.count_if((F.col("block") == F.col("least")) & (F.col("c") > 0))).first()
    tokens, distinct = int(known[0] or 0), int(known[1] or 0)
    subwords = coded.where("subword").groupBy("word").agg(F.sum("n").alias("n")).toPandas()  # at most the vocabulary
    counts = np.zeros(max(tool.get_vocab(with_added_tokens=True).values()) + 1)
    counts[subwords["word"]] = subwords["n"]
    texts = coded.where("round is not null").select("block", "round", "ids", "sizes", "places")
    classes, model = _trained(texts.where("round >= 0"), counts)
    inside = np.bincount(classes, counts + 0.1, minlength=CLASSES)
    share = np.log((counts + 0.1) / inside[classes]).astype(np.float32)

    scores = texts.select("block", "ids", "sizes", "places").mapInArrow(_text_scores(context.broadcast((classes, share, model.p))), "block long, word long, score double")
    seen = words.select("block", "word", "c", F.lit(None).cast("double").alias("score"))
    beside = seen.unionByName(scores, allowMissingColumns=True)
    out = "id %s, held boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double" % rows.schema["id"].dataType.simpleString()
    found = dealt.select("id", "text", "held", "block").groupBy("block").cogroup(beside.groupBy("block")).applyInArrow(_block_scores(tokens, distinct), out)
    return found.withColumnsRenamed({"id": key, "held": held_out})


def _text_scores(learned):
    """Score of every text, with its place in its block as ``word``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, share, weights = learned.value
        model = Attention()
        model.p = weights
        for batch in batches:
            for i, (ids, bounds) in enumerate(_rows([batch])):
                each = model.scores(classes[ids], bounds) + share[ids]
                score = np.add.reduceat(each.astype(np.float64), bounds[:-1]) / np.log(10)
                places = batch.column("places")[i].values.cast(pa.int64())
                yield pa.RecordBatch.from_arrays([pa.repeat(batch.column("block")[i], len(places)), places, pa.array(score)], names=["block", "word", "score"])

    return tidy(run)


def _block_scores(tokens: int, distinct: int):
    """Rows of a block, from the totals of its words and the scores of its texts."""

    def run(texts: pa.Table, beside: pa.Table) -> pa.Table:
        texts = _in_order(texts)
        scored = beside.filter(pc.is_valid(beside.column("score")))
        totals = beside.filter(pc.is_valid(beside.column("c")))
        word = totals.column("word").to_numpy().view(np.uint64)
        order = np.argsort(word)
        word, count = word[order], totals.column("c").to_numpy()[order]
        chance = np.log10((count + 0.1) / (tokens + 0.1 * (distinct + 1)))
        ending = int(np.searchsorted(word, _END))
        sizes, known, base = [], [], []
        for words in words_of(texts.column("text"), SPACES):
            at = np.searchsorted(word, words.keys)
            owner = np.repeat(np.arange(words.texts), np.diff(words.bounds))
            sizes.append(np.diff(words.bounds) + 1)
            known.append(np.bincount(owner, count[at] > 0, minlength=words.texts) + (count[ending] > 0))
            base.append(np.bincount(owner, chance[at], minlength=words.texts) + chance[ending])
        score = np.zeros(texts.num_rows)
        score[scored.column("word").to_numpy()] = scored.column("score").to_numpy()
        whole = lambda parts, kind: pa.array(np.concatenate([np.zeros(0), *parts]).astype(kind))
        return pa.table({
            "id": texts.column("id"), "held": texts.column("held"), "n_tokens": whole(sizes, np.int64), "n_known": whole(known, np.int64),
            "train_tokens": pa.array(np.full(texts.num_rows, tokens)), "base_score": whole(base, np.float64), "score": pa.array(score),
        })

    return tidy_group(run)
