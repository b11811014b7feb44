"""Named jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dalens.llm import boilerplate, bpe, chat, decontaminate, grading, neardup, personal, phrases, repeats, scoring, shards, tokenfiles, vectors
from dalens.session import scratch_folder
from dalens.sources.tables import read_table

SHARDS = 40


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, text`` of the documents table."""
    return read_table(spark, folder, "documents").select("doc_id", "text")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, digest of the token ids and digest of the decoded text of every document."""
    coded = bpe.encoded_and_decoded(documents(spark, folder), bpe.vocabulary())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of near equal bytes, words and rows; equal texts stay together."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, folder).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        (F.length(text) - F.length(F.translate(text, " \n\t", "")) + 1).alias("words"),
        F.xxhash64(text).alias("same_text"),
    )
    placed = shards.in_shards(rows, "doc_id", "same_text", ["size", "words"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, rating``: 0 for toxic documents, 1 for poor ones, 2 for good ones."""
    labels = read_table(spark, folder, "labels")
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2).alias("rating"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade and chance of the best grade of every document, and whether to keep it."""
    docs = documents(spark, folder)
    grader = grading.fitted_grader(docs, rated_documents(spark, folder))
    return grading.graded(docs, grader).select("doc_id", "expected_grade", "top_chance", (F.col("top_chance") >= 0.5).alias("keep"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a ten-word passage of a benchmark item, and the items found."""
    found = decontaminate.with_passages(documents(spark, folder), read_table(spark, folder, "benchmark"))
    hit = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates: at least 85 % of all four-word shingles shared, over any chain of links."""
    return neardup.near_duplicate_classes(documents(spark, folder), size=4, percent=85)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector, among all other vectors."""
    table = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return vectors.nearest(table, table.where("vec_id % 100 = 0"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on many documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return boilerplate.without_boilerplate(docs, "source", dropped="n_dropped")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under an attention model and a word frequency baseline.

    One document in ten, by a checksum of its id, is held out of the training.
    """
    docs = documents(spark, folder).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
    return scoring.scored(docs, "held_out", bpe.vocabulary())


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers of every document; counts are of pattern matches."""
    found = personal.with_personal_data(documents(spark, folder))
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    own = F.filter("spans", lambda s: s["pattern"])
    kinds = F.transform(own, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(shown(own), 256).alias("base_sha256"), shown(F.col("spans")).alias("spans"))


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from packed files written for this call.

    Every document ends with id 1.
    """
    target = scratch_folder(spark, "tokens")
    tokenfiles.write_tokens(documents(spark, folder), target, bpe.vocabulary(), end_id=1)
    return tokenfiles.ids_checksum(tokenfiles.read_tokens(spark, target)).withColumnRenamed("key", "doc_id")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Turns and learned text of every conversation, as digests of what its formatted text gives back."""
    read = chat.read_back(chat.formatted(chat.conversations(rows)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document, the one with the greatest exponent, and digests of runs and collapsed text."""
    found = repeats.without_repeats(docs.select("doc_id", "text"))
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most of all."""
    return phrases.collocations(read_table(spark, folder, "documents").select("lang", "text"))
