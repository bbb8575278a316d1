"""Corpus jobs over a data folder: each takes ``(spark, base_dir)`` and returns a DataFrame.

A data folder holds ``documents.parquet`` (doc_id, text, lang, source),
``benchmark.parquet`` (item_id, text), ``labels.parquet`` (doc_id, toxic) and
``embeddings.parquet`` (vec_id, embedding, label).
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (decontamination, language_id, language_model, manifest, mixing, secrets, sharding, simhash, substring_dedup, suffix_dedup,
                           toxicity, vector_codes)
from skyledger.llm.near_duplicates import near_duplicate_groups
from skyledger.session import new_run_dir, work_root
from skyledger.sources.tables import read_table


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint every document and a copy of it whose second half is replaced by
    the start of the next document, and tell how alike the fingerprints are.

    For every twentieth document, ``n_near`` counts the other documents within three bits of
    its fingerprint. Documents without an id have no successor and are left out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    pairs = simhash.with_next(docs, "doc_id", "text", "next_text").withColumn("edited", edited)
    facts = pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    marked = facts.join(simhash.fingerprints_of(pairs, "doc_id", {"fp": "text", "edited_fp": "edited"}), "doc_id")
    work_root(spark)  # makes sure a shared checkpoint folder is set
    following = simhash.with_next(marked.checkpoint(), "doc_id", "fp", "next_fp").withColumn("fingerprint", F.col("fp"))
    return simhash.count_near(following, F.col("doc_id") % 20 == 0, "n_near").select(
        "doc_id", "n_chars", "edited_sha256",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.lower(F.lpad(F.hex("edited_fp"), 16, "0")).alias("edited_fingerprint"),
        simhash.likeness(F.col("fp"), F.col("edited_fp")).alias("near_edited"),
        simhash.likeness(F.col("fp"), F.col("next_fp")).alias("near_next"), "n_near",
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix with weights 5, 2, 1 by source takes."""
    return mixing.mix_sources(read_table(spark, base_dir, "documents")).drop("source")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of the basic kinds' spans."""
    found = secrets.find_secrets(read_table(spark, base_dir, "documents"))
    basic = [rule.kind for rule in secrets.BASE_RULES]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    of_kind = lambda *kinds: F.filter("secrets", lambda s: s.kind.isin(*kinds))
    return found.select(
        "doc_id", *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in basic],
        F.sha2(listed(of_kind(*basic)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def _fold(parts: int) -> Column:
    """Which of ``parts`` folds a document is in."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the labels is held out."""
    docs = read_table(spark, base_dir, "documents")
    model = language_id.fit(docs.where(_fold(4) != 2))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is toxic; a quarter of the labels is held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit(docs.where(_fold(4) != 2).join(labels, "doc_id"))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove runs of 13 words that an earlier document already has."""
    return substring_dedup.remove_repeated_passages(read_table(spark, base_dir, "documents"))


def strings_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove strings of 400 bytes that occur more than once in the corpus."""
    return suffix_dedup.remove_repeated_strings(read_table(spark, base_dir, "documents"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles, and keep one of each group."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a language model of nine tenths of them."""
    scored = language_model.score_texts(read_table(spark, base_dir, "documents"), _fold(10) != 0)
    return scored.select("doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find runs of ten words that documents share with benchmark items."""
    found = decontamination.find_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    hit = decontamination.covered_words(F.col("hits"))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector as 16 bytes, with its error and that of all vectors with its label."""
    vectors = read_table(spark, base_dir, "embeddings")
    books = vector_codes.fit(vectors)
    listed = books.reshape(len(books), 16, -1).transpose(1, 0, 2).ravel() if books.size else books.ravel()
    digest = sha256(",".join(map(str, listed.tolist())).encode()).hexdigest()
    coded = vector_codes.encode(vectors, books).select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error")
    work_root(spark)  # makes sure a shared checkpoint folder is set
    summed = vector_codes.group_total(coded.checkpoint(), "label", "error", "label_error")
    return summed.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def dataset_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """A manifest of all documents, and an audit of it against a copy in which every
    third text lost its capitals: the documents whose proof no longer leads to the root."""
    docs = read_table(spark, base_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars"]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaves = docs.select(
        "doc_id", "lang", manifest.row_digest(*columns, "text").alias("leaf"),
        F.when(_fold(3) == 0, manifest.row_digest(*columns, lowered)).alias("changed"),
    )
    made = manifest.write_manifest(leaves, new_run_dir(spark, "manifest"), "lang", "doc_id", "leaf")
    found = manifest.folded(F.coalesce("changed", "leaf"), "proof")
    return made.proofs.select(
        "doc_id", "leaf", "subroot", F.lit(made.root).cast("string").alias("root"), manifest.proof_digest("proof").alias("proof_sha256"),
        found.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_shards(spark: SparkSession, base_dir: str, shards: int = 8) -> DataFrame:
    """The shard of every document, its place there, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    facts = read_table(spark, base_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.place_in_shards(facts, shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", sharding.shard_of("doc_id", shards + 1).alias("grown_shard"))
