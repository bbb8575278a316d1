"""Prepare a document corpus for training, stage by stage.

Each stage takes ``(spark, docs, base_dir)`` and works on everything that the stage
before kept. Its result is written as Parquet and read again, so a stage can be
repeated alone and no stage recomputes an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import decontamination, language_id, mixing, secrets
from skyledger.llm.near_duplicates import near_duplicate_groups
from skyledger.session import new_run_dir, work_root
from skyledger.sources.tables import read_table


#: Languages of the training mix, as the documents' labels name them.
LANGUAGES = ("de", "en", "es", "fr")


def keep_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents whose predicted language is one of ``LANGUAGES``; texts without a letter have none."""
    model = language_id.fit(docs)
    if model is None:  # no labels to learn from: languages stay untold, but texts with letters have one
        return docs.where(language_id.has_letters("text"))
    found = language_id.identify(docs, model)
    return found.where(F.col("lang_pred").isin(*LANGUAGES)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Rows that repeat in every column count once; rows without an id are in no group and stay."""
    if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():  # texts are shuffled for this only where ids repeat
        work_root(spark)  # makes sure a shared checkpoint folder is set
        docs = docs.dropDuplicates().checkpoint()
    gone = near_duplicate_groups(docs).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.decontaminate(docs, read_table(spark, base_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Blank out passwords, keys and tokens; the documents stay."""
    redacted = secrets.redact_secrets(docs)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tell how many words of each document the training mix takes."""
    return mixing.mix_sources(docs)


STAGES = [
    ("language identification", keep_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``; stages are stored in a fresh shared folder."""
    docs, root = read_table(spark, base_dir, "documents"), new_run_dir(spark, "corpus_pipeline")
    for place, (_, stage) in enumerate(STAGES, 1):
        made = stage(spark, docs, base_dir)
        made.write.parquet(f"{root}/stage_{place}")
        docs = spark.read.schema(made.schema).parquet(f"{root}/stage_{place}")
    return docs
