"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before it kept, and the folder of stored tables.  ``run`` writes
every step's result as Parquet in the shared run folder and reads it back for
the next, so a lost executor repeats one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm import contamination, language, packing, repeats, simhash
from feedmill.llm.queries import tokenizer_path
from feedmill.plans.workspace import RunFolder
from feedmill.sources.tables import table_path


def _with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """Documents with a new text and its length, in their own columns."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("bigint")}
    return docs.withColumns({c: new[c] for c in new if c in columns}).select(*columns)


def identify_language(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents without a language; name the language where the label is missing.

    Where no document is labelled, only those without a letter are known to have none.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_languages(docs, model)
    kept = found.where(F.col("lang_pred") != language.UNDETERMINED)
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = simhash.near_duplicate_groups(docs)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of nothing else."""
    found = repeats.remove_repeats(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    left = found.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    return _with_text(left.withColumn("kept_text", text), "kept_text", docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Cut passages of benchmark items; drop documents of nothing else."""
    items = spark.read.parquet(table_path(table_dir, "benchmark"))
    found = contamination.item_hits(docs, items, clean=True)
    left = found.where((F.col("n_hit") == 0) | (F.col("n_hit") < F.col("n_words")))
    return _with_text(left, "clean_text", docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Pieces of tokenized documents and their places in the training sequences."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Packed training sequences from all ``documents`` in ``table_dir``."""
    folder = RunFolder(spark, "corpus")
    docs = spark.read.parquet(table_path(table_dir, "documents"))
    for _, stage in STAGES:
        docs = folder.store(stage(spark, docs, table_dir))
    return docs
