"""The corpus operators applied to a folder of stored tables.

Each function takes the session and the folder with ``documents``, ``pages``,
``embeddings`` and ``benchmark`` and returns one row per input row or piece,
with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm import (
    contamination,
    hidden_markov,
    html_text,
    infilling,
    language,
    neighbours,
    packing,
    periodic_runs,
    repeats,
    secret_scan,
    shards,
    simhash,
    warc,
)
from feedmill.llm.text import id_remainder
from feedmill.plans.workspace import new_run_dir
from feedmill.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(name: str = WORD_TOKENIZER) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(table_dir, name))


def near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = simhash.near_duplicate_groups(_table(spark, table_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Main text of every page."""
    found = html_text.extract_main_text(_table(spark, table_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from training."""
    docs = _table(spark, table_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder("doc_id", 3) == 1
    model = language.fit_languages(docs.where(~held_out))
    found = language.identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def repeated_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Words removed from each document because their passage starts in an earlier one."""
    found = repeats.remove_repeats(_table(spark, table_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle over eight equal shards."""
    text = F.col("text").cast("binary")
    docs = _table(spark, table_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
    )
    return shards.shuffled_shards(docs, "doc_id", ["size", "text_crc32"], 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def embedding_neighbours(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest_neighbours(_table(spark, table_dir, "embeddings"), "vec_id % 100 = 0")


def text_likelihoods(spark: SparkSession, table_dir: str) -> DataFrame:
    """Log probability of every document under a model trained on nine tenths of them."""
    docs = _table(spark, table_dir, "documents").select("doc_id", "text")
    return hidden_markov.score_texts(docs.withColumn("held_out", id_remainder("doc_id", 10) == 0), "held_out")


def benchmark_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Words of each document that stand in a passage of a benchmark item."""
    docs = _table(spark, table_dir, "documents").select("doc_id", "text")
    found = contamination.item_hits(docs, _table(spark, table_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write all pages to a web archive and return its records as read back."""
    folder = new_run_dir(spark, "warc")
    warc.write_archive(_table(spark, table_dir, "pages"), folder, captured_at="2024-01-01T00:00:00Z")
    return warc.read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents as tokens in sequences of 2048."""
    return packing.pack(_table(spark, table_dir, "documents"), tokenizer_path())


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one repeated most, and digests.

    The run with the greatest length for its period counts, compared exactly; of
    equal ones the first, which is also the one with the smaller period.
    """
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    best = F.reduce(
        F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))),
        F.get("runs", F.lit(0)),
        lambda top, run: F.when(run["length"] * top["period"] > top["length"] * run["period"], run).otherwise(top),
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))))
    return (
        found.withColumn("best", best)
        .withColumn("lines", F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""))
        .select(
            "doc_id",
            F.size("runs").cast("bigint").alias("n_runs"),
            "best.start",
            "best.length",
            "best.period",
            F.expr("1000 * best.length div best.period").alias("exponent_milli"),
            F.sha2("lines", 256).alias("runs_sha256"),
            F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
        )
    )


def document_secrets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Secrets in every document: how many each pattern finds, and where all of them stand."""
    found = secret_scan.find_secrets(_table(spark, table_dir, "documents").select("doc_id", "text"))
    patterns = secret_scan.KINDS[:3]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [F.array_size(F.array_remove(kinds, kind)) for kind in patterns]
    counts = [(F.array_size(kinds) - n).cast("bigint").alias(f"n_{kind}") for n, kind in zip(counts, patterns)]
    by_pattern = F.filter("secrets", lambda s: s["kind"].isin(*patterns))
    return found.select(
        "doc_id", *counts, F.sha2(joined(by_pattern), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans")
    )


def infilling_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and the text rebuilt from that."""
    docs = _table(spark, table_dir, "documents").select("doc_id", "text")
    found = infilling.fill_in_middle(docs)
    return found.select(
        "doc_id",
        F.char_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
