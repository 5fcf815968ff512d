"""Reports that each apply one operator to a whole table in a data directory.

For operators that output text, spans or files, the report returns counts and digests, so that two
runs can be compared without transferring the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.errors import SetupError
from doorstep.llm import (
    backoff,
    decontamination,
    html_extraction,
    jaccard,
    maxscore,
    packing,
    quality,
    secret_scan,
    substring_dedup,
    warc,
)
from doorstep.llm.corpus import read_table, select_texts
from doorstep.sources.tables import resolve_output_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in every document.

    `spans` lists all findings as kind:start:end, sorted by start, then kind. `base_sha256` is the
    digest of that list without the opaque tokens, which depend on the rest of the corpus. `n_live`
    counts likely credentials confined to one or a few owners, and `n_examples` counts findings
    shared by many owners.
    """
    docs = read_table(spark, data_dir, "documents")
    kind, verdict = F.col("kind"), F.col("verdict")
    kind_order = F.array_position(
        F.lit([p.name for p in secret_scan.SECRET_PATTERNS]), kind
    )
    span = F.struct(
        "start", kind_order, F.concat_ws(":", kind, "start", "end").alias("text")
    )

    def format_spans(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.when(condition, span)))["text"], ","
        )

    kind_filters = {f"n_{p.name}": kind == p.name for p in secret_scan.BASE_PATTERNS}
    verdict_filters = {"n_live": verdict == "live", "n_examples": verdict == "example"}
    secret_stats = (
        secret_scan.find_secrets(docs)
        .groupBy("doc_id", "text_hash")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in (kind_filters | verdict_filters).items()
            ),
            format_spans(kind != secret_scan.OPAQUE_PATTERN.name).alias("base"),
            format_spans(F.lit(True)).alias("spans"),
        )
    )
    doc_keys = select_texts(docs).select(
        "doc_id", F.xxhash64("text").alias("text_hash")
    )
    return doc_keys.join(secret_stats, ["doc_id", "text_hash"], "left").select(
        "doc_id",
        *(F.zeroifnull(name).alias(name) for name in kind_filters),
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
        *(F.zeroifnull(name).alias(name) for name in verdict_filters),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive every page as a WARC record in `output_dir`, then read back the record metadata."""
    archive = warc.Archive(spark, resolve_output_dir(spark, output_dir))
    archive.add_pages(read_table(spark, data_dir, "pages"))
    return warc.parse_captures(archive.records()).select(
        warc.extract_page_id(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.extract_page_id(F.col("refers_to")).alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document.

    `kept_sha256` is the digest of the remaining words, joined by single spaces.
    """
    deduplicated = substring_dedup.remove_duplicate_spans(
        read_table(spark, data_dir, "documents")
    )
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and return the position of each piece."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_plan(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Return each piece's position in its document and sequence, and the CRC-32 of its token ids.

    `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR. Set `with_ids` to include
    the `ids` column, which `packing.assemble_sequences` requires.
    """
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SetupError(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    path = os.path.join(directory, TOKENIZER_FILE)
    pieces = packing.tokenize_and_split(docs, path, END_OF_DOCUMENT, by_word=True)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    extra_columns = ["ids"] if with_ids else []
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        *columns, *extra_columns
    )
    packed = packing.place_pieces(checksummed, packing.count_groups(docs))
    return packed.select(*columns, "sequence_id", "offset", *extra_columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document is `contaminated` and count the benchmark items it matches."""
    docs = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    leak_stats = leaks.groupBy("doc_id").agg(
        F.size(F.collect_set(F.struct("item_id"))).cast("long").alias("n_items"),
        F.max("share").alias("largest_share"),
    )
    return (
        select_texts(docs)
        .join(leak_stats, "doc_id", "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            *(F.zeroifnull(name).alias(name) for name in ("n_items", "largest_share")),
        )
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document against those labelled good and flag whether it is `selected`."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.select_by_importance(docs, labels)


def nearest_vectors(
    spark: SparkSession, data_dir: str, every: int = 50, k: int = 5
) -> DataFrame:
    """Find the top `k` neighbours by inner product for embeddings with ids divisible by `every`."""
    vectors = maxscore.quantize(read_table(spark, data_dir, "embeddings"))
    queries = vectors.where(F.col("id") % every == 0)
    return maxscore.search_top_k(vectors, queries, k).withColumnRenamed("id", "vec_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page and its length in code points."""
    extracted = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a leave-one-out trigram model."""
    return backoff.score_leave_one_out(read_table(spark, data_dir, "documents"))


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of 0.9 or more."""
    config = jaccard.SimilarityConfig(shingle_words=3, percent=90)
    return jaccard.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), config
    )
