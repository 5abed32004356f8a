"""The corpus operators applied to the tables of a data folder.

Each function takes a session and the folder that holds ``documents.parquet``,
``pages.parquet`` and ``benchmark.parquet``, works on the whole table and
returns one row per document, page or piece. Tokenizer files come from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm import close_vectors, contamination, fingerprints, language, near_duplicates, packing, pii, token_counts, token_files, urls, warc
from platewise.session import work_path

#: Verdicts for hosts with their subdomains, by the start of the path.
URL_RULES = [
    urls.Rule("allow", "org", "/"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> F.Column:
    """A fifth of the documents, by checksum of the id; no language is learned from them."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per document under a unigram vocabulary."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with a mark on those not learned from."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit(docs, ~held_out(), "doc_id", "text", "lang")
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def web_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page, reads the archives back and lists their records."""
    folder = work_path(spark, "web-archive")
    index = warc.write_bundles(_table(spark, data_dir, "pages"), folder)
    records = warc.read_bundles(index, folder, payloads=False)
    return records.select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    return contamination.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and checksum of pattern spans, and all spans."""
    docs = _table(spark, data_dir, "documents")
    found = pii.find_personal_data(docs.select("doc_id", "text"), pii.fit_tagger(docs))
    base = F.split("base_spans", ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter(base, lambda s: s.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")

    # All spans in one order: by kind as listed, then by start.
    every = F.filter(F.concat(base, F.split("added_spans", ",")), lambda s: s != "")
    kinds = F.array(*map(F.lit, pii.KINDS))
    keyed = F.transform(every, lambda s: F.struct(
        F.array_position(kinds, F.split_part(s, F.lit(":"), F.lit(1))).alias("k"),
        F.split_part(s, F.lit(":"), F.lit(2)).cast("int").alias("start"), s.alias("span"),
    ))
    spans = F.array_join(F.transform(F.array_sort(keyed), lambda x: x["span"]), ",")
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2("base_spans", 256).alias("base_sha256"), spans.alias("spans"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return urls.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into token sequences of at most 1024 ids."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of documents and of their edited texts."""
    return fingerprints.fingerprint_edits(_table(spark, data_dir, "documents"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the corpus as coded token files, reads them back and lists their documents."""
    folder = work_path(spark, "token-files")
    files = token_files.write_token_files(_table(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(files, folder)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicates.find_near_duplicates(_table(spark, data_dir, "documents"))


def close_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly parallel embeddings; the one with the smallest id of each is kept."""
    found = close_vectors.find_close_vectors(_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
