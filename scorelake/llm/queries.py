"""Jobs that run each corpus operator on a directory of tables, with production parameters.

Where an operator returns texts, ids or spans, the job returns their SHA-256 digests, which are
small enough to store and compare between runs.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.errors import ScorelakeError
from scorelake.llm import quality, secret_scan, topk, warc
from scorelake.llm.bpe import BpeTokenizer
from scorelake.llm.capture_index import build_capture_index
from scorelake.llm.decontamination import Decontaminator
from scorelake.llm.jaccard import JaccardJoin
from scorelake.llm.licenses import with_licenses
from scorelake.llm.sharding import HilbertSharding
from scorelake.llm.substrings import deduplicate_substrings
from scorelake.sources.inputs import read_table
from scorelake.sources.scratch import new_folder, stage

TOKENIZER_FILE = "word_bpe_49k.json"


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ``benchmark`` items that occur in ``documents``, one row per item-document pair."""
    items = read_table(spark, data_dir, "benchmark").select("item_id", "text")
    return Decontaminator().leaks(_read_texts(spark, data_dir), items)


def archived_captures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``pages`` to WARC archives, read them back and return their merged index."""
    pages = read_table(spark, data_dir, "pages")
    archives = warc.write_archives(pages, out_dir or new_folder(spark, "archives"))
    return build_capture_index(archives).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "timestamp", "capture_no", "position"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's declared licences and their most restrictive category."""
    return with_licenses(_read_texts(spark, data_dir)).drop("text")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document; count its tokens and hash its token ids and decoded text."""
    encoded = load_tokenizer(tokenizer).encode(
        _read_texts(spark, data_dir), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return JaccardJoin(shingle_words=3, threshold=0.9).groups(
        _read_texts(spark, data_dir)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a quarter of ``labels`` from training."""
    features = stage(
        quality.featurize_documents(_read_texts(spark, data_dir)), "statistics"
    )
    labels = training_labels(read_table(spark, data_dir, "labels"))
    scored = quality.QualityModel.fit(features, labels).score(features)
    predicted = (F.col("score") >= quality.ACCEPT_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words seen in earlier documents and hash the remaining text."""
    normalized_text = F.trim(F.regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    return deduplicate_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by pattern, and list all of them as ``kind:start:end``.

    A pattern's span covers the full match, so an assignment's span starts at its keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column) -> Column:
        rank = F.array_position(F.lit(list(secret_scan.KINDS)), secret.kind)
        span = F.concat_ws(":", secret.kind, secret.match_start, secret.end)
        return F.struct(
            secret.match_start.alias("start"), rank.alias("rank"), span.alias("span")
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["span"], ","
        )

    docs = _read_texts(spark, data_dir)
    scanner = secret_scan.SecretScanner().adapted_to(docs)
    kinds = list(secret_scan.PATTERNS)
    return scanner.scan(docs).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the five others with the highest quantised inner product."""
    vector = topk.quantise(F.col("embedding"), scale=256).alias("vector")
    vectors = stage(
        read_table(spark, data_dir, "embeddings").select("vec_id", vector), "vectors"
    )
    return topk.TopKSearch(k=5).search(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of equal row count, clustered by language, source and size.

    ``grown_shard`` is null: adding a shard moves every boundary, so no row has a fixed new shard.
    """
    sharding = HilbertSharding(shards=24)
    return sharding.assign(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "size",
            "text_crc32",
            F.lit(sharding.law).alias("law"),
            "shard",
            "slot",
        ),
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def training_labels(labels: DataFrame) -> DataFrame:
    """Return the training split of ``labels``, excluding the holdout set."""
    return labels.filter(~_is_held_out())


def load_tokenizer(path: str | None = None) -> BpeTokenizer:
    """Load a local tokenizer file, defaulting to the word-level one in ``$TOKENIZER_DIR``."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ScorelakeError("Name a tokenizer file, or its folder in TOKENIZER_DIR.")
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return BpeTokenizer.from_json(file.read_text(encoding="utf-8"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
