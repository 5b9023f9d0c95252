"""Predefined queries that each take ``(spark, data_dir)`` and apply one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.llm import (
    jaccard,
    language,
    main_text,
    neighbours,
    packing,
    privacy,
    quality,
    sentence_pieces,
    sharding,
    substring_dedup,
)
from curbflow.llm.documents import text_or_empty
from curbflow.llm.word_cache import resolve_tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
QUERY_EVERY = 50


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return per-document removal counts and a hash of the remaining text."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return substring_dedup.find_repeats(read_table(spark, data_dir), window=100).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85 on 4-word shingles."""
    groups = jaccard.near_duplicate_groups(
        read_table(spark, data_dir), words=4, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir)
    predictions = language.identify_language(
        docs, language.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
    )


def token_pieces(docs: DataFrame) -> DataFrame:
    """Encode documents with the word tokenizer into pieces of at most 4096 token ids, each with a checksum."""
    pieces = packing.tokenize_into_pieces(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT, word_by_word=True
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into sequences of at most 4096 tokens and return each piece's position."""
    return packing.pack(token_pieces(read_table(spark, data_dir)).drop("ids"))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and check that the ids decode back to the original text."""
    encoded = sentence_pieces.encode(
        read_table(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL), verify=True
    )
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, along with the spans of the PII and of disclosure terms."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return privacy.find_personal_data(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in privacy.BASE_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*privacy.BASE_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def minimax_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    summaries = read_table(spark, data_dir).select(
        "doc_id",
        sharding.document_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        sharding.text_digest().alias("digest"),
    )
    sharded = sharding.assign_shards(
        summaries, shards=16, size=F.col("size"), group=F.col("digest")
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors),
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0),
        5,
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count metrics, distances to the corpus's language references, and ``kept`` flag."""
    docs = read_table(spark, data_dir)
    evaluated = quality.evaluate_quality(docs, quality.learn_references(docs))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "char_distance", "word_distance"
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text with a classifier trained on pages whose markup identifies it."""
    pages = read_table(spark, data_dir, "pages")
    extracted = main_text.extract_main_text(
        pages, main_text.fit_weights_to_markup(pages)
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
