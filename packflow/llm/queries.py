"""Queries that run the operators on full corpus tables with production settings and report digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from packflow.llm import bpe
from packflow.llm.corpus import in_fold, read_corpus, split_words
from packflow.llm.embedding_dedup import find_embedding_duplicates
from packflow.llm.jaccard_join import jaccard_join
from packflow.llm.language import fit_language_model, identify_languages
from packflow.llm.packing import tokenize_and_chunk, pack_pieces
from packflow.llm.pii import find_pii, listed, filter_spans_by_kind
from packflow.llm.pii_kinds import BASE_KINDS
from packflow.llm.segments import tokenizer_path
from packflow.llm.substring_dedup import deduplicate_substrings
from packflow.llm.token_counts import count_tokens
from packflow.llm.toxicity import fit_toxicity, score_toxicity

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count bytes and tokens per document and flag documents longer than ``limit`` tokens."""
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    counts_df = count_tokens(read_corpus(spark, data_dir), tokenizer_file)
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and a hash of the rest."""
    kept_sha256 = sha2(array_join(split_words("text"), " "), 256).alias("kept_sha256")
    deduplicated_df = deduplicate_substrings(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated_df.select("doc_id", "n_words", "n_removed", kept_sha256)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links, component and representative flag at 0.9 cosine similarity."""
    return find_embedding_duplicates(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.9
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with one of five label folds held out."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(0, folds=5)
    model = fit_toxicity(docs, read_corpus(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored_df = score_toxicity(docs, model)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "evidence"
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 85% Jaccard similarity of 4-word shingles."""
    components_df = jaccard_join(
        read_corpus(spark, data_dir), width=4, percent=85, count_links=False
    )
    return components_df.select("doc_id", "n_shingles", "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with one of three folds held out."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(1, folds=3)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def encoding_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return bpe.round_trip(read_corpus(spark, data_dir), tokenizer_file).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's placement and checksum."""
    pieces = tokenize_and_chunk(
        read_corpus(spark, data_dir), tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""
    count_columns = (
        size(filter_spans_by_kind("spans", kind)).cast("long").alias(f"n_{kind.name}")
        for kind in BASE_KINDS
    )
    return find_pii(read_corpus(spark, data_dir)).select(
        "doc_id",
        *count_columns,
        sha2(listed(filter_spans_by_kind("spans", *BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        listed("spans").alias("spans"),
    )
