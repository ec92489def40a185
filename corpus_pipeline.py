"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages but the last preserve their input columns, regardless of name. Every stage processes
text of any length without truncation and returns an empty DataFrame for empty input.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from packflow.llm.corpus import columns_except, read_corpus
from packflow.llm.jaccard_join import drop_near_duplicates
from packflow.llm.language import LanguageModel, fit_language_model, identify_languages
from packflow.llm.packing import tokenize_and_chunk, pack_pieces
from packflow.llm.queries import WORD_TOKENIZER
from packflow.llm.segments import tokenizer_path
from packflow.llm.substring_dedup import deduplicate_substrings
from packflow.llm.toxicity import fit_toxicity, score_toxicity
from packflow.session import scratch_scope, scratch_table

logger = logging.getLogger(__name__)

MIN_LANGUAGE_SCORE = 0.65
MIN_FAMILIARITY = 0.6
MAX_TOXICITY = 0.5


def keep_identified_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents confidently identified as a ``wanted`` language (default: any known language).

    Drops text that is null, has no letters, is gibberish or uses an unknown script. If ``model`` is
    omitted, one is trained on the ``lang`` column. If the model has no languages, a warning is
    logged and all documents containing a letter are kept. Duplicate rows and rows with a null id
    are evaluated independently.
    """
    model = model or fit_language_model(docs)
    if unknown := sorted(set(wanted or ()) - set(model.languages)):
        raise ValueError(f"the model has not learned the wanted languages {unknown}")
    if not model.languages:
        logger.warning(
            "no document names its language, so all that have a letter are kept"
        )
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_confident = (col("score") >= MIN_LANGUAGE_SCORE) & (
        col("familiarity") >= MIN_FAMILIARITY
    )
    scored_df = identify_languages(_pack_original_columns(docs), model)
    return scored_df.filter(
        is_confident & col("lang_pred").isin(*wanted or model.languages)
    ).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    Null or empty text is non-toxic. Duplicate rows and rows with a null id are scored independently.
    """
    model = fit_toxicity(docs, read_corpus(spark, sf_dir, "labels"))
    scored_df = score_toxicity(_pack_original_columns(docs), model)
    return scored_df.filter(col("score") < MAX_TOXICITY).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% similarity on five-word shingles).

    Documents with null or empty text never match and are kept. Rows with a null id are dropped.
    For duplicate ids, the row whose text sorts last is kept.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 20 or more words, and drop documents left with no words.

    Documents with null or empty text are kept unchanged. Rows with a null id are dropped. For
    duplicate ids, the row whose text sorts last is kept.
    """
    deduped_df = deduplicate_substrings(_pack_original_columns(docs, "text")).filter(
        "n_removed = 0 or n_removed < n_words"
    )
    deduped_df = deduped_df.select("row.*", "text").withColumn(
        "n_chars", length("text").cast("long")
    )
    return deduped_df.select(*columns_except(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack each chunk, with its ids, into a 2,048-token sequence.

    Null or empty text yields one chunk with the EOS token. Duplicate rows are chunked separately.
    """
    return pack_pieces(tokenize_and_chunk(docs, tokenizer_path(WORD_TOKENIZER)))


STAGES = [
    ("language_id", keep_identified_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    with scratch_scope(spark) as scope:
        for _, stage in STAGES[:-1]:
            docs = scratch_table(stage(spark, docs, sf_dir))
        return scope.keep(STAGES[-1][1](spark, docs, sf_dir))


def _pack_original_columns(docs: DataFrame, *excluded_cols: str) -> DataFrame:
    """Select the id and text, nesting the input columns in a ``row`` struct to avoid collisions."""
    return docs.select(
        "doc_id", "text", struct(*columns_except(docs, *excluded_cols)).alias("row")
    )
