"""Toxicity scoring with a lexicon learned from labelled examples."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    log1p,
    sequence,
    sort_array,
    sqrt,
    xxhash64,
)

from packflow.llm.abuse import AbuseScorer, Lexicon, WordSplitter
from packflow.llm.batches import (
    slice_by_bytes,
    broadcast_factory,
    to_list,
    with_arrow_columns,
)
from packflow.llm.corpus import text_or_empty
from packflow.llm.fingerprints import sketch
from packflow.llm.lexicon import LexiconTrie
from packflow.session import scratch_scope, scratch_table

_SLICE_BYTES = 1 << 21
_STEM_LENGTH_RANGE = (4, 8)
_MIN_WEIGHT = 0.45
_DUPLICATE_SKETCH_SIZE = 8
_PRIOR_STRENGTH = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic regression coefficients (intercept, evidence, evidence density)."""

    lexicon: Lexicon
    coefficients: tuple[float, float, float] = (-4.0, 4.0, 2.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, along with its inputs, ``evidence`` and ``n_words``.

    Every word in ``text`` is matched against the lexicon, allowing for misspellings, and weighted by
    its context window: quotation lowers the weight and direct address raises it. Null or empty text
    has no evidence and gets the minimum score. Long texts are processed in overlapping chunks.
    Rows, including duplicates, are scored independently with no shuffle. Empty input returns no rows.
    """
    get_scorer = broadcast_factory(
        docs.sparkSession, lambda: AbuseScorer(model.lexicon)
    )
    coefficients = np.array(model.coefficients)

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, ...]:
        evidence, n_words = get_scorer()(texts)
        return (
            _logistic(_build_features(evidence, n_words) @ coefficients),
            evidence,
            n_words,
        )

    schema = "score double, evidence double, n_words long"
    return with_arrow_columns(
        docs, schema, score_batch, text_or_empty(), slice_bytes=_SLICE_BYTES
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Mapping[str, float] | None = None,
    max_examples: int = 200_000,
) -> ToxicityModel:
    """Fit a model on document ``text``, using the ``toxic`` column (1 or 0) of ``labels``.

    The only size limit is ``max_examples``: up to that many labelled documents are sampled by hash,
    so the labels can be broadcast without shuffling the texts. A word becomes a term if the lower
    confidence bound on its toxic rate is about 50% or more, which requires at least four examples.
    A prefix becomes a stem if the words starting with it meet the same criterion. These are merged
    with ``known_terms``, and any false positive matches in clean examples are allowlisted.

    Near-duplicates of a toxic text share the weight of one example; otherwise all its rare words
    would appear toxic. Null labels and ids are ignored, and conflicting labels resolve to toxic.
    With no examples, the lexicon contains only ``known_terms``.
    """
    labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    labels = broadcast(labels.orderBy(xxhash64("doc_id")).limit(max_examples))
    with scratch_scope(docs.sparkSession):
        examples = docs.select("doc_id", text_or_empty().alias("text")).join(
            labels, "doc_id"
        )
        examples = _with_sample_weights(scratch_table(examples))
        word_counts = scratch_table(_count_words(examples))
        terms = _select_toxic_terms(word_counts) | dict(known_terms or {})
        lexicon = Lexicon(terms, _select_toxic_terms(_count_stems(word_counts)))
        lexicon = replace(lexicon, harmless=_find_false_positives(word_counts, lexicon))
        return _calibrate(examples, ToxicityModel(lexicon))


def _with_sample_weights(examples: DataFrame) -> DataFrame:
    """Add ``weight``, downweighting toxic examples by the median frequency of their sketch hashes."""
    hashes = explode(sketch("text", _DUPLICATE_SKETCH_SIZE)).alias("hash")
    hashes = scratch_table(examples.filter("toxic").select("doc_id", hashes))
    sorted_counts = sort_array(collect_list("count"))
    median_count = get(sorted_counts, (count("*") / 2).cast("int")).alias("copies")
    duplicate_counts = (
        hashes.join(hashes.groupBy("hash").count(), "hash")
        .groupBy("doc_id")
        .agg(median_count)
    )
    near_duplicates = broadcast(scratch_table(duplicate_counts.filter("copies > 1")))
    weight = expr("1 / nvl(copies, 1)")
    return examples.join(near_duplicates, "doc_id", "left").withColumn("weight", weight)


def _count_words(examples: DataFrame) -> DataFrame:
    """Return each word's weighted document frequency in ``toxic`` and ``clean`` examples."""
    get_splitter = broadcast_factory(examples.sparkSession, WordSplitter)

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, words, word_starts, text_bounds = get_splitter()(
            get_splitter().shortened(batch["text"])
        )
        words = pc.dictionary_encode(words)
        text_indices = np.repeat(
            np.arange(len(batch)), np.diff(np.searchsorted(word_starts, text_bounds))
        )
        pairs = np.sort(text_indices << 32 | words.indices.to_numpy())
        text_indices, word_ids = np.divmod(
            pairs[np.diff(pairs, prepend=-1) != 0], 1 << 32
        )
        bins = (
            2 * word_ids + batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
        )
        weight_sums = np.bincount(
            bins, batch["weight"].to_numpy()[text_indices], 2 * len(words.dictionary)
        )
        clean, toxic = weight_sums.astype(float).reshape(-1, 2).T
        entries = words.dictionary.cast(pa.string())
        return pa.record_batch({"entry": entries, "toxic": toxic, "clean": clean})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                count_batch(batch[batch_slice])
                for batch_slice in slice_by_bytes(batch["text"], _SLICE_BYTES)
            )

    weighted_examples = examples.select("text", "toxic", "weight")
    grouped_counts = weighted_examples.mapInArrow(
        count_partition, "entry string, toxic double, clean double"
    ).groupBy("entry")
    # Round so that the result does not depend on floating-point summation order.
    return grouped_counts.agg(
        *(F.round(F.sum(name), 6).alias(name) for name in ("toxic", "clean"))
    )


def _count_stems(word_counts: DataFrame) -> DataFrame:
    """Count the distinct mostly ``toxic`` and mostly ``clean`` words for each prefix."""
    prefix_lengths = explode(sequence(*map(lit, _STEM_LENGTH_RANGE))).alias("letters")
    stems = word_counts.select("*", prefix_lengths).filter("letters < length(entry)")
    return stems.groupBy(expr("left(entry, letters)").alias("entry")).agg(
        F.round(F.sum(expr("if(toxic > clean, least(toxic, 1), 0)")), 6).alias("toxic"),
        count_if(expr("toxic <= clean")).alias("clean"),
    )


def _select_toxic_terms(counts: DataFrame) -> dict[str, float]:
    term_weights = counts.select(
        "entry", _wilson_lower_bound(col("toxic"), col("clean")).alias("weight")
    )
    return dict(term_weights.filter(col("weight") >= _MIN_WEIGHT).collect())


def _wilson_lower_bound(successes: Column, failures: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval for the success rate."""
    trials = successes + failures
    return (
        successes + z * z / 2 - z * sqrt(successes * failures / trials + z * z / 4)
    ) / (trials + z * z)


def _find_false_positives(word_counts: DataFrame, lexicon: Lexicon) -> frozenset[str]:
    """Return words that match the lexicon but recur mostly in clean texts, excluding exact terms."""
    get_trie = broadcast_factory(
        word_counts.sparkSession, lambda: LexiconTrie(lexicon.terms, lexicon.stems)
    )
    scored_words = with_arrow_columns(
        word_counts.filter("clean > 1 and clean > toxic"),
        "weight double",
        lambda entries: [get_trie().weights(to_list(entries))],
        col("entry"),
    )
    matches = scored_words.filter("weight > 0").select("entry")
    return frozenset(row.entry for row in matches.collect()).difference(lexicon.terms)


def _calibrate(examples: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit the coefficients on binned examples, with weak L2 regularisation towards the defaults."""
    bins = score_toxicity(examples, model).groupBy(
        F.round(log1p("evidence"), 1), F.round(log1p("n_words"), 1), "toxic"
    )
    log_evidence, log_n_words, labels, weights = (
        np.array(bins.sum("weight").collect(), float).reshape(-1, 4).T
    )
    features = _build_features(np.expm1(log_evidence), np.expm1(log_n_words))
    prior = np.array(model.coefficients)

    def compute_loss(coefficients: np.ndarray) -> float:
        log_loss = weights @ np.logaddexp(
            0, (1 - 2 * labels) * (features @ coefficients)
        )
        return log_loss + _PRIOR_STRENGTH / 2 * np.sum((coefficients - prior) ** 2)

    coefficients = prior
    for _ in range(50):
        scores = _logistic(features @ coefficients)
        gradient = features.T @ (weights * (scores - labels)) + _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = features.T * (weights * scores * (1 - scores)) @ features
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        # More evidence must never lower a score, so only the intercept may be negative.
        candidates = (
            np.maximum(coefficients - step / 2**n, [-np.inf, 0, 0]) for n in range(12)
        )
        coefficients = min(coefficients, *candidates, key=compute_loss)
    return replace(model, coefficients=tuple(coefficients.round(6).tolist()))


def _build_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    density = 100 * evidence / (n_words + 100)
    return np.column_stack(
        [np.ones(len(n_words)), np.log1p(evidence), np.log1p(density)]
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
