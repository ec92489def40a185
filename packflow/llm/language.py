"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from packflow.llm.batches import (
    slice_by_bytes,
    sizes_to_offsets,
    broadcast_factory,
    to_list,
    with_arrow_columns,
)
from packflow.llm.corpus import text_or_empty
from packflow.llm.words import character_class, code_points

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 25

_SLICE_BYTES = 1 << 18
_SPACE = np.uint32(ord(" "))
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Log priors for each language, and log likelihoods for each n-gram bucket per language."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    max_order: int
    hash_bits: int


def fit_language_model(
    docs: DataFrame, max_order: int = 4, hash_bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model by counting n-grams of 1 to ``max_order`` characters in ``text`` per ``lang``.

    Nothing is sampled or truncated; rows with no language or no letters are ignored. Each task
    pre-aggregates its counts, so only languages x 2 ** ``hash_bits`` sums are shuffled per task and
    collected in total. A model larger than ``MAX_MODEL_CELLS`` is rejected before counting starts.
    """
    n_buckets = 1 << hash_bits
    labelled = docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    lang_rows = (
        labelled.select("lang")
        .distinct()
        .limit(MAX_MODEL_CELLS // n_buckets + 1)
        .collect()
    )
    languages = pa.array(sorted(row.lang for row in lang_rows), pa.string())
    if len(languages) * n_buckets > MAX_MODEL_CELLS:
        raise ValueError(
            f"too many languages for {hash_bits} hash bits; use fewer bits"
        )
    get_hasher = broadcast_factory(
        docs.sparkSession, lambda: _NgramHasher(max_order, hash_bits)
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra cell after a language's last bucket holds its document count.
        totals = defaultdict(lambda: np.zeros(n_buckets + 1, np.int64))
        for batch in batches:
            lang_ids = pc.index_in(batch["lang"], languages).to_numpy()
            for lang_id in np.unique(lang_ids).tolist():
                texts = batch["text"].filter(lang_ids == lang_id)
                for part in slice_by_bytes(texts, _SLICE_BYTES):
                    seen_docs = set()
                    for doc_indices, _, features in get_hasher()(texts[part]):
                        totals[lang_id][:-1] += np.bincount(
                            features.ravel(), minlength=n_buckets
                        )
                        seen_docs.update(doc_indices.tolist())
                    totals[lang_id][-1] += len(seen_docs)
        for lang_id, counts in totals.items():
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": lang_id * (n_buckets + 1) + nonzero, "n": counts[nonzero]}
            )

    sums = (
        labelled.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(languages), n_buckets + 1))
    counts.ravel()[sums[0].to_numpy()] = sums[1].to_numpy()
    has_docs = counts[:, -1] > 0
    doc_counts = counts[has_docs, -1]
    ngram_counts = counts[has_docs, :-1] + smoothing
    return LanguageModel(
        languages.filter(has_docs).to_pylist(),
        np.log(doc_counts / doc_counts.sum()),
        np.log(ngram_counts / ngram_counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        ),
        max_order,
        hash_bits,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full ``text``, and its ``score``.

    The score is the posterior probability, temperature-scaled because each character is counted
    once per n-gram order. It only compares the known languages, and is near 1 for any long text.
    ``familiarity`` indicates whether the text is in that language at all: it is the log likelihood
    per n-gram, scaled so that random n-grams score 0 and the training texts score 1.

    Ties are broken alphabetically. A text that is null or has no letters is labelled ``und`` with
    both values 0, as is every text if the model is empty. Very long texts are processed in chunks,
    with the same result. Rows are scored independently, with no deduplication or shuffle. Empty
    input returns no rows.
    """
    get_scorer = broadcast_factory(docs.sparkSession, lambda: _Scorer(model))
    return with_arrow_columns(
        docs,
        "lang_pred string, score double, familiarity double",
        lambda texts: get_scorer()(texts),
        text_or_empty(),
        slice_bytes=_SLICE_BYTES,
    )


class _NgramHasher:
    """Converts texts into the rows of a sparse matrix of n-gram counts."""

    def __init__(self, max_order: int, hash_bits: int, part_size: int = _SLICE_BYTES):
        self._max_order = max_order
        self._shift = 32 - hash_bits
        self._part_size = part_size
        self._letters = character_class(r"\p{L}")
        self._spelling = character_class(r"[\p{L}\p{M}]")

    def __call__(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield text indices, normalized lengths, and hash buckets by n-gram order and position.

        Texts are lowercased, and each run of non-letters is collapsed to one space. Texts with no
        letters are skipped, and long texts are yielded in several chunks.
        """
        is_long = pc.greater(pc.binary_length(texts), self._part_size)
        padded = [
            f" {text} "
            for text in to_list(pc.utf8_lower(pc.if_else(is_long, "", texts)))
        ]
        lengths = np.fromiter(map(len, padded), np.int64)
        points = code_points("".join(padded))
        starts = sizes_to_offsets(lengths)[:-1]
        characters, keep_mask = self._spelled(points, starts)
        keep_mask &= np.repeat(
            np.logical_or.reduceat(self._letters.take(points), starts), lengths
        )
        sizes = np.add.reduceat(keep_mask, starts, dtype=np.int64)
        if len(doc_indices := np.flatnonzero(sizes)):
            offsets = sizes_to_offsets(sizes[doc_indices])[:-1]
            yield doc_indices, sizes[doc_indices], self._buckets(
                characters[keep_mask], offsets
            )
        for doc_index in np.flatnonzero(is_long):
            for features in self._in_parts(texts[doc_index].as_py()):
                yield np.array([doc_index]), np.array(features.shape[1:]), features

    def _in_parts(self, text: str) -> Iterator[np.ndarray]:
        """Hash a text in overlapping chunks to preserve n-grams that span chunk boundaries."""
        overlap = np.zeros(0, np.uint32)
        parts = (
            text[n : n + self._part_size] for n in range(0, len(text), self._part_size)
        )
        for part in chain(" ", parts, " ") if regex.search(r"\p{L}", text) else []:
            points = np.concatenate([overlap, code_points(pc.utf8_lower(part).as_py())])
            characters, keep_mask = self._spelled(points, [0])
            yield self._buckets(characters[keep_mask], [0])[:, len(overlap) :]
            overlap = characters[keep_mask][-self._max_order :]

    def _spelled(
        self, points: np.ndarray, starts: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        is_word_char = self._spelling.take(points)
        keep_mask = is_word_char | np.roll(is_word_char, 1)
        keep_mask[starts] = True
        return np.where(is_word_char, points, _SPACE), keep_mask

    def _buckets(self, characters: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
        features = np.empty((self._max_order, len(characters)), np.intp)
        hashes = np.zeros_like(characters)
        for order in range(self._max_order):
            hashes = np.roll(hashes ^ (hashes >> 15), 1)
            hashes[offsets] = order
            hashes = (hashes + characters) * _HASH_MULTIPLIER
            features[order] = hashes >> self._shift
        return features


class _Scorer:
    def __init__(self, model: LanguageModel):
        self._model = model
        self._hasher = _NgramHasher(model.max_order, model.hash_bits)
        self._names = pa.array([*model.languages, UNDETERMINED])
        self._random = np.array(
            [row.mean(dtype=float) for row in model.log_likelihoods]
        )
        self._usual = np.array(
            [np.exp(row, dtype=float) @ row for row in model.log_likelihoods]
        )

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        model = self._model
        log_likelihoods = np.zeros((len(texts), len(model.languages)))
        ngram_counts = np.zeros(len(texts))
        for doc_indices, sizes, features in (
            self._hasher(texts) if model.languages else []
        ):
            ngram_counts[doc_indices] += model.max_order * sizes
            for lang_id, weights in enumerate(
                model.log_likelihoods if features.size else []
            ):
                position_scores = weights.take(features).sum(axis=0)
                offsets = sizes_to_offsets(sizes)[:-1]
                log_likelihoods[doc_indices, lang_id] += np.add.reduceat(
                    position_scores, offsets, dtype=float
                )
        predictions = np.full(len(texts), len(model.languages))
        scores, familiarity = np.zeros((2, len(texts)))
        if len(scored_docs := np.flatnonzero(ngram_counts)):
            log_joint = log_likelihoods[scored_docs] + model.log_priors
            odds = np.exp(
                (log_joint - log_joint.max(axis=1, keepdims=True)) / model.max_order
            )
            predictions[scored_docs] = best_langs = log_joint.argmax(axis=1)
            scores[scored_docs] = 1 / odds.sum(axis=1)
            gain = (
                log_likelihoods[scored_docs, best_langs] / ngram_counts[scored_docs]
                - self._random[best_langs]
            )
            familiarity[scored_docs] = gain / (self._usual - self._random)[best_langs]
        return self._names.take(predictions), scores, familiarity
