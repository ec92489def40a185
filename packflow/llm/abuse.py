"""Lexicon-based abuse scoring that accounts for obfuscated spellings and surrounding context."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from packflow.llm.batches import StringMemoizer, sizes_to_offsets, to_list
from packflow.llm.corpus import UNSPACED_SCRIPT_RANGES
from packflow.llm.lexicon import LexiconTrie
from packflow.llm.words import character_class, code_points, find_true_runs

QUOTED, REPORTED, ADDRESSED = 0.2, 0.5, 1.5

_QUOTE_WINDOW = 160
_CUE_WORDS = 4
_CHUNK_SIZE = 1 << 20

# Digits and symbols commonly substituted for similar-looking letters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_WORD_SYMBOL_CODES = [ord(symbol) for symbol in "@$*"]

# Words that introduce reported speech or a mention, in English, German, French and Spanish.
_REPORTED_SPEECH_CUES = frozenset(
    "said says wrote writes called quoted reported word words term slur insult "
    "sagte schrieb nannte wort dit écrit traité mot dijo escribió llamó palabra".split()
)
# Words that address the reader, in the same languages.
_DIRECT_ADDRESS_CUES = frozenset(
    "you your yourself dich dein bist tu toi vous tú eres usted".split()
)

# An opening quotation mark with no later quotation marks other than apostrophes.
_OPEN_QUOTE = re.compile(
    r"""(?:[“„«‘]|(?<![^\s(\[:])["'](?!\s))(?:[^"'“”„«»‘’]|(?<=\w)['’](?=\w))*\Z"""
)
_CLOSING_QUOTE = re.compile(r"""["“”»]|['’](?!\w)""")
_SENTENCE_END = re.compile(r"[.!?]\s|\n")
_WORD = re.compile(r"\w+")
_WORD_SEPARATOR = regex.compile(
    rf"[^\p{{L}}\p{{M}}\p{{N}}@$*]|[{UNSPACED_SCRIPT_RANGES}]"
)


@dataclass(frozen=True)
class Lexicon:
    """Lowercase ``terms`` and ``stems`` weighted from 0 to 1, plus a ``harmless`` allowlist."""

    terms: Mapping[str, float]
    stems: Mapping[str, float] = field(default_factory=dict)
    harmless: frozenset[str] = frozenset()


def context_factor(before: str, after: str) -> float:
    """Return a word's weight multiplier: lower if quoted or reported, higher for direct address."""
    leading = _WORD.findall(_SENTENCE_END.split(before)[-1])[-_CUE_WORDS:]
    trailing = _WORD.findall(_SENTENCE_END.split(after, maxsplit=1)[0])[:_CUE_WORDS]
    quote_factor = (
        QUOTED if _CLOSING_QUOTE.search(after) and _OPEN_QUOTE.search(before) else 1.0
    )
    factor = quote_factor * (
        1.0 if _REPORTED_SPEECH_CUES.isdisjoint(leading) else REPORTED
    )
    return (
        factor
        if factor < 1 or _DIRECT_ADDRESS_CUES.isdisjoint(leading + trailing)
        else ADDRESSED
    )


class TokenizedTexts(NamedTuple):
    """A concatenated batch of texts, its words, and the start offsets of the words and texts."""

    whole: str
    words: pa.Array
    starts: np.ndarray
    bounds: np.ndarray


class WordSplitter:
    """Splits texts into lowercase words, normalising leetspeak digits and symbols to letters.

    Scripts written without spaces are tokenized into overlapping character bigrams.
    """

    def __init__(self, part_size: int = _CHUNK_SIZE):
        self._part_size = part_size
        self._unspaced = character_class(f"[{UNSPACED_SCRIPT_RANGES}]")
        self._letters = character_class(r"[\p{L}\p{M}\p{N}]") & ~self._unspaced

    def __call__(self, texts: pa.Array) -> TokenizedTexts:
        lowercased = [f" {text} " for text in to_list(pc.utf8_lower(texts))]
        joined = "".join(lowercased)
        codes = code_points(joined)
        in_word = self._letters.take(codes)
        is_unspaced = self._unspaced.take(codes)
        is_symbol = np.isin(codes, _WORD_SYMBOL_CODES, kind="sort")
        in_word[1:-1] |= is_symbol[1:-1] & in_word[:-2] & in_word[2:]
        cleaned = (
            np.where(in_word, codes, 0x20).astype("<u4").tobytes().decode("utf-32-le")
        )
        for symbol, letter in _LEETSPEAK_MAP.items():
            cleaned = cleaned.replace(symbol, letter)
        starts = find_true_runs(in_word)[0]
        words = pc.ascii_split_whitespace(
            pa.array([cleaned.strip(" ")], pa.large_string())
        ).values
        words = words[: len(starts)]
        if len(bigram_starts := np.flatnonzero(is_unspaced[:-1] & is_unspaced[1:])):
            bigrams = pa.array(
                [joined[i : i + 2] for i in bigram_starts.tolist()], words.type
            )
            order = np.argsort(starts := np.concatenate([starts, bigram_starts]))
            words = pa.concat_arrays([words, bigrams]).take(order)
            starts = starts[order]
        return TokenizedTexts(
            joined,
            words,
            starts,
            sizes_to_offsets(np.fromiter(map(len, lowercased), int)),
        )

    def is_long(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of the texts that must be processed in chunks to limit memory use."""
        return pc.binary_length(texts).to_numpy() > self._part_size

    def in_parts(self, text: str) -> Iterator[TokenizedTexts]:
        """Yield chunks with the words that start in each and enough overlap for their context."""
        for start in range(0, len(text), self._part_size):
            offset = max(start - _QUOTE_WINDOW, 0)
            stop = start + self._part_size
            word_end = _WORD_SEPARATOR.search(text, stop)
            chunk = self(
                pa.array([text[offset : word_end and word_end.end() + _QUOTE_WINDOW]])
            )
            span = slice(
                *np.searchsorted(chunk.starts, [start - offset, stop - offset], "right")
            )
            yield chunk._replace(words=chunk.words[span], starts=chunk.starts[span])

    def shortened(self, texts: pa.Array) -> pa.Array:
        """Replace each long text with its distinct words, leaving the other texts unchanged."""
        is_long, vocabularies = self.is_long(texts), []
        for text in to_list(texts.filter(is_long)):
            vocab = {
                word
                for chunk in self.in_parts(text)
                for word in to_list(chunk.words.unique())
            }
            vocabularies.append(" ".join(vocab))
        return pc.replace_with_mask(texts, is_long, pa.array(vocabularies, texts.type))


class AbuseScorer:
    """Scores texts against a lexicon. Chunking by ``part_size`` does not affect the scores."""

    def __init__(self, lexicon: Lexicon, part_size: int = _CHUNK_SIZE):
        self._trie = LexiconTrie(lexicon.terms, lexicon.stems)
        self._harmless = lexicon.harmless
        self._split, self._weights = WordSplitter(part_size), StringMemoizer(
            self._weigh, pa.float64()
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's score (the sum of context-adjusted word weights) and word count."""
        is_long = self._split.is_long(texts)
        scores, word_counts = self._measure(self._split(pc.if_else(is_long, "", texts)))
        for i in np.flatnonzero(is_long).tolist():
            chunk_results = map(self._measure, self._split.in_parts(texts[i].as_py()))
            scores[i], word_counts[i] = sum(map(np.ravel, chunk_results))
        return scores, word_counts

    def _measure(self, tokenized: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        joined, words, starts, bounds = tokenized
        weights = self._weights(words).to_numpy()
        hits = np.flatnonzero(weights)
        hit_starts = starts[hits]
        hit_ends = hit_starts + pc.utf8_length(words.take(hits)).to_numpy()
        text_indices = np.searchsorted(bounds, hit_starts, "right") - 1
        window_starts = np.maximum(hit_starts - _QUOTE_WINDOW, bounds[text_indices])
        window_ends = np.minimum(hit_ends + _QUOTE_WINDOW, bounds[text_indices + 1])
        windows = np.column_stack(
            [window_starts, hit_starts, hit_ends, window_ends]
        ).tolist()
        factors = [context_factor(joined[a:b], joined[c:d]) for a, b, c, d in windows]
        scores = np.bincount(
            text_indices, weights[hits] * factors, len(bounds) - 1
        ).astype(float)
        return scores, np.diff(np.searchsorted(starts, bounds))

    def _weigh(self, words: pa.Array) -> list[float]:
        words = to_list(words)
        weights = self._trie.weights(words)
        weights[
            [i for i in np.flatnonzero(weights).tolist() if words[i] in self._harmless]
        ] = 0
        return weights.tolist()
