"""Language identification by known words, backing off to character sequences.

A word seen in training counts with its log frequency in each language. An
unseen word counts with the mean log frequency of its sequences of three
characters (its edges included) that are known, or else of two, or of one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from kestrel.llm.integer_map import IntegerMap
from kestrel.llm.merges import code_points
from kestrel.llm.texts import map_texts, split_words

UNDETERMINED = "und"
#: Documents of each language to learn from, and how often a language has a word that counts as known.
DOCUMENTS_PER_LANGUAGE, LEAST_SEEN = 1000, 2
LONGEST_SEQUENCE = 3
#: The share of the labelled texts whose fit counts as untypical, as labels can be wrong.
UNTYPICAL = 0.01


@dataclass
class LanguageModel:
    """Log frequencies by language (columns) of words and, by length, of character sequences (rows)."""

    languages: list[str]
    words: pa.Array
    word_scores: np.ndarray
    sequences: dict[int, tuple[np.ndarray, np.ndarray]]


def _log_frequencies(counts: np.ndarray) -> np.ndarray:
    smoothed = counts + 0.1
    return np.log(smoothed / smoothed.sum(0)).astype(np.float32)


def _sequence_keys(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A number for each sequence of ``length`` characters, blanks around the words included, and its word."""
    space, empty = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    points, bounds = code_points(pc.binary_join_element_wise(space, words.cast(pa.large_string()), space, empty))
    keys = np.zeros(max(len(points) - length + 1, 0), np.int64)
    for k in range(length):
        keys = keys << 21 | points[k : k + len(keys)]
    word = np.repeat(np.arange(len(words)), np.diff(bounds))
    inside = word[: len(keys)] == word[length - 1 :]
    if length == 1:
        inside &= points != ord(" ")
    return keys[inside], word[: len(keys)][inside]


def learn_languages(
    labelled: DataFrame, text: str = "text", language: str = "lang", order: str = "doc_id", per_language: int = DOCUMENTS_PER_LANGUAGE
) -> LanguageModel:
    """Learn from about ``per_language`` rows of each language, chosen by a hash of ``order``.

    Rows with a null text or language teach nothing. Without any others the
    model knows no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language"), F.xxhash64(order).alias("place")).dropna()
    sizes = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    if not sizes:
        return LanguageModel([], pa.array([], pa.large_string()), np.zeros((0, 0)), {})
    share = F.coalesce(*(F.when(F.col("language") == name, F.lit(per_language / size)) for name, size in sizes.items()))
    chosen = rows.where(F.pmod("place", F.lit(1 << 20)) < share * (1 << 20))
    letters = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))
    counts = chosen.select("language", F.explode(letters).alias("word")).groupBy("word", "language").count().where(F.col("count") >= LEAST_SEEN).toArrow().combine_chunks()
    languages = sorted(sizes)
    coded = counts["word"].cast(pa.large_string()).combine_chunks().dictionary_encode()
    coded = coded if isinstance(coded, pa.DictionaryArray) else coded.combine_chunks()
    words = coded.dictionary
    table = np.zeros((len(words), len(languages)))
    column = pc.index_in(counts["language"], value_set=pa.array(languages)).to_numpy()
    table[coded.indices.to_numpy(), column] = counts["count"].to_numpy()
    sequences = {}
    for length in range(1, LONGEST_SEQUENCE + 1):
        keys, word = _sequence_keys(words, length)
        known, row = np.unique(keys, return_inverse=True)
        sums = np.zeros((len(known), len(languages)))
        np.add.at(sums, row, table[word])
        sequences[length] = known, _log_frequencies(sums)
    return LanguageModel(languages, words, _log_frequencies(table), sequences)


class LanguageScorer:
    """Scores words and texts by a learned model."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.known = model.words
        self.rows = {}
        for length, (keys, _) in model.sequences.items():
            self.rows[length] = IntegerMap()
            self.rows[length].put(keys, np.arange(len(keys)))

    def word_scores(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log frequency by language of each distinct word, and the same with its unknown sequences at the lowest one."""
        at = pc.fill_null(pc.index_in(words, value_set=self.known), -1).to_numpy(zero_copy_only=False)
        scores = np.zeros((len(words), len(self.model.languages)), np.float32)
        scores[at >= 0] = self.model.word_scores[at[at >= 0]]
        fits = scores.copy()
        unseen = np.flatnonzero((at < 0) & (pc.binary_length(words).to_numpy(zero_copy_only=False) > 0))
        for length in range(LONGEST_SEQUENCE, 0, -1):
            keys, word = _sequence_keys(words.take(pa.array(unseen)), length)
            row = self.rows[length].get(keys, -1)
            present = np.bincount(word, minlength=len(unseen))
            word, row = word[row >= 0], row[row >= 0]
            found = np.bincount(word, minlength=len(unseen))
            for column in range(scores.shape[1]):
                known = self.model.sequences[length][1][:, column]
                total = np.bincount(word, known[row], len(unseen))
                scores[unseen[found > 0], column] = (total / np.maximum(found, 1))[found > 0]
                if length == LONGEST_SEQUENCE:
                    fits[unseen, column] = (total + (present - found) * known.min(initial=0)) / np.maximum(present, 1)
            unseen = unseen[found == 0]
        return scores, fits

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The likeliest language of each text, its probability, and how well the text fits it."""
        letters = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL]+", " ")
        bounds, codes, words = split_words(letters)
        total, fits = (
            np.stack([np.diff(np.concatenate([[0], np.cumsum(column[codes], dtype=np.float64)])[bounds]) for column in table.T], 1) for table in self.word_scores(words)
        )
        odds = np.exp(total - total.max(1, keepdims=True))
        filled = np.diff(np.concatenate([[0], np.cumsum((pc.binary_length(words).to_numpy(zero_copy_only=False) > 0)[codes])])[bounds])
        empty = filled == 0
        best = np.array([*self.model.languages, UNDETERMINED], object)[np.where(empty, len(self.model.languages), total.argmax(1))]
        fit = fits[np.arange(len(fits)), total.argmax(1)] / np.maximum(filled, 1)
        return best, np.where(empty, 0.0, odds.max(1) / odds.sum(1)), np.where(empty, -np.inf, fit)


def identify_language(rows: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None, with_fit: bool = False) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to each row, from its whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model knows no language. Equal scores go to the language that
    comes first by name. ``with_fit`` adds ``fit``, the mean log frequency of
    the text's words in that language, which is low for text in none of the
    learned languages and minus infinity for ``und``. Present columns of these
    names are replaced.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())] + [StructField("fit", DoubleType())] * with_fit

    def prepare() -> Callable[[pa.Array], list]:
        if not shared.value.languages:
            return lambda texts: [[UNDETERMINED] * len(texts), [0.0] * len(texts), [-np.inf] * len(texts)][: len(fields)]
        scorer = LanguageScorer(shared.value)
        return lambda texts: list(scorer.predict(texts))[: len(fields)]

    return map_texts(rows, text, prepare, fields, keep)


def learn_least_fit(labelled: DataFrame, model: LanguageModel, text: str = "text", language: str = "lang") -> float:
    """The ``fit`` below which a text is in none of the model's languages.

    It lies halfway between what nearly all labelled texts reach and what a
    text without any known word or sequence gets. Every labelled text is
    measured. Without one that has letters no text is below it.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    fits = identify_language(rows, model, keep=[], with_fit=True).where(F.col("lang_pred") != UNDETERMINED)
    typical = fits.agg(F.percentile_approx("fit", UNTYPICAL, 10_000)).first()[0]
    if typical is None:
        return -np.inf
    return (typical + float(model.sequences[LONGEST_SEQUENCE][1].min())) / 2
