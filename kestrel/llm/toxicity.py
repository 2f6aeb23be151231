"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, one on the words
that recur in toxic texts, in different contexts, and hardly in ordinary ones.
Short windows of a text are compressed with the ordinary dictionary alone and
with both. Where the toxic one saves bytes, the window repeats toxic text. The
largest savings of a text give its score, calibrated on texts that trained no
dictionary.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, StructField

from kestrel.llm.labelled import fit_logistic, logistic, learn_labelled
from kestrel.llm.shingles import mix
from kestrel.llm.texts import map_texts, split_words

#: Labelled rows of each kind to learn from: half train, half calibrate.
TOXIC_ROWS, ORDINARY_ROWS = 3000, 6000
#: Shorter than 64 bytes, as zstandard squeezes longer runs of unmatched bytes too.
WINDOW_BYTES, WINDOW_STEP = 60, 48
#: Matches shorter than this are chance.
SHORTEST_MATCH = 6
#: A telling word has this many different neighbours and is this many times as frequent in toxic texts.
CONTEXTS, LIFT = 6, 20
ORDINARY_BYTES, TOXIC_BYTES = 16 << 10, 8 << 10
LARGEST_SAVINGS = 3


@dataclass
class ToxicityModel:
    """Dictionary contents, the calibration's weights, and the share of toxic rows among the labelled."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray
    share: float


def _plain(texts: pa.Array) -> pa.Array:
    """Lower-case words between single blanks."""
    return pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pN]+", " ")


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, min_match=SHORTEST_MATCH, write_content_size=False, write_checksum=False, write_dict_id=False
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary)


def _train(texts: list[str], size: int) -> bytes:
    """A dictionary of the stretches that recur in the texts; all of them if they are few."""
    data = [x.encode() for x in texts]
    samples = [d[i : i + 400] for d in data for i in range(0, len(d), 400) if len(d) - i >= 8]
    try:
        return zstandard.train_dictionary(size, samples, k=24, d=6).as_bytes()
    except zstandard.ZstdError:  # too little text to train on
        return b"".join(samples)[-size:] or b" " * 8


def telling_words(toxic: pa.Array, ordinary: pa.Array) -> set[str]:
    """Words that stand in many different contexts in toxic texts and in few in ordinary ones."""
    bounds, codes, words = split_words(_plain(pa.concat_arrays([toxic, ordinary])))
    kind = np.arange(len(codes)) >= bounds[len(toxic)]
    around = mix(np.concatenate([[0], codes, [0]]).astype(np.uint64))
    context = mix(around[:-2] + mix(around[1:-1] + mix(around[2:])))
    counts = np.zeros((2, len(words)), np.int64)
    for row in (0, 1):
        own = codes[kind == bool(row)]
        # Copies of one text repeat its contexts and count once.
        counts[row] = np.bincount(own[np.unique(context[kind == bool(row)], return_index=True)[1]], minlength=len(words))
    share = (counts + [[0], [0.5]]) / np.maximum(counts.sum(1, keepdims=True), 1)
    chosen = (counts[0] >= CONTEXTS) & (share[0] >= LIFT * share[1])
    return {w for w in words.filter(pa.array(chosen)).to_pylist() if w}


class ToxicityScorer:
    """Measures texts with trained dictionaries."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.one, self.both = _compressor(ordinary), _compressor(ordinary + toxic)

    def features(self, texts: pa.Array) -> np.ndarray:
        """For each text its largest savings, the logarithm of its number of windows, and 1."""
        rows = []
        one, both = self.one.compress, self.both.compress
        for text in _plain(texts).to_numpy(zero_copy_only=False):
            data = f" {text} ".encode()
            windows = [data[i : i + WINDOW_BYTES] for i in range(0, max(1, len(data) - WINDOW_BYTES + WINDOW_STEP), WINDOW_STEP)]
            saved = sorted((len(one(w)) - len(both(w)) for w in windows), reverse=True)[:LARGEST_SAVINGS]
            rows.append([*saved, *[0] * (LARGEST_SAVINGS - len(saved)), np.log(len(windows)), 1])
        return np.array(rows, float).reshape(-1, LARGEST_SAVINGS + 2)


def learn_toxicity(
    rows: DataFrame, labels: DataFrame | None = None, text: str = "text", label: str = "toxic", order: str = "doc_id",
    toxic_rows: int = TOXIC_ROWS, ordinary_rows: int = ORDINARY_ROWS,
) -> ToxicityModel:
    """Learn from about ``toxic_rows`` rows labelled 1 and ``ordinary_rows`` labelled 0, chosen by a hash of ``order``.

    ``labels`` holds ``order`` and ``label``; without it the rows bear their own
    labels. Rows with a null text or another label teach nothing. Where either
    kind is missing, all texts get the share of toxic rows as their score.
    """
    return learn_labelled(rows, rows if labels is None else labels, label, {1: toxic_rows, 0: ordinary_rows}, _learn, text, order)


def _learn(texts: pa.Array, labels: np.ndarray, share: float) -> ToxicityModel:
    """Train dictionaries on every second text of each kind and calibrate on the others."""
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel(b"", b"", np.zeros(0), share)
    (toxic, toxic_kept), (ordinary, ordinary_kept) = (
        [texts.take(pa.array(np.flatnonzero(labels == kind)[start::2])) for start in (0, 1)] for kind in (1, 0)
    )
    telling = telling_words(toxic, ordinary)
    recurring = [f" {' '.join(w for w in t.split() if w in telling)} " for t in _plain(toxic).to_pylist()]
    contents = _train(_plain(ordinary).to_pylist(), ORDINARY_BYTES), _train(recurring, TOXIC_BYTES)
    features = ToxicityScorer(*contents).features(pa.concat_arrays([toxic_kept, ordinary_kept]))
    marked = np.arange(len(features)) < len(toxic_kept)
    weight = np.where(marked, share / max(len(toxic_kept), 1), (1 - share) / max(len(ordinary_kept), 1)) * len(features)
    return ToxicityModel(*contents, fit_logistic(features, marked, weight), share)


def score_toxicity(rows: DataFrame, model: ToxicityModel, threshold: float, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a whole text is toxic, and ``predicted``, 1 from ``threshold`` on.

    A null text counts as empty. Present columns of these names are replaced.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def prepare() -> Callable[[pa.Array], list]:
        learned = shared.value
        scorer = ToxicityScorer(learned.ordinary, learned.toxic) if len(learned.weights) else None

        def compute(texts: pa.Array) -> list:
            score = logistic(scorer.features(texts), learned.weights) if scorer else np.full(len(texts), learned.share)
            return [score, (score >= threshold).astype(np.int32)]

        return compute

    return map_texts(rows, text, prepare, [StructField("score", DoubleType()), StructField("predicted", IntegerType())], keep)
