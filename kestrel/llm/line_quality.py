"""Text quality, line by line, with a linear-chain conditional random field.

Every line is good or bad. What it and its neighbours look like speaks for one
or the other, and neighbouring lines tend to agree. Forward and backward passes
give each line's probability of being good; their mean, weighted by the lines'
lengths, is the text's quality, turned into a probability on labelled texts
that didn't train the field.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, StructField

from kestrel.llm.labelled import fit_logistic, logistic, learn_labelled
from kestrel.llm.texts import map_texts

#: Labelled documents of each kind to learn from: half train, half calibrate.
GOOD_ROWS, BAD_ROWS = 3000, 3000
#: Text to learn from at most; the sample is cut between documents.
SAMPLE_BYTES = 64 << 20
STEPS, RATE, PULL = 150, 0.1, 1e-3
#: Patterns whose share of a line's characters is a feature.
SHARES = [r"\p{Lu}", r"\p{N}", r"\p{P}", r"\p{S}", r"[!?]{2,}"]


@dataclass
class QualityModel:
    """The field's weights: of features, of pairs of neighbours (bad and good), and of the calibration."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray
    calibration: np.ndarray
    share: float


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line, its length, and the first line of each text with a closing bound.

    A line has its own features and those of the lines before and after it; where
    there is none, these are 0. A null text is one empty line.
    """
    split = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))]).astype(np.int64)
    lines = split.flatten()
    length = pc.utf8_length(lines).to_numpy(zero_copy_only=False).astype(float)
    most = np.maximum(length, 1)
    counts = [pc.count_substring_regex(lines, p).to_numpy(zero_copy_only=False) for p in SHARES]
    words = pc.count_substring_regex(lines, r"\S+").to_numpy(zero_copy_only=False)
    ends = pc.match_substring_regex(lines, r"[.!?…。]\s*$").to_numpy(zero_copy_only=False)
    own = np.stack([*(np.sqrt(c / most) for c in counts), np.log1p(length), most / np.maximum(words, 1) / 10, ends, length > 0], 1).astype(float)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[bounds[:-1]], after[bounds[1:] - 1] = 0, 0
    return np.concatenate([own, before, after], 1), length, bounds


def _products(steps: np.ndarray, longest: int) -> np.ndarray:
    """For each line (last axis) the product of the 2 x 2 steps that lead to it, up to a scale.

    Products double their reach each time. A step with equal rows forgets what
    lies before it, so texts don't mix.
    """
    reach, found = 1, steps
    while reach < longest:
        left, right = found[:, :, :-reach], found[:, :, reach:]
        joined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        found = np.concatenate([found[:, :, :reach], joined / joined.max((0, 1))], 2)
        reach *= 2
    return found


def _marginals(scores: np.ndarray, pairs: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and of each state of the line before and of itself (0 for first lines)."""
    states = np.exp(np.stack([-scores, scores]) / 2 - np.abs(scores) / 2)
    first, last = bounds[:-1], bounds[1:] - 1
    steps = np.exp(pairs)[:, :, None] * states
    steps[:, :, first] = states[:, first]
    longest = int(np.diff(bounds).max(initial=1))
    forward = _products(steps, longest)[0]
    ahead = np.ones_like(steps)
    ahead[:, :, :-1] = steps[:, :, 1:]
    ahead[:, :, last] = 1
    # Backward products are forward ones of the transposed steps in reverse.
    backward = _products(np.ascontiguousarray(ahead[:, :, ::-1].transpose(1, 0, 2)), longest)[:, :, ::-1].sum(0)
    line = forward * backward
    both = np.zeros_like(steps)
    both[:, :, 1:] = forward[:, None, :-1] * steps[:, :, 1:] * backward[None, :, 1:]
    both[:, :, first] = 0
    total = both.sum((0, 1))
    return line[1] / line.sum(0), np.divide(both, total, out=np.zeros_like(both), where=total > 0)


def _text_measures(good: np.ndarray, length: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each text's share of good lines by length, as log odds, and 1."""
    weight = length + 1
    share = np.add.reduceat(good * weight, bounds[:-1]) / np.add.reduceat(weight, bounds[:-1])
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.stack([np.log(share / (1 - share)), np.ones(len(share))], 1)


def _train(features: np.ndarray, bounds: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of features and pairs by gradient ascent on the likelihood that all lines are like their text."""
    lines = np.diff(bounds)
    line_good, line_weight = np.repeat(good, lines), np.repeat(weight / lines, lines)
    seen = np.zeros((2, 2, len(features)))
    seen[0, 0], seen[1, 1] = 1 - line_good, line_good
    seen[:, :, bounds[:-1]] = 0
    weights = np.zeros(features.shape[1] + 4)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        chance, both = _marginals(features @ weights[:-4], weights[-4:].reshape(2, 2), bounds)
        slope = np.concatenate([features.T @ (line_weight * (line_good - chance)), ((seen - both) @ line_weight).ravel()])
        slope = slope / weight.sum() - PULL * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights = weights + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights[:-4], weights[-4:].reshape(2, 2)


def _standard(features: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.concatenate([(features - centre) / scale, np.ones((len(features), 1))], 1)


def learn_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", good_rows: int = GOOD_ROWS, bad_rows: int = BAD_ROWS) -> QualityModel:
    """Learn from about ``good_rows`` documents labelled 1 and ``bad_rows`` labelled 0, chosen by a hash of their ids.

    Both tables need ``doc_id``. Null texts and other labels teach nothing. Where
    either kind is missing, all texts get the share of good ones as their score.
    """
    return learn_labelled(documents, labels, label, {1: good_rows, 0: bad_rows}, _learn)


def _learn(texts: pa.Array, labels: np.ndarray, share: float) -> QualityModel:
    """Train the field on every second text and calibrate on the others."""
    held = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    rows = np.arange(np.searchsorted(held, SAMPLE_BYTES, "right"))
    good = labels.astype(float)
    halves = [rows[start::2] for start in (0, 1)]
    if not all(0 < good[half].sum() < len(half) for half in halves):
        return QualityModel(*[np.zeros(0)] * 5, share)
    weight = np.where(good == 1, share / good.mean(), (1 - share) / (1 - good.mean()))
    train, kept = halves
    features, _, bounds = line_features(texts.take(pa.array(train)))
    centre, scale = features.mean(0), features.std(0) + 1e-6
    weights, pairs = _train(_standard(features, centre, scale), bounds, good[train], weight[train])
    model = QualityModel(centre, scale, weights, pairs, np.zeros(2), share)
    model.calibration = fit_logistic(_measure(texts.take(pa.array(kept)), model), good[kept], weight[kept])
    return model


def _measure(texts: pa.Array, model: QualityModel) -> np.ndarray:
    features, length, bounds = line_features(texts)
    good, _ = _marginals(_standard(features, model.centre, model.scale) @ model.weights, model.pairs, bounds)
    return _text_measures(good, length, bounds)


def score_quality(rows: DataFrame, model: QualityModel, threshold: float, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a whole text is good, and ``predicted``, 1 from ``threshold`` on.

    A null text counts as empty. Present columns of these names are replaced.
    """
    def prepare() -> Callable[[pa.Array], list]:
        def compute(texts: pa.Array) -> list:
            score = logistic(_measure(texts, model), model.calibration) if len(model.weights) else np.full(len(texts), model.share)
            return [score, (score >= threshold).astype(np.int32)]

        return compute

    return map_texts(rows, text, prepare, [StructField("score", DoubleType()), StructField("predicted", IntegerType())], keep)
