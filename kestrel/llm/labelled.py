"""Learning from labelled documents: a bounded sample of them, and probabilities from measures."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Model = TypeVar("Model")
SAMPLE = pa.schema([("text", pa.string()), ("label", pa.int32()), ("place", pa.int64())])


def learn_labelled(
    documents: DataFrame, labels: DataFrame, label: str, wanted: dict[int, int], learn: Callable[[pa.Array, np.ndarray, float], Model], text: str = "text", order: str = "doc_id"
) -> Model:
    """What ``learn`` makes of about ``wanted`` documents of each label.

    They are chosen by a hash of ``order`` from the labels alone, each id once;
    only then are the texts of the chosen ones looked up. ``learn`` gets their
    texts, their labels, and the share of label 1 among all labelled ids. As the
    sample is bounded, it runs in one task; the driver gets only the result.
    Null texts, ids and labels are left out.
    """
    marks = labels.select(F.col(order).alias("id"), F.col(label).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    marks = marks.groupBy("id").agg(F.max("label").alias("label"))
    sizes = {r["label"]: r["count"] for r in marks.groupBy("label").count().collect()}
    share = sizes.get(1, 0) / max(sum(sizes.values()), 1)
    parts = F.when(F.col("label") == 1, wanted[1] / max(sizes.get(1, 0), 1)).otherwise(wanted[0] / max(sizes.get(0, 0), 1))
    place = F.xxhash64("id")
    chosen = marks.select("id", "label", place.alias("place")).where(F.pmod("place", F.lit(1 << 20)) < parts * (1 << 20))
    texts = documents.select(F.col(order).alias("id"), F.col(text).alias("text")).where("text is not null")

    def learned(sample: pa.Table) -> bytes:
        sample = sample.cast(SAMPLE).sort_by([("place", "ascending"), ("text", "ascending")])
        text = pa.concat_arrays(sample["text"].chunks) if sample.num_rows else pa.array([], pa.string())
        return pickle.dumps(learn(text, sample["label"].to_numpy(), share))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([learned(pa.Table.from_batches(held))], pa.binary())], ["model"])

    found = texts.join(F.broadcast(chosen), "id").select("text", "label", "place").repartition(1).mapInArrow(run, "model binary").collect()
    return pickle.loads(found[0]["model"] if found else learned(SAMPLE.empty_table()))


def logistic(measures: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(measures @ weights, -30, 30)))


def fit_logistic(measures: np.ndarray, marked: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a slight pull to zero."""
    weights = np.zeros(measures.shape[1])
    for _ in range(30):
        p = logistic(measures, weights)
        slope = measures.T @ (weight * (p - marked)) + 0.01 * weights
        bend = (measures * (weight * p * (1 - p))[:, None]).T @ measures + 0.01 * np.eye(len(weights))
        weights = weights - np.linalg.solve(bend, slope)
    return weights
