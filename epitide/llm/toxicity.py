"""Document-level toxicity scoring with a recurrent network trained on a labelled sample."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, octet_length, xxhash64

from epitide import files
from epitide.llm import toxicity_model
from epitide.llm.batches import iter_text_slices
from epitide.llm.frames import row_key
from epitide.llm.toxicity_model import NetworkSettings, ToxicityModel


@dataclass(frozen=True)
class SampleLimits:
    """Per-label limits on the number of texts and total bytes in the training sample.

    Distinct texts are sampled in hash order, without truncation, until either limit is reached.
    Texts larger than ``longest_bytes`` are skipped so that a few cannot exhaust the byte budget.
    """

    texts: int = 2000
    text_bytes: int = 6 * 2**20
    longest_bytes: int = 2**18


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: NetworkSettings = NetworkSettings(),
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Other labels, null ids and null or empty texts are ignored. Texts are deduplicated and treated
    as toxic if any of their labels is 1. The class prior used to calibrate scores is estimated from
    all labelled texts, not just the sample, and defaults to 0.1 when there are no labels.
    """
    valid_labels = labels.select("doc_id", "toxic").filter(col("toxic").isin(0, 1))
    labelled = (
        docs.select(row_key(), octet_length("text").alias("size"))
        .filter(col("size") > 0)
        .select("row_key.*", "size")
        .join(valid_labels, "doc_id")
        .groupBy("text_hash", "size")
        .agg(F.max("toxic").alias("toxic"))
    )
    with files.materialized(labelled, "labelled") as text_labels:
        n_total, n_toxic = text_labels.agg(
            count("*"), count_if(col("toxic") == 1)
        ).first()
        label_by_hash = {
            key: label
            for label in (0, 1)
            for key in _sample_text_hashes(text_labels, label, limits)
        }

    hashed_texts = docs.select(xxhash64("text").alias("text_hash"), "text")
    sampled_texts = hashed_texts.filter(
        f"text_hash IN ({', '.join(map(str, label_by_hash)) or 'NULL'})"
    )
    rows = sorted(sampled_texts.distinct().collect())
    return toxicity_model.fit(
        pa.array([row["text"] for row in rows], pa.string()),
        np.array([label_by_hash[row["text_hash"]] for row in rows], bool),
        (n_toxic + 1) / (n_total + 10),
        settings,
    )


def _sample_text_hashes(
    text_labels: DataFrame, label: int, limits: SampleLimits
) -> list[int]:
    eligible = text_labels.filter(
        (col("toxic") == label) & (col("size") <= limits.longest_bytes)
    )
    rows = eligible.orderBy("text_hash").limit(limits.texts).collect()
    cumulative_bytes = accumulate(row["size"] for row in rows)
    return [
        row["text_hash"]
        for row, total in zip(rows, cumulative_bytes)
        if total <= limits.text_bytes
    ]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the ``score`` and zero-based word offset of each row's most toxic window.

    All overlapping windows are scored regardless of text length; ties go to the first window.
    Null and empty texts score 0. Every row is scored, including duplicates and rows with a null id.
    Empty input produces empty output. Other columns are ignored.
    """
    model_params = (model.known, model.tables, model.weights)
    broadcast_params = docs.sparkSession.sparkContext.broadcast(model_params)
    settings = model.settings

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            scores, starts = ToxicityModel(settings, *broadcast_params.value).score(
                batch["text"]
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scores, "window_start": starts}
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        score_batches, "doc_id long, score double, window_start long"
    )
