"""Detect near-duplicate documents with b-bit MinHash and verify them on their full shingle sets.

Documents with identical shingle sets are deduplicated first. A Hamming join on the signatures then
groups the rest into candidate clusters. Texts are fetched and compared exactly only within those.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from epitide import files
from epitide.llm.batches import (
    Words,
    hash_ngrams,
    find_run_boundaries,
    iter_text_slices,
)
from epitide.llm.components import connected_components
from epitide.llm.frames import (
    ROW_KEY_FIELD,
    select_distinct_by_row_key,
    row_key,
    staged_job,
    exclude_by_row_key,
)
from epitide.llm.hamming import HammingIndex, find_hamming_edges
from epitide.llm.linking import link_within_groups

_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and recall settings for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A shorter text forms a single shingle.
        percent: Minimum Jaccard similarity of the shingle sets, as a percentage.
        permutations: MinHash values per signature.
        miss_probability: Probability that the signatures of a pair exactly at the threshold fall
            outside the Hamming radius (a false negative). It drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    permutations: int = 96
    miss_probability: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive and percent within 1 to 100"
            )

    def index(self) -> HammingIndex:
        """Build a Hamming index whose radius is the binomial quantile of the mismatch count."""
        n = self.permutations
        p_mismatch = 1 - self.percent / 100
        pmf = [
            math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in range(n + 1)
        ]
        return HammingIndex(
            n, int(np.searchsorted(np.cumsum(pmf), 1 - self.miss_probability))
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = Words.split(pc.ascii_lower(texts))
        hashes = words.hashes()
        shingles = hash_ngrams(hashes, self.shingle_words)
        shingle_sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < self.shingle_words:
                shingle_sets.append(hash_ngrams(hashes[start:end], max(end - start, 1)))
            else:
                sorted_shingles = np.sort(
                    shingles[start : end - self.shingle_words + 1]
                )
                shingle_sets.append(
                    sorted_shingles[find_run_boundaries(sorted_shingles)[:-1]]
                )
        return shingle_sets

    def are_similar(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix marking the text pairs that meet the Jaccard threshold.

        Intersection sizes come from multiplying the shared-shingle incidence matrix by its transpose.
        """
        shingle_sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingles = np.concat(shingle_sets)
        order = np.argsort(shingles)
        doc_freqs = np.diff(find_run_boundaries(shingles[order]))
        doc_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[order][
            np.repeat(doc_freqs > 1, doc_freqs)
        ]
        shingle_indices = np.repeat(
            np.arange((doc_freqs > 1).sum()), doc_freqs[doc_freqs > 1]
        )

        intersection_sizes = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
        for start, end in pairwise(
            find_run_boundaries(shingle_indices // _SHINGLES_PER_BATCH)
        ):
            incidence = np.zeros((len(shingle_sets), _SHINGLES_PER_BATCH), np.float32)
            incidence[
                doc_indices[start:end], shingle_indices[start:end] % _SHINGLES_PER_BATCH
            ] = 1
            intersection_sizes += (incidence @ incidence.T).astype(np.int64)
        return 100 * intersection_sizes >= self.percent * (
            sizes[:, None] + sizes - intersection_sizes
        )


def compute_minhash_sketches(
    docs: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Compute the size, 128-bit ``fingerprint`` and MinHash ``signature`` of each row's shingle set."""
    seeds = np.random.default_rng(0).integers(2**32, size=(settings.permutations, 1))
    multipliers = seeds.astype(np.uint32) | np.uint32(1)
    symbol_type = settings.index().symbol_type

    def compute_signature(shingles: np.ndarray) -> bytes:
        min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            permuted = multipliers * shingles[
                start : start + _SHINGLES_PER_BATCH
            ].astype(np.uint32)
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes.astype(symbol_type).tobytes()

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            shingle_sets = settings.shingle_sets(batch["text"])
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "signature": [
                        compute_signature(shingles) for shingles in shingle_sets
                    ],
                }
            )

    return docs.select(row_key(), "text").mapInArrow(
        sketch_batches,
        f"{ROW_KEY_FIELD}, n_shingles long, fingerprint binary, signature binary",
    )


def find_near_duplicates(
    docs: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    block_size: int = 256,
) -> DataFrame:
    """Return each row's ``n_shingles``, near-duplicate ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest document ID in the row's connected component, and ``kept`` is
    true when that is the row's own ID. Text is ASCII-lowercased and split on ASCII whitespace, and
    the threshold is inclusive. A task compares up to two blocks of about ``block_size`` documents
    at a time, fewer if they are long. Documents are never truncated.

    Rows with no words or a null ID match nothing and are kept. Rows sharing an ID are treated as
    versions of one document and share all their matches. Every row is returned, including
    duplicates. Empty input returns an empty result. Other columns are ignored.
    """
    doc_id = col("row_key.doc_id")
    with staged_job(docs.sparkSession) as job:
        sketches = files.materialize(
            compute_minhash_sketches(docs, settings), "sketches"
        )
        valid_sketches = sketches.filter(doc_id.isNotNull() & (col("n_shingles") > 0))
        representatives = valid_sketches.groupBy("fingerprint").agg(
            *(
                F.min(name).alias(name)
                for name in ("row_key", "n_shingles", "signature")
            )
        )
        distinct_sketches = files.materialize(
            representatives.withColumn("node", doc_id), "distinct-sets"
        )
        exact_matches = valid_sketches.select("fingerprint", doc_id.alias("root")).join(
            distinct_sketches, "fingerprint"
        )

        candidate_edges = find_hamming_edges(
            distinct_sketches, settings.index(), block_size
        )
        candidate_clusters = connected_components(candidate_edges)
        verified_edges = _verify_candidates(
            docs,
            distinct_sketches.join(candidate_clusters, "node"),
            settings,
            block_size,
        )
        components = connected_components(
            verified_edges.union(exact_matches.select("node", "root"))
        )

        component_id = coalesce("root", doc_id)
        result = sketches.join(components, doc_id == col("node"), "left").select(
            doc_id,
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(doc_id).alias("kept"),
            "row_key",
        )
        return job.keep(result, "near-duplicates")


def _verify_candidates(
    docs: DataFrame,
    candidates: DataFrame,
    settings: SimilaritySettings,
    block_size: int,
) -> DataFrame:
    """Return edges verified by exact Jaccard similarity within each candidate cluster (``root``)."""
    weight = 1 + col("n_shingles") / _SHINGLES_PER_BATCH
    members = candidates.select(
        "row_key", col("root").alias("group"), "node", weight.alias("weight")
    )
    texts = docs.select(row_key(), col("text").alias("payload"))
    deduplicated = (
        members.join(texts, "row_key").dropDuplicates(["row_key"]).drop("row_key")
    )
    candidate_docs = files.materialize(deduplicated, "suspects")
    return link_within_groups(
        candidate_docs.drop("payload"),
        candidate_docs.select("node", "payload"),
        settings.are_similar,
        block_size,
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the lowest-ID document in each component, with all its columns, and drop duplicate rows.

    Only duplicated rows are grouped for deduplication, which avoids shuffling the other texts.
    """
    row_counts = find_near_duplicates(docs, settings).groupBy("row_key", "kept").count()
    duplicate_keys = files.materialize(
        row_counts.filter(~col("kept") | (col("count") > 1)), "surplus"
    )
    return exclude_by_row_key(docs, duplicate_keys).union(
        select_distinct_by_row_key(docs, duplicate_keys.filter("kept"))
    )
