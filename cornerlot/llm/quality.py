"""Document scoring with a k-nearest-neighbour classifier over latent semantic analysis (LSA) embeddings.

Term weights, the LSA basis and the embeddings are all integers small enough for
floating-point sums to be exact. A text's score is therefore independent of batching.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerlot.llm.batches import byte_view, cache_per_worker, with_batch_columns
from cornerlot.llm.frames import text_or_empty
from cornerlot.llm.terms import TERM_SLOTS, term_weights
from cornerlot.storage import checkpoint

# The norm of an embedding. The dot product of two stays below 2**24, where float32 is exact.
_EMBEDDING_SCALE = 4000
_BASIS_SCALE = 2**20

# Votes are weighted by cosine similarity to this power, so a few close examples of a rare kind outweigh many distant ones.
_SHARPNESS = 8

# Number of documents whose similarities to all examples are held in memory at a time.
_BATCH_ROWS = 256

# Oversampling dimensions and power iterations of the randomised SVD (Halko, Martinsson and Tropp, 2011).
_OVERSAMPLING, _POWER_STEPS = 16, 3


@dataclass(frozen=True)
class NeighbourClassifier:
    """A k-NN classifier with an LSA projection ``basis``, distinct embedded ``examples`` and their mean ``labels``."""

    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 8192,
        dimensions: int = 48,
        neighbours: int = 15,
    ) -> "NeighbourClassifier":
        """Fit on the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

        At most ``max_examples`` are used, sampled by a hash of their ids. This bounds the data collected
        and later broadcast. Other label values are ignored, and multiple labels for one document are averaged.
        """
        if min(max_examples, dimensions, neighbours) < 1:
            raise ValueError("max_examples, dimensions and neighbours must be positive")
        term_matrix, sample_labels = _sample_labelled_docs(docs, labels, max_examples)
        basis = _fit_lsa_basis(term_matrix, dimensions)
        examples, inverse_indices = np.unique(
            _embed(term_matrix, basis), axis=0, return_inverse=True
        )
        return cls(
            basis,
            examples,
            np.bincount(inverse_indices, sample_labels) / np.bincount(inverse_indices),
            neighbours,
        )

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if the score is at least 0.5. Requires no shuffle.

        The score is the similarity-weighted mean label of the nearest examples, including all ties with the
        k-th neighbour. It depends only on the text. A text similar to no example, such as a NULL or empty
        one, gets the mean label of all examples, or 0.5 if there are none.
        """
        get_model = cache_per_worker(
            docs.sparkSession, NeighbourClassifier, *astuple(self)
        )
        scored_df = with_batch_columns(
            docs,
            text_or_empty().cast("binary"),
            lambda texts: {"score": pa.array(get_model().scores(texts))},
            "score DOUBLE",
        )
        return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the LSA embedding of each text."""
        return _embed(term_weights(texts), self.basis)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each text from its cosine similarity to every example."""
        if not len(self.examples):
            return np.full(len(texts), 0.5)
        return np.concatenate(
            [
                self._vote(batch @ self.examples.T)
                for batch in _iter_batches(self.embed(texts))
            ]
        )

    def _vote(self, similarities: np.ndarray) -> np.ndarray:
        kth_index = -min(self.neighbours, len(self.examples))
        thresholds = np.maximum(
            np.partition(similarities, kth_index, axis=1)[:, [kth_index]], 1
        )
        row_indices, neighbour_indices = np.divmod(
            np.flatnonzero(similarities >= thresholds), len(self.examples)
        )
        weights = (
            similarities[row_indices, neighbour_indices].astype(np.float64)
            / _EMBEDDING_SCALE**2
        ) ** _SHARPNESS
        votes, weight_sums = (
            np.bincount(row_indices, values, len(similarities))
            for values in (weights * self.labels[neighbour_indices], weights)
        )
        return np.divide(
            votes,
            weight_sums,
            out=np.full(len(similarities), self.labels.mean()),
            where=weight_sums > 0,
        )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return term weights and labels for a sample of labelled documents. Ids are sampled first to avoid shuffling text."""
    mean_labels_df = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    sampled_labels_df = (
        mean_labels_df.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_size)
    )
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("bytes")).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )

    def compute_term_weights(batch: pa.Array) -> dict[str, pa.Array]:
        return {
            "terms": pa.array(
                [row.tobytes() for row in term_weights(batch)], pa.binary()
            )
        }

    features = checkpoint(
        with_batch_columns(
            texts, F.col("bytes"), compute_term_weights, "terms BINARY"
        ).drop("bytes")
    )
    sample_df = (
        features.frame.orderBy(F.xxhash64("doc_id", "terms")).limit(sample_size)
        if features.rows > sample_size
        else features.frame
    )
    sample = sample_df.toArrow().sort_by(
        [("doc_id", "ascending"), ("terms", "ascending")]
    )
    return (
        byte_view(sample["terms"].combine_chunks())[0].reshape(-1, TERM_SLOTS),
        sample["label"].to_numpy(),
    )


def _fit_lsa_basis(term_matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the leading right singular vectors of the TF-IDF matrix, scaled by the inverse document frequencies."""
    idf = (
        1 + np.log((1 + len(term_matrix)) / (1 + np.count_nonzero(term_matrix, axis=0)))
    )[:, None]

    def apply_gram_matrix(subspace: np.ndarray) -> np.ndarray:
        weighted = (idf * subspace).astype(np.float32)
        products = (
            batch.T @ (batch @ weighted)
            for batch in map(np.float32, _iter_batches(term_matrix))
        )
        return idf * sum(products, np.zeros_like(subspace))

    subspace = np.random.default_rng(0).standard_normal(
        (TERM_SLOTS, dimensions + _OVERSAMPLING)
    )
    for _ in range(_POWER_STEPS):
        subspace = np.linalg.qr(apply_gram_matrix(subspace)).Q
    rotation = np.linalg.eigh(subspace.T @ apply_gram_matrix(subspace)).eigenvectors[
        :, -dimensions:
    ]
    return np.rint(_BASIS_SCALE * idf * (subspace @ rotation))


def _embed(term_matrix: np.ndarray, basis: np.ndarray) -> np.ndarray:
    latent = np.concatenate(
        [batch.astype(np.float64) @ basis for batch in _iter_batches(term_matrix)]
    )
    return np.rint(
        _EMBEDDING_SCALE
        * latent
        / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1)
    ).astype(np.float32)


def _iter_batches(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + _BATCH_ROWS]
        for start in range(0, max(len(rows), 1), _BATCH_ROWS)
    )
