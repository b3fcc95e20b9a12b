"""Toxicity scoring by k-nearest neighbours over labelled examples, using exact TF-IDF cosine.

With a full vocabulary, neighbours match on language and topic rather than tone. The vocabulary is
therefore limited to the words and prefixes that a likelihood-ratio test associates with toxic
examples, plus one length term that counts all words. The length term makes the similarity depend
on the density of toxic terms. Document frequencies are computed over the whole corpus.

Exact and near-duplicate examples are deduplicated. Otherwise one heavily duplicated text would
dominate the sample, and its words would displace the discriminative terms.

Votes are weighted by inverse distance. Examples with identical vectors vote once, with their
fraction of toxic labels, so duplicates cannot dominate the vote. A logistic regression fitted on
leave-one-out votes calibrates the vote to a probability.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatebook.llm.arrays import (
    GOLDEN_RATIO_64,
    SortedHashIndex,
    from_binary,
    flatten_matrix,
    row_sums,
    offsets_to_row_indices,
    to_binary,
    to_lists,
)
from gatebook.llm.block_max import BlockMaxIndex, SparseRows
from gatebook.llm.frames import (
    ScratchDir,
    select_id_and_text,
    get_valid_labels,
    look_up,
    sample_by_hash,
)
from gatebook.llm.logistic import fit_logistic, sigmoid, with_bias
from gatebook.llm.similarity_join import find_jaccard_components
from gatebook.llm.tasks import (
    Batches,
    map_partitions,
    map_slices,
    slice_batches,
    sum_over_partitions,
)
from gatebook.llm.words import LETTERS_AND_DIGITS, Words

SCORES_SCHEMA = """
    doc_id long, score double,
    evidence array<struct<example: long, similarity: double, toxic_share: double>>
"""
LABELS = ("clean", "toxic")
STEM_BYTES = (4, 5, 6, 7)
# Cap on a term's count per example during feature selection.
MAX_COUNTED_REPEATS = 3
# Critical value of the G-test at p = 0.0001.
SIGNIFICANCE_THRESHOLD = 15.1
MIN_DISTANCE = 0.01
CALIBRATION_PRIOR = np.array([-3.0, 6.0])
CALIBRATION_PRECISION = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """The vocabulary, its IDF weights, and a search index of the deduplicated examples."""

    terms: SortedHashIndex
    rarity: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    toxic_shares: np.ndarray
    neighbours: int
    calibration: np.ndarray


def _extract_terms(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return hashes and per-text offsets for whole words and for the prefixes of longer words."""
    term_groups = [(words.hashes, words.bounds)]
    for size in STEM_BYTES:
        longer = np.flatnonzero(words.lengths > size)
        term_groups.append(
            (words.beginnings(size)[longer], np.searchsorted(longer, words.bounds))
        )
    return term_groups


def count_terms(texts: pa.Array, terms: SortedHashIndex) -> SparseRows:
    """Return term counts per text. The last term is the length term: the word count plus one."""
    words = Words(texts, LETTERS_AND_DIGITS)
    num_terms = len(terms) + 1
    flat_indices = [np.arange(1, len(texts) + 1) * num_terms - 1]
    for hashes, offsets in _extract_terms(words):
        matches, term_indices = terms.find(hashes)
        flat_indices.append(
            (np.searchsorted(offsets, matches, "right") - 1) * num_terms + term_indices
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    offsets = np.searchsorted(flat_indices, np.arange(len(texts) + 1) * num_terms)
    counts[offsets[1:] - 1] += words.counts
    return SparseRows(flat_indices % num_terms, counts, offsets)


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF vectors with log-scaled term frequencies."""
    weights = np.log1p(counts.weights) * idf[counts.terms]
    norms = np.sqrt(row_sums(weights**2, counts.bounds))
    return counts._replace(
        weights=weights / norms[offsets_to_row_indices(counts.bounds)]
    )


def _deduplicate_labelled_rows(labelled: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``row`` and ``label`` for one row per duplicate group and label."""
    components = find_jaccard_components(
        labelled.select(F.col("row").alias("doc_id"), "text")
    )
    # Texts without words match nothing in the similarity join, so they share the null group.
    group = F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("group")
    members = labelled.select(
        "doc_id", "row", "label", F.xxhash64("text").alias("digest")
    )
    members = members.join(
        components.select(F.col("doc_id").alias("row"), group), "row"
    )
    distinct_texts = members.groupBy("group", "digest").agg(
        F.min(F.struct("doc_id", "digest", "row")).alias("first"),
        (F.avg("label") >= 0.5).cast("int").alias("label"),
    )
    representatives = distinct_texts.groupBy("group", "label").agg(
        F.min("first").alias("first")
    )
    return representatives.select("first.doc_id", "first.row", "label")


def _sample_examples(
    documents: DataFrame, labels: DataFrame, size: int, scratch: ScratchDir
) -> DataFrame:
    """Sample at most ``size`` rows of ``doc_id, text, label`` after deduplication."""
    valid_labels = scratch.save(get_valid_labels(labels, "toxic"))
    labelled = scratch.save_numbered(
        look_up(documents, valid_labels, "doc_id", "doc_id")
    )
    sampled = sample_by_hash(
        scratch.save(_deduplicate_labelled_rows(labelled)), "doc_id", size
    )
    return labelled.select("row", "text").join(F.broadcast(sampled), "row").drop("row")


def _count_terms_by_label(examples: pa.RecordBatch) -> dict:
    term_groups = _extract_terms(Words(examples["text"], LETTERS_AND_DIGITS))
    hashes = np.concatenate([hashes for hashes, _ in term_groups])
    rows = np.concatenate(
        [offsets_to_row_indices(offsets) for _, offsets in term_groups]
    )
    row_term_keys = hashes + rows.view(np.uint64) * GOLDEN_RATIO_64
    _, first, counts = np.unique(row_term_keys, return_index=True, return_counts=True)
    terms, inverse = np.unique(hashes[first], return_inverse=True)
    counts = counts.clip(max=MAX_COUNTED_REPEATS)
    toxic = examples["label"].to_numpy()[rows[first]]
    weights = {
        "clean": counts * (1 - toxic),
        "toxic": counts * toxic,
        "toxic_examples": toxic,
    }
    totals = {
        name: np.bincount(inverse, values).astype(np.int64)
        for name, values in weights.items()
    }
    return {"term": terms.view(np.int64), **totals}


def _select_toxic_terms(
    examples: DataFrame, max_terms: int, scratch: ScratchDir
) -> SortedHashIndex:
    """Select terms that pass the G-test and occur mostly in toxic examples, at least two of them."""
    schema = "term long, clean long, toxic long, toxic_examples long"
    counts = map_slices(examples, _count_terms_by_label, schema)
    counts = scratch.save(
        counts.groupBy("term").sum(*counts.columns[1:]).toDF(*counts.columns)
    )
    totals = np.array(
        counts.agg(*(F.zeroifnull(F.sum(name)) + 1 for name in LABELS)).first()
    )
    clean, toxic = map(F.col, LABELS)
    g_statistic = 2 * sum(
        count * F.log(F.greatest(count, F.lit(1)) / ((clean + toxic) * float(share)))
        for count, share in zip((clean, toxic), totals / totals.sum())
    )
    significant = counts.filter(
        (toxic >= clean) & (g_statistic >= SIGNIFICANCE_THRESHOLD)
    ).filter("toxic_examples > 1")
    terms = (
        significant.orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
        .toArrow()["term"]
    )
    return SortedHashIndex(np.sort(terms.to_numpy().view(np.uint64)))


def _count_document_frequencies(terms: SortedHashIndex, batches: Batches) -> np.ndarray:
    doc_freqs = np.zeros(len(terms) + 1)
    for documents in slice_batches(batches, "text"):
        doc_freqs += np.bincount(count_terms(documents["text"], terms).terms)
    return doc_freqs


def _vectorise_examples(terms: SortedHashIndex, examples: pa.RecordBatch) -> dict:
    counts = count_terms(examples["text"], terms)
    # Texts without toxic terms normalise to the same vector regardless of length.
    counts.weights[counts.bounds[:-1][np.diff(counts.bounds) == 1]] = 1
    return {
        "doc_id": examples["doc_id"],
        "label": examples["label"],
        "terms": to_binary(counts.terms, counts.bounds),
        "counts": to_binary(counts.weights, counts.bounds),
    }


def _deduplicate_vectors(examples: DataFrame, terms: SortedHashIndex) -> DataFrame:
    """Return distinct term-count vectors with their minimum id, ``copies`` and ``toxic`` counts."""
    schema = "doc_id long, label int, terms binary, counts binary"
    vectors = map_slices(examples, partial(_vectorise_examples, terms), schema)
    distinct = vectors.groupBy("terms", "counts").agg(
        F.min("doc_id").alias("doc_id"),
        F.sum("label").alias("toxic"),
        F.count("*").alias("copies"),
    )
    return distinct.orderBy("doc_id", "terms", "counts")


def _weighted_vote(
    shares: np.ndarray, similarities: np.ndarray, mask: np.ndarray | int = 1
) -> np.ndarray:
    weights = mask / (1 + MIN_DISTANCE - similarities)
    return (weights * shares).sum(axis=1) / np.maximum(weights.sum(axis=1), 1e-12)


def _fit_calibration(
    model: ToxicityModel,
    vectors: SparseRows,
    toxic_counts: np.ndarray,
    total_counts: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression of the labels on each example's leave-one-out vote."""
    nearest, similarities = model.index.search(vectors, model.neighbours + 1)
    is_self = nearest == np.arange(len(nearest))[:, None]
    mask = ~is_self | (total_counts > 1)[:, None]
    mask &= mask.cumsum(axis=1) <= model.neighbours
    votes = []
    for label, label_counts in enumerate((total_counts - toxic_counts, toxic_counts)):
        leave_one_out_shares = (toxic_counts - label) / np.maximum(total_counts - 1, 1)
        shares = np.where(
            is_self, leave_one_out_shares[:, None], model.toxic_shares[nearest]
        )
        votes.append(
            np.repeat(_weighted_vote(shares, similarities, mask), label_counts)
        )
    labels = np.repeat([0.0, 1.0], [len(label_votes) for label_votes in votes])
    features = with_bias(np.concatenate(votes))
    return fit_logistic(features, labels, CALIBRATION_PRECISION, CALIBRATION_PRIOR)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    neighbours: int = 10,
    max_examples: int = 20_000,
    max_terms: int = 8192,
) -> ToxicityModel:
    """Fit on up to ``max_examples`` hash-sampled labelled documents and ``max_terms`` terms.

    Expects ``doc_id, text`` and ``doc_id, toxic``; other columns are ignored. Only labels 0 and 1
    are used, and a document with both is treated as toxic. Either input may be empty.

    Documents are deduplicated before sampling. Exact duplicates take the majority label, with ties
    resolved as toxic. Near duplicates, as grouped by ``find_jaccard_components``, keep the minimum
    id per label, since a small edit may be what makes a text toxic.
    """
    documents = select_id_and_text(documents)
    with ScratchDir(documents) as scratch:
        examples = scratch.save(
            _sample_examples(documents, labels, max_examples, scratch)
        )
        terms = _select_toxic_terms(examples, max_terms, scratch)
        distinct = _deduplicate_vectors(examples, terms).limit(max_examples).toArrow()
    doc_freqs = sum_over_partitions(
        documents, partial(_count_document_frequencies, terms), len(terms) + 1
    )
    idf = 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs))

    term_indices, offsets = from_binary(distinct["terms"].combine_chunks(), np.int64)
    counts, _ = from_binary(distinct["counts"].combine_chunks(), np.int64)
    vectors = tf_idf(SparseRows(term_indices, counts, offsets), idf)
    ids, toxic_counts, total_counts = (
        distinct[name].to_numpy() for name in ("doc_id", "toxic", "copies")
    )
    index = BlockMaxIndex(vectors, len(idf))
    model = ToxicityModel(
        terms,
        idf,
        index,
        ids,
        toxic_counts / total_counts,
        neighbours,
        CALIBRATION_PRIOR,
    )
    return replace(
        model, calibration=_fit_calibration(model, vectors, toxic_counts, total_counts)
    )


def _score_texts(
    model: ToxicityModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's score, its nearest examples and their similarities."""
    vectors = tf_idf(count_terms(texts, model.terms), model.rarity)
    nearest, similarities = model.index.search(vectors, model.neighbours)
    votes = _weighted_vote(model.toxic_shares[nearest], similarities)
    return (
        sigmoid(model.calibration[0] + model.calibration[1] * votes),
        nearest,
        similarities,
    )


def _score_batch(shared: Broadcast, shown: int, documents: pa.RecordBatch) -> dict:
    model = shared.value
    scores, nearest, similarities = _score_texts(model, documents["text"])
    evidence_indices, offsets = flatten_matrix(nearest[:, :shown])
    evidence = {
        "example": model.example_ids[evidence_indices],
        "similarity": similarities[:, :shown].ravel(),
        "toxic_share": model.toxic_shares[evidence_indices],
    }
    return {
        "doc_id": documents["doc_id"],
        "score": scores,
        "evidence": to_lists(pa.record_batch(evidence).to_struct_array(), offsets),
    }


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, evidence: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1 and its nearest examples as ``evidence``.

    The score depends only on the full text, so duplicate rows and rows with a null id are scored
    normally, and other columns are ignored. Null or empty text scores the same as text without
    toxic terms. Ties between neighbours go to the lower id. A model without examples gives every
    text the same low score. Empty input produces empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return map_slices(
        select_id_and_text(documents),
        partial(_score_batch, broadcast_model, evidence),
        SCORES_SCHEMA,
    )


def _filter_toxic_batches(
    shared: Broadcast, threshold: float, batches: Batches
) -> Batches:
    for batch in slice_batches(batches, "text"):
        scores, _, _ = _score_texts(shared.value, batch["text"])
        yield batch.filter(scores < threshold)


def remove_toxic_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, with all columns unchanged.

    Scores match ``score_toxicity``. Rows are filtered within each partition, without a shuffle.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    schema = documents.schema.toDDL()
    return map_partitions(
        documents, partial(_filter_toxic_batches, broadcast_model, threshold), schema
    )
