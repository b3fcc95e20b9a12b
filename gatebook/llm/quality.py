"""Score document quality by co-training on two views (Blum and Mitchell, COLT 1998).

The *content* view captures word frequencies, suffixes and repetition. The *metadata* view has no
lexical features: it uses descriptive columns, such as source and language, plus size and layout
statistics. Each view has its own logistic classifier.

In each round, each classifier pseudo-labels all documents it is confident about, and the other
trains on them. Tasks aggregate the gradient and Hessian of the loss on these pseudo-labels, so all
of them contribute without being collected to the driver. Finally, each view is calibrated on a
holdout set, and a further logistic model blends the two.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatebook.llm.arrays import (
    distinct_in_rows,
    from_binary,
    flatten_matrix,
    offsets_to_row_indices,
    to_binary,
    top_bits,
)
from gatebook.llm.frames import sample_labelled_rows, hash_uniform
from gatebook.llm.logistic import fit_logistic, sigmoid, with_bias
from gatebook.llm.tasks import Batches, map_slices, slice_batches, sum_over_partitions
from gatebook.llm.words import CASE_SENSITIVE, Words
from gatebook.sources.scratch import Scratch

WORD_BITS, ENDING_BITS, TAG_BITS = 6, 7, 6
# Byte classes whose frequencies are used as layout features. All other bytes form one extra class.
BYTE_CLASSES = (
    "\n",
    " \t",
    string.ascii_uppercase,
    string.digits,
    ".?",
    ",;:'\"()-",
    "!#$%&*+/<=>@[\\]^_`{|}~",
)
BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(BYTE_CLASSES, 1)
                if chr(b) in chars
            ),
            0,
        )
        for b in range(256)
    ]
)
VIEW_DIMENSIONS = {
    "content": 3 + (1 << WORD_BITS) + (1 << ENDING_BITS),
    "metadata": 5 + len(BYTE_CLASSES) + (1 << TAG_BITS),
}
PRIOR_PRECISION = 1.0
HOLDOUT_FRACTION = 0.25


@dataclass(frozen=True)
class CoTrainingConfig:
    """Settings for the maximum labelled sample size and for pseudo-labelling.

    The total weight of a view's pseudo-labels is capped at ``pseudo_weight`` times that of the
    true labels.
    """

    max_labelled: int = 20_000
    rounds: int = 3
    confidence: float = 0.9
    pseudo_weight: float = 2.0


def _compute_slot_frequencies(
    slots: np.ndarray, offsets: np.ndarray, num_slots: int
) -> np.ndarray:
    counts = np.bincount(
        offsets_to_row_indices(offsets) * num_slots + slots,
        minlength=(len(offsets) - 1) * num_slots,
    )
    return counts.reshape(-1, num_slots) / np.maximum(np.diff(offsets), 1)[:, None]


def _extract_content_features(words: Words) -> np.ndarray:
    distinct_counts = [np.diff(distinct_in_rows(words.hashes, words.bounds)[1]) + 1]
    starts = words.gram_starts(3)
    trigrams = words.grams(3)[starts], np.searchsorted(starts, words.bounds)
    distinct_counts.append(
        np.diff(distinct_in_rows(*trigrams)[1]) + np.minimum(words.counts, 2) + 1
    )
    suffix_slots = top_bits(words.endings(2), ENDING_BITS)
    return with_bias(
        *(
            8 * num_distinct / (words.counts + 1) - 6
            for num_distinct in distinct_counts
        ),
        4
        * np.sqrt(
            _compute_slot_frequencies(
                top_bits(words.hashes, WORD_BITS), words.bounds, 1 << WORD_BITS
            )
        ),
        4
        * np.sqrt(
            _compute_slot_frequencies(suffix_slots, words.bounds, 1 << ENDING_BITS)
        ),
    )


def _extract_metadata_features(documents: pa.RecordBatch, words: Words) -> np.ndarray:
    text_bytes, offsets = from_binary(documents["text"])
    tag_slots = top_bits(
        documents["tags"].flatten().to_numpy().view(np.uint64), TAG_BITS
    )
    tag_features = np.zeros((len(documents), 1 << TAG_BITS))
    np.put_along_axis(tag_features, tag_slots.reshape(len(documents), -1), 1, axis=1)
    return with_bias(
        np.log1p(np.diff(offsets)) - 7,
        8 / np.sqrt(words.counts + 1),
        np.log1p(np.diff(offsets) / (words.counts + 1)) - 2,
        8
        * np.sqrt(
            _compute_slot_frequencies(
                BYTE_TO_CLASS[text_bytes], offsets, len(BYTE_CLASSES) + 1
            )
        ),
        tag_features,
    )


def _extract_features(documents: pa.RecordBatch) -> dict:
    words = Words(documents["text"], CASE_SENSITIVE)
    views = {
        "content": _extract_content_features(words),
        "metadata": _extract_metadata_features(documents, words),
    }
    packed_views = {
        name: to_binary(*flatten_matrix(views[name].astype(np.float16)))
        for name in VIEW_DIMENSIONS
    }
    return {"doc_id": documents["doc_id"], "blank": words.counts == 0, **packed_views}


def _unpack_views(described: pa.RecordBatch | dict) -> list[np.ndarray]:
    return [
        from_binary(described[name], np.float16)[0].reshape(-1, dim).astype(float)
        for name, dim in VIEW_DIMENSIONS.items()
    ]


def _compute_pseudo_label_stats(
    weights: list[np.ndarray], confidence: float, batches: Batches
) -> np.ndarray:
    """Return each view's row count, loss gradient and Hessian on the other view's pseudo-labels."""
    totals = [np.zeros(1 + dim + dim**2) for dim in VIEW_DIMENSIONS.values()]
    for batch in slice_batches(batches, "content"):
        views = _unpack_views(batch)
        probs_by_view = [
            sigmoid(view @ view_weights) for view, view_weights in zip(views, weights)
        ]
        for total, view, probs, other_probs in zip(
            totals, views, probs_by_view, probs_by_view[::-1]
        ):
            is_confident = np.maximum(other_probs, 1 - other_probs) >= confidence
            view, probs = view[is_confident], probs[is_confident]
            scaled = view * np.sqrt(probs * (1 - probs))[:, None]
            gradient = view.T @ (probs - other_probs[is_confident].round())
            total += np.concatenate(
                [[is_confident.sum()], gradient, (scaled.T @ scaled).ravel()]
            )
    return np.concatenate(totals)


def _co_train(
    unlabelled_df: DataFrame,
    views: list[np.ndarray],
    labels: np.ndarray,
    settings: CoTrainingConfig,
) -> list[np.ndarray]:
    weights = [fit_logistic(view, labels, PRIOR_PRECISION) for view in views]
    end_offsets = np.cumsum([1 + dim + dim**2 for dim in VIEW_DIMENSIONS.values()])
    for _ in range(settings.rounds):
        compute_stats = partial(
            _compute_pseudo_label_stats, list(weights), settings.confidence
        )
        stats_by_view = np.split(
            sum_over_partitions(unlabelled_df, compute_stats, end_offsets[-1]),
            end_offsets[:-1],
        )
        for index, (view, stats, dim) in enumerate(
            zip(views, stats_by_view, VIEW_DIMENSIONS.values())
        ):
            stats *= min(settings.pseudo_weight * len(labels) / max(stats[0], 1), 1)
            gradient = stats[1 : 1 + dim]
            hessian = stats[1 + dim :].reshape(dim, dim)
            # To second order, the pseudo-labels act as a Gaussian prior when fitting true labels.
            precision = hessian + PRIOR_PRECISION * np.eye(dim)
            prior_mean = np.linalg.solve(precision, hessian @ weights[index] - gradient)
            weights[index] = fit_logistic(view, labels, precision, prior_mean)
    return weights


def _calibrate(
    weights: list[np.ndarray], views: list[np.ndarray], labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each view's weights calibrated by Platt scaling, and the weights that blend them."""
    calibrated = []
    for view_weights, view in zip(weights, views):
        intercept, scale = fit_logistic(
            with_bias(view @ view_weights), labels, PRIOR_PRECISION, [0, 1]
        )
        calibrated.append(
            scale * view_weights + intercept * (np.arange(len(view_weights)) == 0)
        )
    logits = with_bias(
        *(view @ view_weights for view, view_weights in zip(views, calibrated))
    )
    return calibrated, fit_logistic(logits, labels, 10 * PRIOR_PRECISION, [0, 0.5, 0.5])


def _score_batch(
    weights: list[np.ndarray], blend: np.ndarray, described: pa.RecordBatch
) -> dict:
    content_logits, metadata_logits = (
        view @ view_weights
        for view, view_weights in zip(_unpack_views(described), weights)
    )
    has_words = ~described["blank"].to_numpy(zero_copy_only=False)
    return {
        "doc_id": described["doc_id"],
        "score": sigmoid(with_bias(content_logits, metadata_logits) @ blend)
        * has_words,
        "content_score": sigmoid(content_logits) * has_words,
        "metadata_score": sigmoid(metadata_logits) * has_words,
    }


def score_quality(
    documents: DataFrame,
    labels_df: DataFrame,
    metadata_cols: Sequence[str] = ("source", "lang"),
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Predict the probability that each document is labelled 1, both blended and per view.

    Expects documents with ``doc_id, text`` and the ``metadata_cols``, and labels with
    ``doc_id, quality``; other columns are ignored. Returns
    ``doc_id, score, content_score, metadata_score``.

    Every row is scored on its full text, even if its id is null or duplicated. Null metadata is its
    own category. Text that is null or has no words scores 0 and is excluded from training. Labels
    other than 0 and 1 are ignored, and a document with both is labelled 1. Without labels, all
    non-blank text scores 0.5. Empty input produces an empty result.
    """
    tags = F.array(*(F.xxhash64(F.lit(name), name) for name in metadata_cols)).cast(
        "array<long>"
    )
    documents = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), tags.alias("tags")
    )
    schema = "doc_id long, blank boolean, content binary, metadata binary"
    with Scratch(documents.sparkSession) as scratch:
        features_df = scratch.save(map_slices(documents, _extract_features, schema))
        non_blank_df = features_df.filter("NOT blank")
        sample_df = sample_labelled_rows(
            non_blank_df, labels_df, "quality", settings.max_labelled
        )
        sample_df = scratch.save(
            sample_df.orderBy("doc_id", *VIEW_DIMENSIONS).limit(settings.max_labelled)
        )
        unlabelled_df = non_blank_df.join(
            F.broadcast(sample_df.select("doc_id")), "doc_id", "anti"
        )

        labelled_table = sample_df.withColumn(
            "held", hash_uniform("doc_id") < HOLDOUT_FRACTION
        ).toArrow()
        views = _unpack_views(
            {name: labelled_table[name].combine_chunks() for name in VIEW_DIMENSIONS}
        )
        labels = labelled_table["label"].to_numpy()
        is_holdout = labelled_table["held"].to_numpy()
        weights = _co_train(
            unlabelled_df,
            [view[~is_holdout] for view in views],
            labels[~is_holdout],
            settings,
        )
        weights, blend_weights = _calibrate(
            weights, [view[is_holdout] for view in views], labels[is_holdout]
        )

        schema = (
            "doc_id long, score double, content_score double, metadata_score double"
        )
        scores_df = map_slices(
            features_df,
            partial(_score_batch, weights, blend_weights),
            schema,
            "content",
        )
        return Scratch(documents.sparkSession).save(scores_df)
