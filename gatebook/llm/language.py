"""Language identification by Bayesian fusion of text and page metadata.

The posterior of a language is the product of

- the likelihood of the text under a byte trigram model of its words;
- the likelihood of the declared language, whose reliability is estimated from the corpus; and
- a hierarchical prior for the page's host: the language distribution of its other pages, smoothed
  towards the domain's other hosts, then the TLD's other domains, then the corpus distribution
  weighted towards the TLD's usual language.

Each level uses leave-one-out counts, so no page contributes to its own prior or is counted twice.
An extra class, ``und``, is uniform over all trigrams and covers texts that fit no known language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook.functions.barriers import evaluate_once
from gatebook.llm.arrays import flatten_matrix, row_sums, to_lists
from gatebook.llm.frames import ScratchDir, look_up
from gatebook.llm.tasks import map_slices
from gatebook.llm.words import LETTERS, SPACE, join_with_spaces
from gatebook.sources.scratch import Scratch

UNDETERMINED = "und"
TRIGRAM_BITS = 16
TRIGRAM_SLOTS = 1 << TRIGRAM_BITS
TRIGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
UNSEEN_SHARE = 0.05
# Each letter appears in three trigrams, so log likelihoods are divided by three.
OVERLAP = 3
# Weight of the parent level's prior, as a pseudocount of pages.
SMOOTHING = 5.0
TLD_ODDS = 10.0
# Country-code TLDs, grouped by the majority language of their pages.
TLDS_BY_LANGUAGE = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}
HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]{0,253})"
DOMAIN_PATTERN = r"[^.]*(?:\.(?:ac|co|com|gov|net|org)(?=\.[a-z]{2}$))?(?:\.[^.]*)?$"
TLD_PATTERN = r"\.([a-z]+)$"


class LanguageModel(NamedTuple):
    """Per-language trigram log-likelihood ratios against a uniform distribution.

    Only the hash ``slots`` observed for a language are stored, so rare languages use little memory.
    """

    languages: tuple[str, ...]
    slots: tuple[np.ndarray, ...]
    log_ratios: tuple[np.ndarray, ...]

    def tables(self) -> Iterator[np.ndarray]:
        """Yield a dense lookup table of log ratios for each language."""
        for slots, log_ratios in zip(self.slots, self.log_ratios):
            table = np.full(TRIGRAM_SLOTS, np.log(UNSEEN_SHARE), np.float32)
            table[slots] = log_ratios
            table[0] = 0
            yield table


def _parse_primary_subtag(tag_col: str) -> Column:
    code = F.regexp_extract(F.lower(tag_col), r"^\s*([a-z]{2,3})(?![a-z])", 1)
    return F.when(~code.isin("", UNDETERMINED), code)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot of the trigram centred on each byte (0 for non-letters) and text offsets."""
    joined, offsets = join_with_spaces(texts)
    data = joined.translate(LETTERS)
    slots = np.ndarray(offsets[-1], "<u4", data, strides=1) << np.uint32(8)
    slots *= TRIGRAM_HASH_MULTIPLIER
    slots >>= np.uint32(32 - TRIGRAM_BITS)
    slots *= np.frombuffer(data, np.uint8, offsets[-1], 1) != SPACE
    return slots.astype(np.intp), offsets


def _count_trigrams(examples: pa.RecordBatch) -> dict:
    """Count trigrams by language and hash slot. Even a null text counts towards slot 0."""
    languages = pc.unique(examples["lang"])
    seen_slots = []
    slot_counts = []
    for language in languages:
        slots, _ = _hash_trigrams(
            examples["text"].filter(pc.equal(examples["lang"], language))
        )
        counts = np.bincount(slots)
        seen_slots.append(np.flatnonzero(counts))
        slot_counts.append(counts[seen_slots[-1]])
    return {
        "lang": languages.take(
            np.repeat(np.arange(len(seen_slots)), [len(x) for x in seen_slots])
        ),
        "slot": np.concatenate(seen_slots).astype(np.int32),
        "uses": np.concatenate(slot_counts),
    }


def fit_languages(examples: DataFrame) -> LanguageModel:
    """Fit a trigram model for each language from ``text, lang`` rows.

    Tags such as ``en-GB`` are normalised to ``en``. Rows with no language or text add no trigrams.
    """
    examples = examples.select(
        F.col("text").cast("string"), _parse_primary_subtag("lang").alias("lang")
    )
    labelled = examples.filter("lang IS NOT NULL")
    counts = map_slices(labelled, _count_trigrams, "lang string, slot int, uses long")
    counts = counts.groupBy("lang", "slot").agg(F.sum("uses").alias("uses"))
    counts = counts.groupBy("lang").agg(
        F.collect_list(F.struct("slot", "uses")).alias("seen")
    )
    counts = counts.toArrow().sort_by("lang")
    seen_slots, log_ratios = [], []
    for histogram in counts["seen"]:
        slots, slot_counts = (field.to_numpy() for field in histogram.values.flatten())
        ratios = TRIGRAM_SLOTS * (slot_counts / max(slot_counts[slots > 0].sum(), 1))
        seen_slots.append(slots.astype(np.min_scalar_type(TRIGRAM_SLOTS - 1)))
        log_ratios.append(
            np.log((1 - UNSEEN_SHARE) * ratios + UNSEEN_SHARE).astype(np.float32)
        )
    return LanguageModel(
        tuple(counts["lang"].to_pylist()), tuple(seen_slots), tuple(log_ratios)
    )


def _compute_text_likelihoods(model: Broadcast, pages: pa.RecordBatch) -> dict:
    """Compute each text's likelihood under every language and ``und``, normalised to sum to 1."""
    slots, offsets = _hash_trigrams(pages["text"])
    scores = [
        row_sums(ratios.take(slots), offsets, np.float64)
        for ratios in model.value.tables()
    ]
    scores = np.column_stack([*scores, np.zeros(len(pages))]) / OVERLAP
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return {
        **{name: pages[name] for name in pages.column_names if name != "text"},
        "lettered": row_sums(slots, offsets) > 0,
        "fit": to_lists(*flatten_matrix(scores / scores.sum(axis=1, keepdims=True))),
    }


def _sum_array(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normalise_array(values: Column) -> Column:
    return F.zip_with(
        values, F.array_repeat(_sum_array(values), F.size(values)), lambda a, b: a / b
    )


def _multiply_arrays(values: Column | str, factors: Column | str) -> Column:
    return F.zip_with(values, factors, lambda value, factor: value * factor)


def _smooth_leave_one_out(held_out: Column) -> Column:
    """Subtract ``held_out`` from a level's ``votes``, smooth towards ``prior`` and normalise."""
    other_votes = F.zip_with(
        "votes",
        held_out,
        lambda votes, held_out: F.greatest(votes - held_out, F.lit(0.0)),
    )
    return _normalise_array(
        F.zip_with(other_votes, "prior", lambda votes, prior: votes + SMOOTHING * prior)
    )


def _sum_votes(df: DataFrame, keys: Iterable[str], num_classes: int) -> DataFrame:
    votes = (F.zeroifnull(F.sum(F.col("votes")[index])) for index in range(num_classes))
    return df.groupBy(*keys).agg(F.array(*votes).alias("votes"))


def _compute_host_priors(
    votes: DataFrame, classes: list[str], scratch: Scratch
) -> DataFrame:
    """Return each ``host`` with its total ``votes`` and the ``prior`` from its parent levels."""
    hosts = scratch.save(_sum_votes(votes, ["suffix", "domain", "host"], len(classes)))
    domains = scratch.save(_sum_votes(hosts, ["suffix", "domain"], len(classes)))
    corpus_votes = _sum_votes(domains, [], len(classes)).first().votes
    tld_matches = [
        F.col("suffix").isin(TLDS_BY_LANGUAGE.get(name, "").split()) for name in classes
    ]
    tld_weights = F.array(
        *(F.when(is_match, TLD_ODDS).otherwise(1.0) for is_match in tld_matches)
    )
    prior = _normalise_array(
        _multiply_arrays(F.lit([votes + 1 for votes in corpus_votes]), tld_weights)
    )
    priors_df = scratch.save(
        _sum_votes(domains, ["suffix"], len(classes)).withColumn("prior", prior)
    )
    for level_df, key, parent_key in (
        (domains, "domain", "suffix"),
        (hosts, "host", "domain"),
    ):
        level_df = level_df.select(parent_key, key, F.col("votes").alias("own"))
        level_df = look_up(
            level_df, priors_df, parent_key, key, width=2 * len(classes) + 4
        )
        prior = _smooth_leave_one_out(F.col("own")).alias("prior")
        level_df = level_df.select(key, F.col("own").alias("votes"), prior)
        priors_df = scratch.save(level_df)
    return priors_df


def _declared_likelihood(scored_pages: DataFrame, classes: list[str]) -> Column:
    """Return the likelihood of a page's declared language under each class."""
    position = F.array_position(F.lit(classes), F.col("declared")).cast("int")
    agreement_sum = F.sum(F.element_at("fit", position))
    declared_pages = scored_pages.filter(F.col("lettered") & (position > 0))
    expected_correct, num_pages = declared_pages.agg(
        agreement_sum, F.count("*")
    ).first()
    p_correct = ((expected_correct or 0) + 0.9 * SMOOTHING) / (num_pages + SMOOTHING)
    p_error = (1 - p_correct) / max(len(classes) - 1, 1)
    return F.transform(
        F.lit(classes),
        lambda name: F.when(name == F.col("declared"), p_correct).otherwise(p_error),
    )


def identify_languages(
    pages: DataFrame, model: LanguageModel, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keys``, predicted ``language`` and a ``confidence`` between 0 and 1.

    Expects ``text``, the ``declared`` language and ``url``, which may be a bare host or source
    name; other columns are ignored. ``text_language`` is the prediction from the text alone.

    Returns one row per input row, including those with null or duplicate keys. Texts are not
    truncated. Null or unknown declared languages are ignored, and rows without a URL are grouped
    as one host. Texts that are null or have no letters get ``und`` with confidence 0. Ties are
    broken alphabetically. Empty input produces empty output.
    """
    spark = pages.sparkSession
    classes = [*model.languages, UNDETERMINED]
    host = F.regexp_extract(
        F.lower(F.ifnull(F.col("url").cast("string"), F.lit(""))), HOST_PATTERN, 1
    )
    pages = pages.select(
        F.struct(*keys).alias("keys"),
        F.regexp_extract(host, TLD_PATTERN, 1).alias("suffix"),
        F.xxhash64(F.regexp_extract(host, DOMAIN_PATTERN, 0)).alias("domain"),
        F.xxhash64(host).alias("host"),
        _parse_primary_subtag("declared").alias("declared"),
        F.col("text").cast("string"),
    )
    passthrough_schema = pages.drop("text").schema.toNullable().toDDL()
    schema = f"{passthrough_schema}, lettered boolean, fit array<double>"
    score_batch = partial(
        _compute_text_likelihoods, spark.sparkContext.broadcast(model)
    )
    with ScratchDir(pages) as scratch:
        scored_pages = scratch.save_numbered(map_slices(pages, score_batch, schema))
        vote = F.transform(
            "fit", lambda likelihood: likelihood * F.col("lettered").cast("int")
        )
        host_priors = _compute_host_priors(
            scored_pages.withColumn("votes", vote), classes, scratch
        )
        joint = _multiply_arrays(
            _multiply_arrays("fit", _smooth_leave_one_out(vote)),
            _declared_likelihood(scored_pages, classes),
        )
        joined = look_up(
            scored_pages, host_priors, "host", "row", width=2 * len(classes) + 4
        )
        joined = joined.withColumn("joint", evaluate_once(joint))

        def predict_language(scores_col: str) -> Column:
            position = F.array_position(scores_col, F.array_max(scores_col)).cast("int")
            return F.when(F.col("lettered"), F.lit(classes)[position - 1]).otherwise(
                UNDETERMINED
            )

        confidence = F.when(
            F.col("lettered"), F.array_max("joint") / _sum_array(F.col("joint"))
        )
        result = joined.select(
            "keys.*",
            predict_language("joint").alias("language"),
            confidence.otherwise(0.0).alias("confidence"),
            predict_language("fit").alias("text_language"),
        )
        return Scratch(spark).save(result)
