"""Filter, deduplicate, decontaminate and pack raw documents into training sequences.

Each stage takes a session, the output of the previous stage, and the data directory that holds the
labelled examples and the benchmark. Every stage but the last is a filter: it preserves the input
schema and returns the retained rows unmodified.

Documents are keyed by ``doc_id``. Rows with a null id are dropped, and if any stage after the first
rejects a row, all rows with that id are dropped. Filters evaluate the full text. Empty input
produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook.llm.decontamination import find_contamination
from gatebook.llm.frames import look_up
from gatebook.llm.language import UNDETERMINED, fit_languages, identify_languages
from gatebook.llm.packing import pack_documents
from gatebook.llm.queries import (
    TOXICITY_THRESHOLD,
    documents_to_pages,
    get_default_tokenizer_path,
    build_piece_manifest,
    read_table,
)
from gatebook.llm.similarity_join import find_jaccard_components
from gatebook.llm.toxicity import fit_toxicity, remove_toxic_documents
from gatebook.session import build_session
from gatebook.sources.scratch import Scratch

MIN_LANGUAGE_CONFIDENCE = 0.8


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_ids = Scratch(docs.sparkSession).save(rejected.select("doc_id"))
    retained = look_up(
        docs.filter("doc_id IS NOT NULL"), rejected_ids, "doc_id", "doc_id", "anti"
    )
    return retained.select(docs["*"])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest labelled neighbours.

    Each row is scored independently on its own text, without a shuffle. Null and empty texts are
    kept. If there are no labels, nothing is classified as toxic.
    """
    examples = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return remove_toxic_documents(
        docs.filter("doc_id IS NOT NULL"), fit_toxicity(*examples), TOXICITY_THRESHOLD
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently identified as one of the languages in ``lang``.

    A document's own ``lang`` label may be null or wrong. If all labels are null, the model is
    trained on the documents in ``sf_dir`` instead. Texts that are null or have no letters are
    dropped.
    """
    model = fit_languages(docs)
    if not model.languages:
        model = fit_languages(read_table(spark, sf_dir, "documents"))
    predictions = identify_languages(documents_to_pages(docs), model)
    is_unidentified = (F.col("language") == UNDETERMINED) | (
        F.col("confidence") < MIN_LANGUAGE_CONFIDENCE
    )
    return _exclude_rejected(docs, predictions.filter(is_unidentified))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each cluster of near-duplicates to a single row with the lowest ``doc_id``.

    A text that is null or has no words forms its own cluster.
    """
    components = find_jaccard_components(docs).groupBy("doc_id", "component_id").count()
    is_canonical = F.col("doc_id") == F.col("component_id")
    unique_docs = _exclude_rejected(
        docs, components.filter(~is_canonical | (F.col("count") > 1))
    )
    duplicate_ids = components.filter(is_canonical & (F.col("count") > 1))
    if duplicate_ids.isEmpty():
        return unique_docs
    candidates = docs.select("doc_id", "text", F.struct("*").alias("row"))
    candidates = candidates.join(duplicate_ids, "doc_id", "semi")
    deduplicated = candidates.groupBy("doc_id").agg(
        F.min_by("row", F.struct("text")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _exclude_rejected(docs, contamination.filter("n_hit > 0"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens, and return each piece with its ``ids``.

    A null or empty text produces only the end-of-document token.
    """
    return build_piece_manifest(
        pack_documents(docs, get_default_tokenizer_path()), "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage's output is written to shared storage and deleted once the next stage's is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as cleanup:
        for _, stage in STAGES:
            scratch = Scratch(spark)
            docs = scratch.save(stage(spark, docs, sf_dir))
            cleanup.close()
            cleanup.push(scratch)
        cleanup.pop_all()
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args()
    run(build_session(args.local), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
