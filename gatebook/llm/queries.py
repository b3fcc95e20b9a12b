"""Run each operator with its production settings on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook.llm.decontamination import find_contamination
from gatebook.llm.extraction import extract_main_text, fit_block_classifier
from gatebook.llm.language import fit_languages, identify_languages
from gatebook.llm.neighbours import find_nearest_neighbours
from gatebook.llm.packing import pack_documents
from gatebook.llm.quality import score_quality
from gatebook.llm.sharding import (
    assign_shards,
    build_uniform_tree,
    get_shard_id,
    add_shard,
)
from gatebook.llm.similarity_join import find_jaccard_components
from gatebook.llm.toxicity import fit_toxicity, score_toxicity

NUM_SHARDS = 8
TOKENIZER_FILENAME = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5
QUERY_ID_MODULUS = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_default_tokenizer_path() -> str:
    """Return the path to the production tokenizer under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


def build_piece_manifest(pieces_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each piece's source span, token checksum, sequence position and ``extra_cols``."""
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = "sequence_id", "offset"
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols, *extra_cols
    )


def held_out() -> Column:
    """Flag the third of the documents whose labels are held out from training for evaluation."""
    return F.ifnull(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def documents_to_pages(documents_df: DataFrame) -> DataFrame:
    """Adapt documents for language identification: ``source`` as the host, no declared language."""
    null_declared = F.lit(None).cast("string").alias("declared")
    return documents_df.select(
        "doc_id", "text", F.col("source").alias("url"), null_declared
    )


def _select_predictions(scores_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    extra_cols = scores_df.drop("doc_id", "score").columns
    return scores_df.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, *extra_cols
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return find_jaccard_components(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the labelled examples that support it."""
    documents_df = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        documents_df, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return _select_predictions(score_toxicity(documents_df, model), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, based on content and metadata."""
    labels_df = read_table(spark, data_dir, "labels").filter(~held_out())
    return _select_predictions(
        score_quality(read_table(spark, data_dir, "documents"), labels_df),
        QUALITY_THRESHOLD,
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings_df, embeddings_df.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify document and page article languages, keyed by either ``doc_id`` or ``page_id``."""
    documents_df = read_table(spark, data_dir, "documents")
    articles_df = extract_main_text(read_table(spark, data_dir, "pages"))
    texts_df = documents_to_pages(documents_df).unionByName(
        articles_df, allowMissingColumns=True
    )
    model = fit_languages(documents_df.filter(~held_out()))
    return identify_languages(texts_df, model, keys=("doc_id", "page_id"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's assignment across eight shards, and its shard after adding a ninth."""
    text_bytes = F.ifnull(F.col("text").cast("binary"), F.lit(b""))
    manifest_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    tree = build_uniform_tree(NUM_SHARDS)
    rebalanced_shard = get_shard_id(
        F.col("doc_id"), add_shard(tree, tree[0].region, tree[0].rack)
    )
    return assign_shards(manifest_df, tree).withColumn("grown_shard", rebalanced_shard)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length in code points."""
    pages_df = read_table(spark, data_dir, "pages")
    texts_df = extract_main_text(pages_df, fit_block_classifier(pages_df))
    return texts_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str = ""
) -> DataFrame:
    """Pack documents into 2048-token sequences and return the piece manifest."""
    documents_df = read_table(spark, data_dir, "documents")
    return build_piece_manifest(
        pack_documents(documents_df, tokenizer_file or get_default_tokenizer_path())
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
