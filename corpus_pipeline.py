"""Corpus pipeline from raw documents to packed training sequences: language filtering, deduplication, mixing, packing.

Every stage takes a Spark session, the previous stage's output and the input table directory. All but the
last return rows from their input unchanged, preserving every column regardless of its name. Every stage
accepts an empty DataFrame. Documents are keyed by ``doc_id``, so the stages that select documents drop
rows with a null ID and pick one row per ID. Texts are never truncated, regardless of length.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.llm.domains import fit_domain_model
from termweave.llm.exact_dedup import find_exact_duplicates
from termweave.llm.language_id import (
    filter_known_languages,
    compute_baseline_code_lengths,
)
from termweave.llm.mixing import mix_domains
from termweave.llm.packing import split_into_pieces, assign_pieces_to_sequences
from termweave.llm.queries import (
    MAX_HAMMING_DISTANCE,
    SEQUENCE_CAPACITY,
    SHINGLE_WORDS,
    fit_corpus_language_model,
    read_corpus_table,
    is_language_holdout,
    get_packing_tokenizer,
)
from termweave.llm.simhash import find_near_duplicates
from termweave.llm.tasks import settle
from termweave.operators.joins import spread
from termweave.sources.workspace import release

logger = logging.getLogger(__name__)

# Training on the same text for up to four epochs is nearly as effective as using new text (Muennighoff et al., 2023).
MAX_REPEATS = 4


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not confidently identified as a corpus language.

    The language model is trained on most of the labelled input documents, and the holdout set provides
    each language's baseline code length. If no document is labelled, filtering is skipped.
    """
    model = fit_corpus_language_model(spark, sf_dir)
    if not model.languages:
        logger.warning(
            "no language can be learned from the documents, so none is filtered by language"
        )
        return docs
    baselines = compute_baseline_code_lengths(
        read_corpus_table(spark, sf_dir, "documents").where(is_language_holdout()),
        model,
    )
    return filter_known_languages(spread(docs, "doc_id"), model, baselines)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest ID. Null text is treated as empty."""
    return _select_docs_by_id(docs, find_exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    clusters = find_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_HAMMING_DISTANCE
    )
    return _select_docs_by_id(docs, clusters.where("doc_id = component_id"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus so that all sources have equal weight, preserving the total word count.

    Large sources are downsampled and small ones are upsampled up to ``MAX_REPEATS`` times; any shortfall
    is redistributed to the other sources. Already balanced sources are left unchanged. A missing source is
    inferred from the document's text; if no document has a source, all documents are kept.
    """
    mixture = mix_domains(docs, fit_domain_model(docs), max_rate=MAX_REPEATS)
    return _select_docs_by_id(
        docs, mixture.rates.where("n_copies > 0"), F.col("n_copies")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into pieces and return their token IDs and sequence positions. Null text is treated as empty.

    Each piece is packed under its own hashed ID so that copies of a document do not end up adjacent.
    """
    pieces = split_into_pieces(
        docs, get_packing_tokenizer(), SEQUENCE_CAPACITY.longest_piece
    )
    keyed_pieces = pieces.withColumn(
        "draw", F.xxhash64(F.monotonically_increasing_id())
    )
    return assign_pieces_to_sequences(
        keyed_pieces, SEQUENCE_CAPACITY, id_col="draw"
    ).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", balance_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result, _ = settle(stage(spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs


def _select_docs_by_id(
    docs: DataFrame, selected: DataFrame, n_copies: Column | int = 1
) -> DataFrame:
    """Return ``n_copies`` copies of one ``docs`` row per ID in ``selected``, breaking ties by content hash."""
    ids, _ = settle(selected.select("doc_id", F.lit(n_copies).alias("n_copies")))
    content_hash = F.xxhash64("text", F.to_json(F.struct("*").dropFields("text")))
    return (
        docs.select("doc_id", content_hash.alias("variant"), F.struct("*").alias("row"))
        .join(ids.dropDuplicates(["doc_id"]).hint("shuffle_hash"), "doc_id")
        .withColumn(
            "turn", F.row_number().over(Window.partitionBy("doc_id").orderBy("variant"))
        )
        .where("turn = 1")
        .selectExpr("row", "explode(sequence(1, n_copies))")
        .select("row.*")
    )
