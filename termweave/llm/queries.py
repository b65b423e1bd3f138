"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.domains import fit_domain_model
from termweave.llm.exact_dedup import find_exact_duplicates
from termweave.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from termweave.llm.lexical_search import Bm25, rank_documents
from termweave.llm.minhash import find_minhash_duplicates
from termweave.llm.mixing import mix_domains
from termweave.llm.packing import (
    SequenceCapacity,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from termweave.llm.periodic_runs import collapse_periodic_runs
from termweave.llm.repeated_spans import remove_repeated_spans
from termweave.llm.simhash import find_near_duplicates
from termweave.llm.token_store import TokenStore
from termweave.llm.tokenizing import TokenizerSpec
from termweave.llm.top_k import quantize_vector, top_k_inner_products
from termweave.llm.toxicity import fit_toxicity_model, score_toxicity
from termweave.llm.url_filter import UrlRule, filter_urls
from termweave.sources.tables import table_path
from termweave.sources.workspace import new_scratch_path

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SEQUENCE_CAPACITY = SequenceCapacity(tokens=2048)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages``, ``embeddings`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def get_packing_tokenizer(folder: str | None = None) -> TokenizerSpec:
    """Return the tokenizer spec used to pack training sequences."""
    return TokenizerSpec.named("byte_bpe_50k.json", end_id=0, folder=folder)


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def is_language_holdout() -> Column:
    """Return a predicate for the 25% of documents held out from language model training."""
    return _in_fold(2, 4)


def fit_corpus_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Fit the language identification model on the 75% training split of the documents."""
    return fit_language_model(
        read_corpus_table(spark, data_dir, "documents").where(~is_language_holdout())
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language; ``held_out`` flags documents excluded from training."""
    predictions_df = identify_languages(
        read_corpus_table(spark, data_dir, "documents"),
        fit_corpus_language_model(spark, data_dir),
    )
    return predictions_df.select(
        "doc_id",
        is_language_holdout().alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and flag the document to keep in each group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate component id."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    components_df = find_near_duplicates(
        docs_df, shingle_words=SHINGLE_WORDS, max_distance=MAX_HAMMING_DISTANCE
    )
    return components_df.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign document pieces to training sequences, with a checksum of each piece's token ids."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    pieces_df = split_into_pieces(
        docs_df, get_packing_tokenizer(tokenizer_dir), SEQUENCE_CAPACITY.longest_piece
    )
    return assign_pieces_to_sequences(
        pieces_df.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"),
        SEQUENCE_CAPACITY,
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every 20th embedding, after quantizing to steps of 1/64."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector("embedding", 64).alias("vector")
    )
    return top_k_inner_products(vectors_df.where("vec_id % 20 = 0"), vectors_df, k=20)


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, read them back by key, and return their offsets and checksums."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    tokenizer = TokenizerSpec.named("word_bpe_49k.json", end_id=1, folder=tokenizer_dir)
    store = TokenStore.write(docs_df, out_dir or new_scratch_path(spark), tokenizer)
    return store.read(docs_df).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity; ``held_out`` flags the 20% whose labels were excluded from training."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    is_holdout = _in_fold(0, 5)
    model = fit_toxicity_model(
        docs_df, read_corpus_table(spark, data_dir, "labels").where(~is_holdout)
    )
    return score_toxicity(docs_df, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
        "evidence",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampling rate and copy count (at most four) to weight all sources equally.

    The mixture is the same size as the corpus: if a source falls short at four copies, the others fill the gap.
    """
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return mix_domains(docs_df, fit_domain_model(docs_df)).rates


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings and summarize the removed and remaining bytes per document."""
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents"), window=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, blocklist_df: DataFrame
) -> DataFrame:
    """Classify each page by the URL rules, falling back to the blocklist's ``url`` column if no rule matches."""
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages"), blocklist_df, URL_RULES
    )


def summarize_periodic_runs(docs_df: DataFrame) -> DataFrame:
    """Return each document's periodic run count, longest run, and digests of its runs and collapsed text.

    Ties for the longest run are broken by earliest start, then by smallest period.
    """
    longest_run_expr = "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1) AS longest"
    runs_csv_expr = r"array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n')), '')"
    return (
        collapse_periodic_runs(docs_df, min_length=12)
        .selectExpr("*", longest_run_expr)
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "longest.*",
            "1000 * longest.length div longest.period AS exponent_milli",
            f"sha2({runs_csv_expr}, 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def minhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with word-bigram Jaccard similarity of at least 80% and flag the lowest id as ``kept``."""
    components_df = find_minhash_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=2, min_percent=80
    )
    return components_df.selectExpr("*", "doc_id = component_id AS kept")


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return rank_documents(
        docs_df, benchmark_df, k=10, scoring=Bm25(k1_tenths=8, b_percent=90)
    )
