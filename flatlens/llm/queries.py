"""Jobs that run each corpus operator on a data directory with production settings.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``,
``quality``), ``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``).
Vocabularies are loaded from ``tokenizer_dir``, which defaults to the path in ``TOKENIZER_DIR``.
"""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.llm import token_store, warc
from flatlens.llm.decontamination import contamination_report, find_contamination
from flatlens.llm.fertility import apply_fertility_rules
from flatlens.llm.packing import tokenize_into_pieces, pack_pieces
from flatlens.llm.quality import classify_quality
from flatlens.llm.simhash import simhash_groups
from flatlens.llm.substrings import remove_passages, find_repeated_passages
from flatlens.llm.token_counts import count_tokens
from flatlens.llm.tokenizing import Vocabulary
from flatlens.sources.storage import make_unique_path
from flatlens.sources.tables import get_table_path

PIECE_VOCABULARY = "piece_bpe_32k.model"

STORE_VOCABULARY = "word_bpe_49k.json"
STORE_EOS_ID = 1

PACKING_VOCABULARY = "byte_bpe_50k.json"
PACKING_EOS_ID = 2
SEQUENCE_LENGTH = 1024


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def reference_sql(name: str) -> str:
    """Load the DuckDB reference query that defines the expected output of a job or one of its steps."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC, with revisit records for duplicate payloads, and read back the metadata."""
    archive_dir = output_dir or make_unique_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def fertility_rules(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Evaluate each document against the word-level and tokenizer fertility rules."""
    vocabulary = Vocabulary.load(PIECE_VOCABULARY, tokenizer_dir)
    return apply_fertility_rules(read_corpus_table(spark, data_dir), vocabulary)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and score every document."""
    return classify_quality(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the unigram tokens of every document."""
    vocabulary = Vocabulary.load(PIECE_VOCABULARY, tokenizer_dir)
    return count_tokens(read_corpus_table(spark, data_dir), vocabulary)


def orc_token_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the token ids of all documents to ORC and return a manifest of the stored data."""
    store_dir = output_dir or make_unique_path(spark, "tokens")
    vocabulary = Vocabulary.load(STORE_VOCABULARY, tokenizer_dir)
    token_store.write_tokens(
        read_corpus_table(spark, data_dir), store_dir, vocabulary, STORE_EOS_ID
    )
    return token_store.token_manifest(token_store.read_tokens(spark, store_dir))


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece to a training sequence, with a checksum of its token ids."""
    vocabulary = Vocabulary.load(PACKING_VOCABULARY, tokenizer_dir)
    pieces = tokenize_into_pieces(
        read_corpus_table(spark, data_dir), vocabulary, PACKING_EOS_ID, SEQUENCE_LENGTH
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items."""
    docs = read_corpus_table(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return contamination_report(docs, find_contamination(docs, benchmark))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in earlier documents and report the amount removed per document."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    deduplicated = remove_passages(docs, find_repeated_passages(docs))
    return deduplicated.withColumn("has_repeats", F.col("removed_chars") > 0)
