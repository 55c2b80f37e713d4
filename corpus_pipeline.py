"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory containing
``labels`` and ``benchmark``. All stages but the last preserve the input columns. Rows with a null
``doc_id`` are dropped, null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.llm import queries
from flatlens.llm.decontamination import drop_contaminated
from flatlens.llm.packing import tokenize_into_pieces, decompress_ids, pack_pieces
from flatlens.llm.quality import drop_low_quality
from flatlens.llm.simhash import drop_near_duplicates
from flatlens.llm.substrings import drop_repeated_passages
from flatlens.llm.tokenizing import Vocabulary
from flatlens.sources.storage import release_table, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no usable labels."""
    return drop_low_quality(docs, queries.read_corpus_table(spark, sf_dir, "labels"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row for the first document in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and update ``n_chars``."""
    return drop_repeated_passages(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs, sequence ID and offset."""
    vocabulary = Vocabulary.load(queries.PACKING_VOCABULARY)
    sequence_length = queries.SEQUENCE_LENGTH
    pieces_df = tokenize_into_pieces(
        docs, vocabulary, queries.PACKING_EOS_ID, sequence_length, compressed=True
    )
    packed_df = decompress_ids(pack_pieces(pieces_df, sequence_length)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed_df.select(*pieces_df.columns, "ids_crc32", "sequence_id", "offset")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to Parquet for the next stage to read.

    A stage's intermediate tables and materialized input are released once it finishes, so the
    shared scratch directory never holds more than one stage needs.
    """
    docs = queries.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        with scratch_scope() as materialize_output:
            result_df = materialize_output(stage(spark, docs, sf_dir))
        release_table(docs)
        docs = result_df
    return docs
