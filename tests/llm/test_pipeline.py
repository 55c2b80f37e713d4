import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from flatlens.llm import queries
from flatlens.llm.tokenizing import Vocabulary
from flatlens.sources.storage import glob_paths, materialize, get_shared_folder
from tests.llm.corpus import make_documents_df, generate_prose, table, words
from tests.support import collect_sorted_tuples

ITEM = generate_prose(30, 900)
PASSAGE = generate_prose(70, 901)
CLEAN_TEXTS = {n: generate_prose(100 + 5 * n, n) for n in range(60)}

# Synthetic low-quality texts, plus one test case for each downstream stage.
LOW_QUALITY_TEXTS = {n: "!! ".join(words(100, n)).upper() for n in range(100, 130)}
SPECIAL_CASE_TEXTS = {
    200: CLEAN_TEXTS[3],
    201: f"{generate_prose(150, 201)} {PASSAGE}",
    202: f"{PASSAGE} {generate_prose(150, 202)}",
    203: f"{generate_prose(150, 203)} {ITEM}",
}


def write_corpus(spark, folder, rows):
    labels = [
        *((doc_id, 1) for doc_id in CLEAN_TEXTS),
        *((doc_id, 0) for doc_id in LOW_QUALITY_TEXTS),
    ]
    tables = {
        "documents": make_documents_df(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": table(spark, labels, "doc_id long, quality int"),
        "benchmark": table(spark, [(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        *(CLEAN_TEXTS | LOW_QUALITY_TEXTS | SPECIAL_CASE_TEXTS).items(),
        (5, CLEAN_TEXTS[5]),
        (None, generate_prose(200, 300)),
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)


def test_stages_drop_expected_documents_and_pack_the_rest(spark, folder):
    docs_df, dropped_ids = queries.read_corpus_table(spark, folder), {}
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_ids[name] = {
            doc_id
            for (doc_id,) in set(collect_sorted_tuples(docs_df, "doc_id"))
            - set(collect_sorted_tuples(filtered_df, "doc_id"))
        }
        docs_df = filtered_df
    assert dropped_ids == {
        "quality_classifier": {*LOW_QUALITY_TEXTS, None},
        "simhash_dedup": {200},
        "substring_dedup": set(),
        "benchmark_decontamination": {203},
    }
    assert docs_df.filter(F.col("n_chars") != F.length("text")).isEmpty()

    tokenizer = Tokenizer.from_buffer(
        Vocabulary.load(queries.PACKING_VOCABULARY).content
    )
    token_ids_by_doc = {}
    for doc_id, _, piece_bytes in collect_sorted_tuples(
        pack_stage(spark, docs_df, folder), "doc_id", "piece", "ids"
    ):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(piece_bytes, "<u4").tolist()
        )
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert texts == CLEAN_TEXTS | {
        201: SPECIAL_CASE_TEXTS[201],
        202: generate_prose(150, 202),
    }


def test_empty_corpus_returns_no_sequences_and_cleans_up_intermediates(spark, tmp_path):
    scratch_glob = f"{get_shared_folder(spark)}/flatlens-scratch-*"
    existing_paths = set(glob_paths(spark, scratch_glob))
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
    assert len(set(glob_paths(spark, scratch_glob)) - existing_paths) == 1
    assert (tmp_path / "documents.parquet" / "_SUCCESS").exists()
