"""Stages of the corpus pipeline; all texts are made up for the tests."""

import pytest

from corpus_pipeline import keep_one_near_copy, run
from quoteflow.llm.infilling import infilling_documents
from quoteflow.llm.language_id import document_languages
from quoteflow.llm.packing import packed_documents
from quoteflow.llm.secrets import secret_spans
from quoteflow.llm.sentence_pieces import encoded_documents
from quoteflow.llm.sharding import balanced_shards
from quoteflow.llm.simhash import near_duplicate_documents
from quoteflow.llm.term_prints import edit_robustness


def test_one_near_copy_stays_whatever_the_ids(spark):
    texts = ["the first text has a few words of its own", "quite another one speaks of rain and wind", "numbers and names fill a third one here"]
    rows = [(5, texts[0]), (5, texts[0]), (3, texts[1]), (None, texts[1]), (None, texts[2])]
    kept = keep_one_near_copy(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == [(3, texts[1]), (5, texts[0]), (None, texts[2])]


CLASHING = ["row", "_row", "found", "_kinds", "_ids", "lang_pred", "score", "lines", "hash", "shard", "_block", "_file", "size", "piece_ids", "decoded", "component_id", "term", "part", "node"]
