"""Language-model scores against a brute-force word count and on texts held out from training."""

import math
import re
import zlib
from collections import Counter

import pytest

from tallyshop.llm.scoring import text_scores
from tests.conftest import data_root


@pytest.fixture(scope="module")
def scores(spark):
    return {row.doc_id: row for row in text_scores(spark, f"{data_root()}/sf0.1").collect()}


def test_word_counts_and_base_scores_match_brute_force(spark, scores):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = {
        row.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", (row.text or "").translate(lower)), None]
        for row in spark.read.parquet(f"{data_root()}/sf0.1/documents.parquet").select("doc_id", "text").collect()
    }
    held_out = {i for i in tokens if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(t for i, own in tokens.items() if i not in held_out for t in own)
    total = sum(counts.values())
    assert scores.keys() == tokens.keys()
    for i, own in tokens.items():
        row = scores[i]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (i in held_out, len(own), total)
        assert row.n_known == sum(t in counts for t in own)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))


def test_held_out_texts_are_likelier_than_under_word_counts(scores):
    held_out = [row for row in scores.values() if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    assert sum(row.score > row.base_score for row in held_out) > 0.7 * len(held_out)
