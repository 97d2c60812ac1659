"""The rule ledger against a brute-force count; all texts are made up for the tests."""

import re
from collections import Counter

import pytest

from tallyshop.llm.rules import POLICIES, RULES, ablations, judged_documents, mask_of, passes, rule_ledger
from tallyshop.session import fresh_dir

PLAIN = " ".join(f"word{i}" for i in range(60))
TEXTS = {
    1: PLAIN, 2: None, 3: "", 4: " \n\t\v ", 5: "one two three", 6: "a b c a b c", 7: "x " * 70, 8: PLAIN.upper(), 9: f"{PLAIN} {PLAIN}",
    10: "\n".join(["same line here"] * 9 + ["", " ", "same line here "]), 11: "|".join(PLAIN.split()) + " # $ %" * 20, 12: "\U0001f600 é\x85ü " * 30, 13: PLAIN.replace(" ", " " * 3) + "\r\n" + "y" * 50_000,
}


def counted(text: str | None) -> tuple:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)"""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) for k in range(3) if runs[tuple(words[i : i + 3])] > 1}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [*TEXTS.items(), (None, PLAIN), (1, PLAIN)]
    docs = spark.createDataFrame([(i, text, 7, "clash") for i, text in rows], "doc_id long, text string, n_words int, failed_rules string")
    return rule_ledger(docs, fresh_dir(spark, "ledger"))


def test_measurements_of_odd_texts(ledger):
    rows = ledger.collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counted(TEXTS.get(row.doc_id, PLAIN))


def test_each_rule_catches_its_own_fault(ledger):
    failed = {row.doc_id: {name for name in RULES if row.failed_rules & mask_of([name])} for row in ledger.collect()}
    assert failed[1] == set() and failed[None] == set()
    assert failed[5] == {"few_words"} and failed[8] == {"capitals"} and failed[9] == {"repeated_phrases"} and failed[13] == {"long_words"}
    assert "repeated_lines" in failed[10] and "many_symbols" in failed[11]


def test_ablations_count_what_each_rule_alone_removes(ledger):
    rows = [row.failed_rules for row in ledger.collect()]
    for row in ablations(ledger, "v1").collect():
        bit = mask_of([row.rule])
        assert row.n_failing == sum(bool(failed & bit) for failed in rows)
        assert row.n_removed_alone == sum(failed == bit for failed in rows)
    assert ledger.where(passes("base")).count() == sum(not failed & mask_of(POLICIES["base"]) for failed in rows)


def test_all_documents_match_brute_force(spark, odd):
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    rows = judged_documents(spark, odd).collect()
    assert {row.doc_id for row in rows} == texts.keys()
    for row in rows:
        wanted = counted(texts[row.doc_id])
        assert tuple(row[1:6]) == wanted
        assert row.base_failed == (wanted[0] < 50 or 100 * wanted[4] > 50 * wanted[0])
        assert not (row.base_failed and row.kept)


def test_an_empty_table_gives_an_empty_ledger(spark):
    assert rule_ledger(spark.createDataFrame([], "doc_id long, text string"), fresh_dir(spark, "ledger")).count() == 0
