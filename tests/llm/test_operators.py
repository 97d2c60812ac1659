"""Corpus operators against brute force and on odd rows; all texts are made up for the tests."""

import random
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyshop.llm import decontamination, fingerprints, licence_texts, licences, lines, neardup, quality, scoring, source_mixing, toxicity
from tallyshop.llm.common import components, successors

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, words long, id long"
WORDS = [f"{a}{b}{c}" for a in ("ba", "ke", "lo", "mi", "nu") for b in ("ra", "se", "ti", "vo") for c in ("d", "f", "gan", "lt", "p")]


def text(seed: int, n: int = 80, endings: int = 1) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + "s" * (endings > 1) + str(rng.randrange(endings)) * (endings > 1) for _ in range(n))


def frame(spark, rows):
    """Documents with extra columns whose names operators use too."""
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), "x", 1, 2) for i, t, lang, source in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    long = text(1, 30_000)
    rows = [(i, text(i), "en", "web") for i in range(2, 12)]
    rows += [(20, None, None, None), (21, "", "en", "web"), (22, " \n\t", "en", None), (None, text(2), "en", "web"), (23, long, "fr", "book"), (24, long + " end", "fr", "book")]
    return frame(spark, rows + rows[:1])


@pytest.fixture(scope="module")
def empty(spark):
    return frame(spark, [])


def labels(spark):
    return spark.createDataFrame([(i, i % 2, 1) for i in range(2, 12)] + [(None, 1, 1), (3, None, None)], "doc_id long, toxic int, quality int")


def test_repeated_lines_stay_in_the_largest_document(spark):
    shared, rare = "This line stands in many texts", "This line stands in just two texts"
    docs = frame(spark, [(i, f"own {i}\n  {shared.upper() if i % 2 else shared}\t\n{shared}" + f"\n{rare}" * (i < 2), "en", "web") for i in range(5)])
    got = {row.doc_id: (row.text, row.n_lines, row.n_dropped) for row in lines.drop_repeated_lines(docs).collect()}
    assert got[0] == (f"own 0\n{rare}", 4, 2) and got[3] == ("own 3", 3, 2)
    assert got[4] == (f"own 4\n  {shared}\t\n{shared}", 3, 0)


def test_near_duplicate_classes_match_all_pairs(spark):
    rng, texts = random.Random(4), {}
    for group in range(12):
        base = text(100 + group, 120).split()
        for copy in range(rng.randint(1, 6)):
            own = list(base)
            for _ in range(rng.choice([0, 1, 2, 12])):
                own[rng.randrange(len(own))] = "changed"
            texts[group * 10 + copy] = " ".join(own)
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for i, t in texts.items()}
    wanted = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((wanted[a], wanted[b]))
                wanted = {i: low if c == high else c for i, c in wanted.items()}
    got = neardup.near_duplicates(frame(spark, [(i, t, "en", "web") for i, t in texts.items()]))
    assert {row.doc_id: row.class_id for row in got.collect()} == wanted


def test_edited_copies_are_linked_through_their_original(spark):
    rng, original = random.Random(8), text(150, 300, 50).split()
    texts = {0: original}
    for copy in range(1, 1001):
        texts[(copy * 7919) % 100_003] = own = list(original)
        for place in rng.sample(range(5, 290), rng.choice([3, 4, 5])):
            own[place] = f"edit{copy}"
    sets = {i: {tuple(own[k : k + 5]) for k in range(len(own) - 4)} for i, own in texts.items()}
    near = {i for i in texts if len(sets[i] & sets[0]) >= 0.8 * len(sets[i] | sets[0])}
    got = neardup.near_duplicates(frame(spark, [(i, " ".join(own), "en", "web") for i, own in texts.items()]))
    assert len(near) > 900 and {row.doc_id for row in got.collect() if row.class_id == 0} >= near


def test_no_link_is_lost_in_large_groups_of_unlike_texts(spark):
    shared = text(160, 157, 50)  # alone it makes any two texts 0.64 alike; those of a pair share more and are 0.74 alike
    rows = [(i, f"{shared} {text(9000 + (i // 2 if i < 40 else i), 14, 50)} {text(10_000 + i, 29, 50)}", "en", "web") for i in range(400)]
    classes = {row.doc_id: row.class_id for row in neardup.near_duplicates(frame(spark, rows), similarity=0.7).collect()}
    assert classes == {i: i - i % 2 if i < 40 else i for i in range(400)}


def test_large_groups_of_unlike_texts_are_not_compared_pair_by_pair(spark, monkeypatch):
    compared, linked_pairs = [], neardup._linked_pairs

    def counting(docs, pairs, *others):
        compared.append(pairs.count())
        return linked_pairs(docs, pairs, *others)

    monkeypatch.setattr(neardup, "_linked_pairs", counting)
    shared = text(160, 157, 50)  # any two texts are 0.64 alike
    rows = [(i, f"{shared} {text(10_000 + i, 43, 50)}", "en", "web") for i in range(400)]
    assert neardup.near_duplicates(frame(spark, rows)).where("doc_id <> class_id").count() == 0
    assert compared[0] > 400 and sum(compared[1:]) < 40


def test_marks_differ_in_no_more_bits_than_sets_in_keys():
    rng = np.random.default_rng(3)
    for n, changed in ((1, 0), (5, 5), (300, 40), (3000, 900)):
        keys = np.unique(rng.integers(0, 2**48, n + changed, dtype=np.uint64))
        one, other = neardup.marks_of(np.concatenate([keys[:n], keys[changed:]]), np.repeat([0, 1], n), 2)
        assert np.bitwise_count((one ^ other).view(np.uint64)).sum() <= 2 * min(changed, n)


def test_a_line_pasted_in_many_times_does_not_hide_a_copy(spark):
    rows = [(2 * i + k, text(5000 + i, 300, 50) + f"\n{text(6000 + i, 12, 50)}" * (200 * k), "en", "web") for i in range(40) for k in range(2)]
    classes = {row.doc_id: row.class_id for row in neardup.near_duplicates(frame(spark, rows)).collect()}
    assert classes == {i: i - i % 2 for i in range(80)}


def test_signatures_estimate_probability_jaccard():
    a, b = {1: 5.0, 2: 1.0, 3: 2.0}, {1: 1.0, 2: 1.0, 4: 3.0}
    wanted = sum(1 / sum(max(a.get(k, 0) / a[j], b.get(k, 0) / b[j]) for k in {*a, *b}) for j in {*a} & {*b})
    keys = np.array([*a, *b], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    one, other = neardup.prob_min_hash(keys, np.array([*a.values(), *b.values()]), np.array([0] * 3 + [1] * 3), 2, 4096)
    assert abs((one == other).mean() - wanted) < 0.04


def test_leaks_are_found_also_when_reworded(spark):
    items = {i: text(500 + i, 30, 50) for i in range(5)}
    reworded = items[1].split()
    reworded[4::7] = ["other"] * len(reworded[4::7])
    docs = frame(spark, [(1, f"{text(600, 80, 50)} {items[0]} {text(601, 80, 50)}", "en", "web"), (2, f"{text(602, 80, 50)} {' '.join(reworded)} {text(603, 80, 50)}", "en", "web")] + [(i, text(700 + i, 80, 50), "en", "web") for i in range(3, 40)])
    found = decontamination.find_leaks(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(row.doc_id, row.item_id) for row in found.collect()} == {(1, 0), (2, 1)}


def test_a_passage_that_many_documents_hold_is_found_in_all(spark):
    passage = text(510, 30, 50)
    docs = frame(spark, [(i, f"{text(1000 + i, 80, 50)} {'' if i % 3 else passage} {text(1100 + i, 80, 50)}", "en", "web") for i in range(30)])
    found = decontamination.find_leaks(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert {row.doc_id for row in found.collect()} == set(range(0, 30, 3))


def test_every_letter_of_a_long_word_counts(spark):
    rng = random.Random(9)
    long = {n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n)) for n in (2_000, 20_000)}
    docs = frame(spark, [(i, text(i), "en", "web") for i in range(50)] + [(n, word, "en", "web") for n, word in long.items()])
    scores = {row.doc_id: row.score for row in scoring.score_texts(docs, F.col("doc_id") >= 2_000).collect()}
    assert scores[2_000] < -2_000 and 9 < scores[20_000] / scores[2_000] < 11
    untrained = scoring.score_texts(docs, F.lit(True)).collect()
    assert all(np.isfinite(row.score) for row in untrained)


def test_licences_ignore_case_punctuation_spelling_and_copyright_lines(spark):
    known = spark.createDataFrame([("own", "Use this under the License, freely.")], "licence string, text string")
    docs = frame(spark, [(1, "Copyright 2020 Someone\nUSE this, under the licence\nfreely", "en", "web"), (2, "Code\nuse this under the license freely!", "en", "web"), (3, "use this under the license", "en", "web")])
    assert sorted((r.doc_id, r.whole_text, r.lines) for r in licences.find_licences(docs, known).collect()) == [(1, True, 0), (2, False, 1)]


def test_long_benchmark_passages_are_found(spark):
    passages = {n: text(7000 + n, n, 40) for n in (50, 200, 1000, 2000)}
    benchmark = spark.createDataFrame(list(passages.items()), "item_id long, text string")
    rows = [(n, f"{text(7100 + n, 130, 40)} {passage} {text(7200 + n, 90, 40)}", "en", "web") for n, passage in passages.items()]
    # A text beyond the bound of steps held at once, with a passage over that bound, and texts that hold a part only.
    long = text(7300, decontamination.STEP_WORDS * decontamination.STEPS_AT_ONCE - 20, 40)
    rows += [(1, f"{long} {passages[50]} {text(7301, 40, 40)}", "en", "web"), (2, text(7302, 900, 40), "en", "web")]
    rows += [(3, " ".join(passages[2000].split()[:900]), "en", "web")]
    found = {(r.doc_id, r.item_id): r.common for r in decontamination.find_leaks(frame(spark, rows), benchmark).collect()}
    assert found == {**{(n, n): 1.0 for n in passages}, (1, 50): 1.0}


def test_whole_licence_files_are_known_in_any_wrapping(spark):
    short = dict(reversed([known for known in licence_texts.known_licences() if known[0] in ("MIT", "BSD-2-Clause", "BSD-3-Clause") and len(known[1]) > 200]))
    full = {name: body for name, body in licence_texts.known_licences() if licence_texts.END_OF_TERMS in body or name == "MPL-2.0" and len(body) > 200}
    assert set(full) >= {"Apache-2.0", "GPL-2.0", "GPL-3.0", "MPL-2.0"}
    notice = "Copyright (c) 2019-2021 Some Holder\nAll rights reserved.\n\n"
    rows = [(name, notice + "\n\n".join(textwrap.fill(part, width) for part in body.split("\n\n"))) for name, body in short.items() for width in (60, 72, 79, 100)]
    rows += [(name, body.replace("\n", "\r\n")) for name, body in full.items()]
    docs = frame(spark, [(i, body, "en", "code") for i, (_, body) in enumerate(rows)])
    known = spark.createDataFrame(licence_texts.known_licences(), "licence string, text string")
    found = {(r.doc_id, r.licence) for r in licences.find_licences(docs, known).collect() if r.whole_text}
    assert found == {(i, name) for i, (name, _) in enumerate(rows)}


@pytest.mark.parametrize("line, is_notice", [
    ("Copyright Jane Roe", True), ("# (C) 2020 Roe", True), ("© Roe", True), ("COPYRIGHT 2020 ROE", True), ("Copyright [yyyy] [name]", True),
    ("COPYRIGHT HOLDERS BE LIABLE", False), ("copyright notice and this", False), ("(c) You must retain", False), ("Copyright Holder under", False),
])
def test_only_lines_that_name_a_holder_are_notices(spark, line, is_notice):
    left = spark.range(1).select(F.regexp_replace(F.lit(f"one\n{line}\ntwo"), licences.NOTICE_LINE, "").alias("left")).first().left
    assert left == ("one\n\ntwo" if is_notice else f"one\n{line}\ntwo")


def test_fingerprint_likeness_follows_weighted_jaccard(spark):
    docs = frame(spark, [(i, text(900 + i // 2, 400), "en", "web") for i in range(8)])
    rows = {r.doc_id: r for r in fingerprints.fingerprint_with_edits(docs).collect()}
    assert all(rows[i].fingerprint == rows[i + 1].fingerprint and rows[i].near_next == 1 for i in (0, 2, 4, 6))
    assert abs(float(np.mean(fingerprints.gamma_quantiles(4096))) - 2) < 0.01


def test_raking_reaches_the_targets():
    tokens, rng = np.array([50.0, 20.0, 20.0, 10.0]), [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    chances = source_mixing.rake(tokens, rng, [np.array([0.5, 0.5]), np.array([0.6, 0.4])], kept_share=0.4)
    kept = tokens * chances / (tokens * chances).sum()
    assert np.allclose([kept[:2].sum(), kept[[0, 2]].sum()], [0.5, 0.6], atol=1e-3) and abs((tokens * chances).sum() - 40) < 0.1


def test_kth_largest_is_exact(spark):
    values = [random.Random(5).gauss(0, 1) * 10**k for k in range(-3, 6) for _ in range(50)]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    assert [quality.kth_largest(rows, "v", k) for k in (1, 200, len(values))] == [sorted(values)[-k] for k in (1, 200, len(values))]


def test_toxic_words_are_learned_for_unseen_texts(spark):
    bad = lambda i: "zorvak" + ("", "en", "ist")[i % 3]
    rows = [(i, f"{text(i, 40)} {bad(i) if i % 2 else ''} {text(i + 5000, 40)}", "en", "web") for i in range(400)]
    docs = frame(spark, rows)
    known = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, *toxicity.train(docs, known)).where("doc_id >= 300").collect()
    assert np.mean([(r.toxicity >= 0.5) == (r.doc_id % 2 == 1) for r in scored]) > 0.95


def test_components_and_successors(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 30)] + [(50, 41), (41, 60)], "a long, b long")
    assert {r.id: r.class_id for r in components(links).collect()} == {**dict.fromkeys(range(1, 31), 1), 41: 41, 50: 41, 60: 41}
    ids = sorted(random.Random(6).sample(range(10_000), 700))
    got = {r.doc_id: r.next_id for r in successors(spark.createDataFrame([(i,) for i in ids], "doc_id long"), "doc_id").collect()}
    assert got == dict(zip(ids, ids[1:] + ids[:1], strict=True))
