"""Divergence of sources against a brute-force count; all texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tallyshop.llm.divergence import _shares, source_audit, source_divergence

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(rows, min_documents: int = 3, top: int = 200) -> list[tuple]:
    """Every group's (lang, source, part, item, value, rank), term by term."""
    counts, holders, sources, out = defaultdict(Counter), defaultdict(Counter), defaultdict(set), []
    for lang, source, text in ((lang or "", source or "", text or "") for lang, source, text in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(LOWER))
        counts[lang, source].update(terms)
        holders[lang].update(set(terms))
        sources[lang].add(source)
    share = lambda count, total: 1 + 10**9 * (count + 1) // total
    apart = lambda p, q: (p - q) ** 2 // q
    for lang, names in sources.items():
        kept = [term for term, n in holders[lang].items() if n >= min_documents]
        totals = {s: sum(counts[lang, s][t] for t in kept) + len(kept) for s in names}
        shares = {s: {t: share(counts[lang, s][t], totals[s]) for t in kept} for s in names}
        whole = sum(totals.values()) - len(kept) * (len(names) - 1)
        usual = {t: share(sum(counts[lang, s][t] for s in names), whole) for t in kept}
        for s in names:
            pairs = [(-sum(apart(shares[s][t], shares[o][t]) for t in kept), o.encode(), o) for o in names - {s}]
            terms = [(-apart(shares[s][t], usual[t]), t.encode(), t) for t in kept if counts[lang, s][t] and shares[s][t] > usual[t]]
            out += [(lang, s, "pair", item, -value, i) for i, (value, _, item) in enumerate(sorted(pairs), 1)]
            out += [(lang, s, "term", item, -value, i) for i, (value, _, item) in enumerate(sorted(terms)[:top], 1)]
    return sorted(out)


def test_odd_rows_match_brute_force(spark):
    rng, words = random.Random(3), [a + b for a in ("Ba", "ké", "lo", "МИ", "nü") for b in ("ra", "se", "ß", "VO", "-x", "d's")]
    rows = [(rng.choice(["en", "fr", None]), rng.choice(["web", "book", "", None]), " ".join(rng.choices(words, k=rng.randint(0, 30)))) for _ in range(150)]
    rows += [("en", "silent", None), ("xx", "alone", "one text"), ("yy", "a", ""), ("yy", "b", "..."), ("en", "web", "Ba " * 40_000)]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, source string, text string, n long, term string")
    for top in (3, 200):
        assert sorted(map(tuple, source_divergence(docs, top=top).collect())) == expected(rows, top=top)
    assert source_divergence(docs.limit(0)).count() == 0


def test_all_documents_match_brute_force(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("lang", "source", "text").collect()
    assert sorted(map(tuple, source_audit(spark, odd).collect())) == expected(rows)


def test_shares_are_exact_for_very_large_counts():
    counts, total = [0, 7, 10**12, 3 * 10**13], 4 * 10**13
    assert _shares(np.array(counts), np.array(total)).tolist() == [1 + 10**9 * (c + 1) // total for c in counts]
