"""Collocations, fingerprint links and filter orders against plain brute force.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest
import xxhash
from pyspark.sql import functions as F

from cinesift.llm import collocations, filter_audit, fingerprint_links

DOC = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, "made up", 0) for i, text, lang in rows], DOC).repartition(3)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# --- fingerprints


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    if not words:
        return 0
    size = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42) for i in range(len(words) - size + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(marks, distance):
    """Smallest id of each component, by comparing all pairs."""
    root = {i: i for i in marks}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in marks:
        for b in marks:
            if a < b and (marks[a] ^ marks[b]).bit_count() <= distance:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in marks}


def test_fingerprint_of_odd_texts():
    long_text = " ".join(f"w{i % 977}" for i in range(70_000))
    for text in ["", " \t\n", "One", "two Words", "a b c d", "a b c d a b c d", "É È x \x1c y z", "\x0bA\x0cB\rC D E", long_text]:
        assert fingerprint_links.fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)


def test_fingerprint_classes_of_texts(spark):
    rng = random.Random(3)
    rows = []
    for group in range(12):
        words = [f"g{rng.randrange(400)}" for _ in range(rng.choice([3, 40, 300]))]
        for copy in range(rng.randrange(1, 9)):
            edited = list(words)
            edited[rng.randrange(len(edited))] = f"edit{rng.randrange(5)}"
            rows.append((len(rows) * 7 % 101, " ".join(edited), "en"))
    rows += [(200, None, None), (201, "", "en"), (202, " \n", "en")]
    marks = {i: plain_fingerprint(text) for i, text, _ in rows}
    want = smallest_reachable(marks, 4)
    got = fingerprint_links.fingerprint_classes(documents(spark, rows)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{marks[i]:016x}", want[i]) for i in marks}
    assert len(got) == len(rows)


@pytest.mark.parametrize("distance, block_rows", [(4, 4096), (4, 3), (2, 5), (7, 4096), (1, 4096)])
def test_fingerprint_components_equal_all_pairs(spark, distance, block_rows):
    """Crowds around one centre, chains that lead away from it, and random marks."""
    rng = random.Random(distance)
    marks = {rng.getrandbits(64) for _ in range(60)} | {0, 2**64 - 1, 2**63}
    for _ in range(3):
        centre = at = rng.getrandbits(64)
        for _ in range(60):
            marks.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(2 * distance))))
            at ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, distance + 2)))
            marks.add(at)
    signed = {m - 2**64 if m >> 63 else m for m in marks}
    table = spark.createDataFrame([(m, rng.randrange(1, 4)) for m in signed], "fingerprint long, copies long")
    found = {r.fingerprint: r.component for r in fingerprint_links.fingerprint_components(table, distance, block_rows).collect()}
    want = smallest_reachable({m: m % 2**64 for m in signed}, distance)
    groups = lambda label: {frozenset(m for m in signed if label(m) == root) for root in {label(m) for m in signed}}
    assert groups(lambda m: found.get(m, m)) == groups(want.get)


def test_index_keys_of_fingerprints_are_never_broadcast(spark):
    """The driver would have to hold them all, and there are many for each fingerprint."""
    marks = spark.range(3000).select(F.xxhash64("id").alias("fingerprint"))
    keys = fingerprint_links.keyed_variants(marks)
    met = keys.join(keys.groupBy("key").agg(F.count("*").alias("members")), "key")
    assert met.count() == 3000 * 64
    met.collect()
    plan = met._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan.split("Initial Plan")[0]


def test_fingerprint_tables_with_gaps(spark):
    text = "the same few words in both of these rows"
    docs = spark.createDataFrame([(None, text, 1), (5, text, 2), (5, text, 3), (None, "quite another text than that one there", 4)], "doc_id long, text string, key int")
    got = fingerprint_links.fingerprint_classes(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 5), (5, 5), (5, 5)]
    assert fingerprint_links.fingerprint_classes(docs.where("key > 9")).count() == 0


# --- collocations


def plain_collocations(rows, min_count, keep, max_words=5):
    counts, totals = {}, {}
    for _, text, lang in rows:
        part = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[part] = totals.get(part, 0) + len(words)
            for size in range(1, max_words + 1):
                for i in range(len(words) - size + 1):
                    key = part, tuple(words[i : i + size])
                    counts[key] = counts.get(key, 0) + 1
    found = {}
    for (part, phrase), a in counts.items():
        if len(phrase) < 2 or a < min_count:
            continue
        cuts = [(1000 * a * totals[part] // (counts[part, phrase[:k]] * counts[part, phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        found[part, phrase] = a, counts[part, phrase[:k]], counts[part, phrase[k:]], totals[part], score
    inner = {(part, phrase[i:j]) for (part, phrase), (a, *_) in found.items() for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)
             if j - i < len(phrase) and a >= found[part, phrase[i:j]][0]}
    out = []
    for part in totals:
        mine = sorted(((-v[4], -v[0], " ".join(p).encode(), v) for (q, p), v in found.items() if q == part and (q, p) not in inner))
        out += [(part, rank, phrase.decode(), *v) for rank, (_, _, phrase, v) in enumerate(mine[:keep], 1)]
    return sorted(out)


def phrase_rows(count):
    rng = random.Random(11)
    fixed = ["New York City", "in  the\tend", "ça et là", "a a a a a a", "red, green", "one two three four five six"]
    rows = []
    for i in range(count):
        words = []
        for _ in range(rng.randrange(60)):
            words.append(rng.choice(fixed) if rng.random() < 0.3 else f"w{int(rng.expovariate(0.2))}")
            if rng.random() < 0.1:
                words.append(rng.choice([".", ";", " ? ", "\n", "\x0b\r", "..."]))
        rows.append((i, " ".join(words), rng.choice(["en", "fr", None, "und"])))
    passage = " ".join(f"w{int(rng.expovariate(0.1))}" for _ in range(300))
    rows += [(count + i, passage[i:], "en") for i in range(6)]
    return rows + [(-1, None, "en"), (-2, "", None), (-3, " . \n", "de"), (-4, "alone", "de")]


@pytest.mark.parametrize("chunk_words", [1, 4, 32, 1 << 40])
def test_collocations_equal_plain_counts(spark, chunk_words):
    rows = phrase_rows(150)
    got = collocations.collocations(documents(spark, rows), min_count=6, keep=40, chunk_words=chunk_words).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, 6, 40)


def test_a_crowded_sieve_changes_no_count(spark):
    rows = phrase_rows(80)
    chunks = collocations.chunk_dictionary(documents(spark, rows).selectExpr("coalesce(lang, 'und') part", "text")).checkpoint()
    tables = [{tuple(r) for r in collocations.frequent_phrases(chunks, 5, 4, bits)[0].collect()} for bits in (32768, 1 << 26)]
    assert tables[0] == tables[1] and len(tables[0]) > 100


def test_scores_beyond_64_bits(spark):
    big = 10**15
    phrases = spark.createDataFrame([("en", "a b", big - 7, 2), ("en", "a", big, 1), ("en", "b", big - 1, 1)], "part string, phrase string, a long, words int")
    totals = spark.createDataFrame([("en", 9 * big)], "part string, n long")
    (row,) = collocations._cut_scores(phrases, totals).collect()
    assert row.score == 1000 * (big - 7) * 9 * big // (big * (big - 1))


def test_collocations_of_an_empty_table(spark):
    assert collocations.collocations(documents(spark, [(1, "x", "en")]).where("doc_id > 1")).count() == 0


# --- filter orders


def plain_audit(rows, labels):
    first, masks = {}, []
    for i, text, _ in sorted(rows):
        first.setdefault(text or "", i)
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < i,
        }
        masks.append((lang or "", {f for f in fails if fails[f]}, *labels.get(i, (0, 0))))
    out = []
    for part in {m[0] for m in masks}:
        mine, shapley = [m for m in masks if m[0] == part], dict.fromkeys("ABCDE", 0)
        rows = []
        for order in permutations("ABCDE"):
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [m for m in left if letter in m[1]]
                left = [m for m in left if letter not in m[1]]
                failing = sum(letter in m[1] for m in mine)
                shapley[letter] += len(gone)
                rows.append((part, "".join(order), step, len(left), len(gone), failing - len(gone), sum(m[1] == {letter} for m in mine),
                             sum(m[2] == 1 for m in gone), sum(m[3] == 1 for m in gone)))
        out += [(*row, shapley[row[1][row[2] - 1]]) for row in rows]
    return sorted(out)


def test_filter_orders_equal_applying_each_order(spark):
    rng = random.Random(5)
    texts = [None, "", "short", "X" * 30, "a b " * 150, "a % b " * 150, " ".join(f"w{i}" for i in range(250)), " ".join(f"W{i}" for i in range(250)), "é\x1f " * 201]
    texts += [" ".join(f"{rng.choice('aB')}{rng.randrange(rng.choice([50, 500]))}" for _ in range(rng.choice([199, 200, 300]))) + rng.choice(["", "|", "*"]) for _ in range(30)]
    rows = [(i * 37 % 1009, rng.choice(texts), rng.choice(["en", "fr", None, ""])) for i in range(150)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i, *_ in rows if rng.random() < 0.6}
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(5000, 1, 1)], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_orders(filter_audit.count_failures(documents(spark, rows), table)).collect()
    assert sorted(map(tuple, got)) == plain_audit(rows, labels)


def test_filter_audit_of_gaps_and_repeats(spark):
    """Of equal texts one row stays first, also under repeated or null ids."""
    docs = documents(spark, [(4, "x", "en"), (4, "x", "en"), (None, "x", "en"), (None, "y", "en")])
    labels = spark.createDataFrame([(4, 1, 0), (4, 0, 0)], "doc_id long, quality int, toxic int")
    counts = filter_audit.count_failures(docs, labels)
    assert sum(r.docs for r in counts.collect() if r["mask"] & 16) == 2
    assert {r.good_lost for r in filter_audit.audit_orders(counts).where("filter_order = 'ABCDE' and step = 1").collect()} == {2}
    assert filter_audit.audit_orders(filter_audit.count_failures(docs.where("doc_id = 0"), labels)).count() == 0
