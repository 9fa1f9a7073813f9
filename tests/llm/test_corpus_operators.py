"""Corpus operators against brute-force versions on small rows made up for the test."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from cinesift.llm import byte_bpe, license_scan, near_duplicates, packing, quality_model, quality_rules, repeated_passages, shard_tree, top_search, training_order
from cinesift.llm.license_texts import LICENSE_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, id string, n_words string"


def prose(seed: int, size: int) -> str:
    """Random words made up for the test."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeéß") for _ in range(draw.randint(2, 7))) for _ in range(size))


def frame(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "x", "y") for i, t in zip(ids, texts)], DOCS)


ODD = [None, "", " \n\t", "one", "a b c\x1cd", "x " * 3000, "日本語 🙂 text\n\ntext", "z" * 20000]


def bag(text):
    words = WORD.findall(text or "")
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def edited(text, seed, edits):
    words, draw = text.split(), random.Random(seed)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.random()}"
    return " ".join(words)


def test_near_duplicate_classes_match_all_pairs(spark):
    base = [prose(i, 150) for i in range(4)]
    texts = [*base, *(edited(base[0], i, 2 + i % 6) for i in range(25)), base[1], base[1], *ODD, None]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(frame(spark, texts)).collect()}
    bags = [bag(t) for t in texts]
    want = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if bags[i] == bags[j] or similarity(bags[i], bags[j]) >= 0.8:
                low, high = sorted((want[i], want[j]))
                want = [low if x == high else x for x in want]
    assert got == dict(enumerate(want))


def test_signatures_estimate_weighted_jaccard():
    draw = np.random.default_rng(1)
    grams = near_duplicates.mix64(np.arange(200, dtype=np.uint64) + np.uint64(5))
    one = draw.integers(1, 30, 200)
    two = np.maximum(1, one + draw.integers(-9, 10, 200))
    owner, both = np.repeat([0, 1], 200), np.concatenate([one, two])
    a, b = near_duplicates.signatures(owner, np.tile(grams, 2), both, 2, 4096)
    assert abs((a == b).mean() - np.minimum(one, two).sum() / np.maximum(one, two).sum()) < 0.03


def test_licenses_survive_case_marks_spelling_and_holders(spark):
    mit = LICENSE_TEXTS[0][1]
    changed = "Copyright (c) 2020 A. Person\n" + mit.upper().replace("SUBLICENSE", "sub-licence").replace("SUB-", "SUB").replace(",", " ,")
    texts = [mit, changed.replace("sub-licence", "sublicence"), mit + " more", "Some prose.\nreleased under the MIT licence\nmore", *ODD]
    got = {r.doc_id: (r.license, r.notices) for r in license_scan.find_licenses(frame(spark, texts)).collect()}
    assert got[0][0] == got[1][0] == "MIT" and got[2][0] is None
    assert got[3] == (None, ["MIT"])
    assert len(got) == len(texts) and all(got[i] == (None, []) for i in range(4, len(texts)))


def test_whole_licenses_are_found_with_and_without_titles(spark):
    folder = os.path.join(os.path.dirname(license_scan.__file__), "licenses")
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    texts = [open(os.path.join(folder, f"{name}.txt"), encoding="utf-8").read() for name in names]
    texts.append(texts[0][texts[0].index("TERMS AND") : texts[0].index("APPENDIX")])
    short = {name: text for name, text in reversed(LICENSE_TEXTS) if name in ("BSD-3-Clause", "ISC") and text.startswith(("Redistribution and use", "Permission"))}
    texts += [f"{title}\n\nCopyright (c) 2020, A. Person\n\n{short[name]}" for name, title in (("BSD-3-Clause", "BSD 3-Clause License"), ("ISC", "ISC License"))]
    got = {r.doc_id: r.license for r in license_scan.find_licenses(frame(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == [*names, "Apache-2.0", "BSD-3-Clause", "ISC"]


def test_copyright_lines_need_no_year(spark):
    mit = LICENSE_TEXTS[0][1]
    holders = ["Copyright (c) Microsoft Corporation.", "Copyright (c) The Regents of the University of California.", "Copyright (c) <year> <copyright holders>", "(c) A. Person", "© A. Person"]
    texts = [*(f"{line}\n\n{mit}" for line in holders), f"(c) You must keep this clause\n{mit}"]
    got = {r.doc_id: r.license for r in license_scan.find_licenses(frame(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == ["MIT"] * len(holders) + [None]


@pytest.fixture(scope="module")
def rank_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_ids_equal_the_library_and_decode_to_the_text(spark, rank_path):
    tiktoken = pytest.importorskip("tiktoken")
    with open(rank_path, "rb") as file:
        ranks = byte_bpe.ByteBPE(file.read()).ranks
    coder = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(2)
    texts = [*ODD, *("".join(draw.choice(" \n\tab'sltre019.,!é日🙂\x85") for _ in range(80)) for _ in range(200)), "ab" * 3000, "<|endoftext|>"]
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(frame(spark, texts), rank_path), rank_path).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == coder.encode_ordinary(text)
        assert row.decoded.decode() == text


def test_quality_model_separates_held_out_texts(spark):
    good = [prose(i, 80) for i in range(60)]
    poor = [" ".join(f"{w}###" for w in prose(i, 80).upper().split()) for i in range(100, 160)]
    described = quality_model.describe_texts(frame(spark, good + poor + ODD)).cache()
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120) if i % 2] + [(3, None), (None, 1)], "id long, good int")
    model = quality_model.fit_quality_model(described, labels)
    scores = {r.id: r.score for r in quality_model.score_texts(described, model).collect()}
    assert all((scores[i] >= 0.3) == (i < 60) for i in range(120))
    assert len(scores) == 120 + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    unlabelled = quality_model.fit_quality_model(described, labels.where("false"))
    assert {r.score for r in quality_model.score_texts(described, unlabelled).collect()} == {0.5}


def brute_measures(text):
    text = text or ""
    words, seen, repeats = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeats += line in seen
            seen.add(line)
    grams = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered)


def test_rules_report_exact_measures_in_any_order(spark):
    texts = [*ODD, prose(1, 200), "a\na\nb\n a\n\n" * 20, prose(2, 70) + " # $", "\n".join([prose(3, 9)] * 9), prose(4, 60).upper()]
    docs = frame(spark, texts)
    got = quality_rules.apply_rules(docs).collect()
    back = quality_rules.apply_rules(docs, quality_rules.RULES[::-1]).collect()
    assert {(r.doc_id, r.kept) for r in got} == {(r.doc_id, r.kept) for r in back}
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_measures(texts[r.doc_id])
    assert {r.doc_id for r in got if r.kept} == {len(ODD), len(ODD) + 2}


def test_capitals_are_compared_with_letters_of_all_scripts(spark):
    draw = random.Random(5)
    russian = " ".join("".join(draw.choice("абвгдежзиклмн") for _ in range(6)) for _ in range(80))  # made up for the test
    texts = [f"{russian} API", russian.upper(), f"{russian} 🙂 日本語 API"]
    assert {r.doc_id: r.kept for r in quality_rules.apply_rules(frame(spark, texts)).collect()} == {0: True, 1: False, 2: True}


def test_top_scores_match_all_products(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.integers(-3, 4, 5).tolist()) for i in range(3000)] + [(None, [1] * 5), (7000, None), (7001, [2, 2]), (7100, [1 << 40] * 5)]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")
    got = top_search.top_scores(vectors, vectors.where("id % 500 = 0 or id in (7001, 7100)"), 4).collect()
    real = [(i, v) for i, v in rows if i is not None and v is not None]
    want = set()
    for query, v in real:
        if query % 500 == 0 or query in (7001, 7100):
            scored = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in real if i != query and len(w) == len(v))
            want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scored[:4], 1)}
    clipped = {(q, r, i, min(max(s, -(2**63)), 2**63 - 1)) for q, r, i, s in want}
    assert {tuple(r) for r in got} == clipped


def test_queries_walk_a_block_together():
    draw = np.random.default_rng(8)
    vectors = np.concatenate([draw.integers(-9, 10, (3000, 6)), draw.integers(-99, 100, (200, 6))]).astype(float)
    ids, lists = np.arange(3200) // 2, np.argsort(vectors, axis=0, kind="stable").astype(np.int32).T
    queries, own = np.concatenate([vectors[-40:], np.zeros((1, 6))]), np.append(ids[-40:], -1)
    rows, found, scores = top_search.best_in_block(queries, own, ids, vectors, lists, 5)
    want = []
    for row, (query, mine) in enumerate(zip(queries, own)):
        want += [(row, i, -s) for s, i in sorted((-float(v @ query), int(i)) for i, v in zip(ids, vectors) if i != mine)[:5]]
    assert list(zip(rows.tolist(), found.tolist(), scores.tolist())) == want


def test_repeated_windows_are_cut_from_later_documents(spark):
    shared, tail = prose(9, 70), prose(10, 49)
    texts = [prose(1, 60), f"{prose(2, 30)}\n{shared} {prose(3, 9)}", f"{shared}  {tail}", tail, f"x {shared.replace(' ', chr(10))}", "q " * 300, "r q " + "q " * 200, prose(1, 60), *ODD, prose(2, 30)]
    seen, want = {}, {}
    for key, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - 49):
            if seen.setdefault(tuple(words[i : i + 50]), key) < key:
                gone |= set(range(i, i + 50))
        want[key] = (len(words), len(gone), [w for i, w in enumerate(words) if i not in gone])
    got = repeated_passages.remove_repeated_passages(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in got} == want
    assert all(r.text == texts[r.doc_id] and r.id == "x" for r in got if not r.n_removed)


def test_passages_of_most_documents_are_cut_in_groups(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "GROUP_ROWS", 3)
    shared = " ".join(f"common{i}" for i in range(60))
    texts = [f"start{i} {shared} end{i}" for i in range(40)] + [f"start0 {shared} end0"] * 20
    got = {row.doc_id: row for row in repeated_passages.remove_repeated_passages(frame(spark, texts)).collect()}
    ids = sorted(got)
    assert [got[i].n_removed for i in ids] == [0] + [60] * 39 + [62] * 20
    assert [got[i].text.split() for i in ids[1:40]] == [[f"start{i}", f"end{i}"] for i in range(1, 40)]


def test_training_order_is_a_permutation_that_reads_from_any_slot(spark, rank_path, tmp_path):
    for size in (1, 2, 5, 1000):
        slots = training_order.permuted(np.arange(size), size, 7)
        assert sorted(slots) == list(range(size))
    texts = [*ODD, *(prose(i, 90) for i in range(40))]
    sequences = training_order.token_sequences(frame(spark, texts), rank_path, length=32).cache()
    files = training_order.write_in_order(sequences, str(tmp_path), key=3, length=32, per_file=16).collect()
    size = sequences.count()
    assert sum(f.sequences for f in files) == size
    rows = {r.sequence: r for r in sequences.collect()}
    back = list(training_order.read_from(str(tmp_path), 5, size, length=32, per_file=16))
    order = np.argsort(training_order.permuted(np.arange(size), size, 3))
    assert len(back) == size - 5
    for slot, ids in enumerate(back, 5):
        row = rows[order[slot]]
        assert ids[: row.tokens].tolist() == training_order.unpack_ids(row.packed, row.tokens).tolist()


def test_packing_places_every_token_once(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coder = tokenizers.Tokenizer.from_file(path)
    coder.encode_special_tokens = True
    texts = [*ODD, *(prose(i, 20 * i + 1) for i in range(30))]
    rows = packing.pack_documents(frame(spark, texts), path, window=256, pool_tokens=3000).toPandas()
    for key, pieces in rows.groupby("doc_id"):
        ids = np.array([*coder.encode(texts[key] or "", add_special_tokens=False).ids, 2], dtype="<u4")
        at = 0
        for p in pieces.sort_values("start").itertuples():
            assert p.start == at and p.ids_crc32 == packing.zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids) == pieces.doc_tokens.iloc[0]
    assert rows.doc_id.nunique() == len(texts)
    for _, pieces in rows.groupby("sequence_id"):
        ends = pieces.sort_values("offset").length.cumsum()
        assert pieces.offset.sort_values().tolist() == [0, *ends[:-1]]
        assert ends.iloc[-1] & (ends.iloc[-1] - 1) == 0 and ends.iloc[-1] <= 256


def window_mates(rows, key):
    """The other documents in the window where a document begins."""
    first = rows[(rows.doc_id == key) & (rows.start == 0)].sequence_id.iloc[0]
    return set(rows[rows.sequence_id == first].doc_id) - {key}


OWN = "river stone cloud forest window garden silver market bridge winter summer dragon castle island mirror"
SHARED = "doctor patient hospital nurse medicine surgery clinic blood heart brain"
OTHER = ["car road wheel engine driver truck speed fuel tire motor garage brake mile traffic", "king queen war army battle soldier sword horse crown throne knight shield fort"]


def test_packing_searches_with_all_terms_of_the_seed(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [f"{OWN} {OWN} {SHARED}", *OTHER, SHARED]
    rows = packing.pack_documents(frame(spark, texts).coalesce(1), path, window=64).toPandas()
    assert 3 in window_mates(rows, 0)


def test_packing_finds_neighbours_in_other_partitions(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [f"{OWN} {OWN} {SHARED}", *OTHER, *OTHER, SHARED]
    docs = frame(spark, texts).repartitionByRange(5, "doc_id")
    rows = packing.pack_documents(docs, path, window=64).toPandas()
    assert 5 in window_mates(rows, 0)


def test_packing_brings_like_documents_of_a_large_corpus_together(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    topics = [OWN, SHARED, *OTHER]
    draw = np.random.default_rng(5)
    texts = [" ".join(draw.choice(topics[i % 4].split(), 30)) for i in range(800)]
    rows = packing.pack_documents(frame(spark, texts).repartition(5), path, window=128, pool_tokens=2000).toPandas()
    assert rows.length.sum() == rows[rows.start == 0].doc_tokens.sum()
    alike = [len({key % 4 for key in pieces.doc_id}) == 1 for _, pieces in rows.groupby("sequence_id")]
    assert np.mean(alike) > 0.8


def test_windows_hold_the_most_relevant_unused_documents():
    draw = np.random.default_rng(3)
    texts = [draw.zipf(1.3, draw.integers(1, 90)).clip(0, 1999) for _ in range(300)]
    having = np.bincount(np.concatenate([np.unique(ids) for ids in texts]), minlength=2000)
    rarity, mean = np.log1p((300 - having + 0.5) / (having + 0.5)), float(np.mean([len(ids) for ids in texts]))

    def relevance(seed, doc):
        norm = packing.K1 * (1 - packing.B + packing.B * len(texts[doc]) / mean)
        counts = [(term, int((texts[doc] == term).sum())) for term in np.unique(texts[seed])]
        return sum(rarity[term] * n * (packing.K1 + 1) / (n + norm) for term, n in counts)

    left = [len(ids) for ids in texts]
    for docs, starts, lengths in packing.fill_windows(texts, rarity, mean, 128, 0):
        seed, *others = docs.tolist()
        assert left[seed] == max(left)
        scores = [relevance(seed, doc) for doc in others]
        assert all(a > b - 1e-3 for a, b in zip(scores, scores[1:]))
        skipped = [relevance(seed, doc) for doc in range(300) if left[doc] and doc not in docs]
        assert not others or not skipped or max(skipped) < min(scores) + 1e-3
        for doc, start, length in zip(docs, starts, lengths):
            assert start == len(texts[doc]) - left[doc]
            left[doc] -= length
        assert lengths.sum() == 128 or not any(left)
    assert not any(left)


def test_shards_move_rows_only_into_the_new_region(spark):
    tree = shard_tree.even_tree(16)
    docs = frame(spark, ["t"] * 6000, [*range(5998), 3, None])
    rows = shard_tree.assign_shards(docs, tree, grown=shard_tree.with_new_region(tree, 16)).collect()
    assert all(r.grown_shard in (r.shard, 16) for r in rows) and any(r.grown_shard == 16 for r in rows)
    for shard in range(16):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 250 < len(slots) < 500
    heavy = {**tree, "region-0": {**tree["region-0"], "rack-0": {0: 3.0, 1: 1.0, 2: 1.0, 3: 1.0}}}
    moved = shard_tree.assign_shards(docs, tree, grown=heavy).where("shard <> grown_shard").collect()
    assert moved and all(r.grown_shard < 8 for r in moved)


@pytest.mark.parametrize("texts", [[], [None]])
def test_empty_tables_and_null_texts(spark, rank_path, texts):
    docs, size = frame(spark, texts), len(texts)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert near_duplicates.near_duplicate_classes(docs).count() == size
    assert license_scan.find_licenses(docs).count() == size
    assert byte_bpe.encode_texts(docs, rank_path).count() == size
    assert quality_rules.apply_rules(docs).count() == size
    assert repeated_passages.remove_repeated_passages(docs).count() == size
    assert packing.pack_documents(docs, path).count() == size
    assert shard_tree.assign_shards(docs, shard_tree.even_tree(3)).count() == size
    assert training_order.token_sequences(docs, rank_path).count() == size
