"""Fingerprints, tokenizer alignment and ranked search against plain Python, over made-up documents."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from dugout.llm import queries
from dugout.llm.alignment import align_documents, pack_bitmaps, pair_counts, unpack_bitmaps, write_pair_index
from dugout.llm.encoding import tokenizer_path
from dugout.llm.fingerprints import Fingerprinter, compare_with_splices, fingerprint_documents, likeness, read, spliced
from dugout.llm.search import search
from dugout.llm.workers import share_package

WORDS = ["the", "of", "and", "Éire", "naïve", "run", "Running", "x9", "don't", "blue", "river", "stone", "日本語", "tar", "12", "zig", "zag", "kiln"]


def made_up_texts(n, seed=5):
    rng = random.Random(seed)
    weights = [1 / (i + 1) for i in range(len(WORDS))]
    texts = [" ".join(rng.choices(WORDS, weights, k=rng.randint(1, 60))) + rng.choice(["", ".", "!\n", "  "]) for _ in range(n)]
    return texts + [None, "", " ", "...", "a  b \n c", "▁ lost", "<s> <|endoftext|> plain", "x" * 300, " ".join(WORDS * 900), texts[0], texts[0].upper()]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with ``documents`` and ``benchmark``; further columns have names that the operators use themselves."""
    share_package(spark)
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = made_up_texts(300)
    ids = random.Random(1).sample(range(10_000), len(texts))
    rows = [(i, t, "en", 1, 2, 0.5) for i, t in zip(ids, texts)]
    (spark.createDataFrame(rows, "doc_id long, text string, lang string, segment int, range int, score double").repartition(5)
     .write.parquet(f"{folder}/documents.parquet"))
    items = [(1, "kiln and river stone"), (2, "the of and"), (3, "nowhere"), (4, None), (5, ""), (6, "KILN zig zag 12 日本語 kiln"), (7, texts[3])]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, dict(zip(ids, texts)), dict(items)


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in found]


def ranked(docs, items, top=10):
    counts = {i: Counter(terms(t)) for i, t in docs.items()}
    counts = {i: c for i, c in counts.items() if c}
    n_docs, n_words = len(counts), sum(sum(c.values()) for c in counts.values())
    found_in = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items.items():
        scores = []
        for i, c in counts.items():
            shape = 100 - 90 + (90 * sum(c.values()) * n_docs) // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found_in[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 8 * shape))
                        for t in set(terms(text)) if t in c)
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return out


def test_search_equals_brute_force(spark, corpus):
    folder, docs, items = corpus
    got = queries.benchmark_search(spark, folder)
    assert got.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, got.collect())) == sorted(ranked(docs, items))


def test_search_in_many_segments_and_with_repeats(spark, monkeypatch):
    from dugout.llm import search as module
    texts = made_up_texts(3000, seed=8)
    docs = spark.createDataFrame(list(enumerate(texts)) + [(7, "kiln kiln"), (7, "kiln kiln"), (None, "kiln")], "doc_id long, text string").repartition(3)
    items = [(i, t) for i, t in enumerate(texts[:60])] + [(None, "kiln")]
    monkeypatch.setattr(module, "QUERY_CHARS", 2000)  # several blocks of queries
    got = sorted((-1 if r.item_id is None else r.item_id, r.rank, r.score) for r in search(docs, spark.createDataFrame(items, "item_id long, text string")).collect())
    plain = dict(enumerate(texts)) | {-1: "kiln kiln", -2: "kiln kiln"}
    assert got == sorted((-1 if i is None else i, r, s) for i, r, _, s in ranked(plain, dict(items)))


def test_search_in_empty_tables(spark, corpus):
    docs, items = (spark.read.parquet(f"{corpus[0]}/{t}.parquet") for t in ("documents", "benchmark"))
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0


def test_fingerprints_of_splices(spark, corpus):
    folder, docs, _ = corpus
    got = {r.doc_id: r for r in queries.document_fingerprints(spark, folder).collect()}
    assert len(got) == len(docs)
    order = sorted(docs)
    known = {}
    for i, after in zip(order, order[1:] + order[:1]):
        text, following = docs[i] or "", docs[after] or ""
        edited = spliced(text, following)
        assert len(edited) == len(text) - len(text) // 2 + min(len(text) // 2, len(following))
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        own, changed, near = (read([x])[0] for x in (got[i].fingerprint, got[i].edited_fingerprint, got[after].fingerprint))
        assert got[i].near_edited == likeness(own, changed) and got[i].near_next == likeness(own, near)
        assert known.setdefault(text, got[i].fingerprint) == got[i].fingerprint
        assert known.setdefault(edited, got[i].edited_fingerprint) == got[i].edited_fingerprint


def test_fingerprints_estimate_the_generalised_jaccard_similarity():
    sampler, rng = Fingerprinter(), np.random.default_rng(2)
    errors = []
    for _ in range(200):
        items = np.sort(rng.integers(0, 1 << 63, 6000, dtype=np.uint64))
        a, b = rng.integers(0, 4, (2, len(items)))
        b = np.where(rng.random(len(items)) < rng.random(), a, b)
        exact = np.minimum(a, b).sum() / np.maximum(a, b).sum()
        errors.append(likeness(sampler.draw(items[a > 0], a[a > 0]), sampler.draw(items[b > 0], b[b > 0])) - exact)
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.055


def test_fingerprints_of_empty_and_single_tables(spark):
    schema = "doc_id long, text string"
    assert compare_with_splices(spark.createDataFrame([], schema)).count() == 0
    (only,) = compare_with_splices(spark.createDataFrame([(5, "one two three four five six")], schema)).collect()
    assert only.near_next == 1
    rows = [(1, "b c"), (1, "b c"), (1, "a"), (None, None), (None, "z")]
    got = compare_with_splices(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == [(0, 0), (0, 1), (1, 1), (1, 3), (1, 3)]
    prints = [r.fingerprint for r in fingerprint_documents(spark.createDataFrame(rows, schema)).collect()]
    assert len(set(prints)) == 4


def aligned(text, a, b, byte_of):
    """(ids of A, ids of B, groups) of one text, each group as (A ids, B ids)."""
    own = a.encode(" " + text, add_special_tokens=False).ids if text else []
    other = b.encode(text) if text else []
    sides = [(own, [bytes(byte_of[c] for c in a.id_to_token(i)) for i in own]),
             (other, [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in other])]
    if not text or any(b"".join(pieces) != (" " + text).encode() for _, pieces in sides):
        return [], [], []
    ends = [np.cumsum([len(p) for p in pieces]).tolist() for _, pieces in sides]
    groups, at = [], [0, 0]
    for cut in sorted(set(ends[0]) & set(ends[1])):
        to = [e.index(cut) + 1 for e in ends]
        groups.append(tuple(ids[x:y] for (ids, _), x, y in zip(sides, at, to)))
        at = to
    return own, other, groups


def test_alignment_equals_brute_force(spark, corpus):
    from sentencepiece import SentencePieceProcessor
    folder, docs, _ = corpus
    a = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves; others follow from U+0100 on
    byte_of = {chr(x): x for x in shown} | {chr(256 + n): x for n, x in enumerate(x for x in range(256) if x not in shown)}
    found = {i: aligned(t, a, b, byte_of) for i, t in docs.items()}
    links = {i: [(x[-1], y[-1]) for x, y in groups] for i, (_, _, groups) in found.items()}
    counts = Counter(link for own in links.values() for link in own)
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    expected = []
    for i, (own, other, groups) in found.items():
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        expected.append((i, len(own), len(other), len(groups), len(groups), sum(counts[x] == best[x[1]] for x in links[i]),
                         sum(counts[x] for x in links[i]), hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    got = queries.tokenizer_alignment(spark, folder)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_pair_counts(spark, tmp_dir, monkeypatch):
    docs = spark.createDataFrame([(1, "stone stone stone"), (1, "stone"), (None, "stone river"), (4, None)], "doc_id long, text string").coalesce(1)
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    write_pair_index(docs, os.path.join(tmp_dir, "index"), *paths)
    got = pair_counts(spark.read.parquet(os.path.join(tmp_dir, "index"))).orderBy("n_links").collect()
    assert [(r.n_docs, r.n_links, r.best) for r in got][-1] == (3, 5, True)
    assert align_documents(docs.limit(0), *paths).count() == 0
    assert sorted((r.doc_id or 0, r.n_links > 0) for r in align_documents(docs, *paths).collect()) == [(0, True), (1, True), (1, True), (4, False)]


def test_bitmaps_hold_few_and_many_documents():
    groups = np.repeat(np.array([3, 8, 9], np.uint64), [2, 5000, 1])
    docs = np.concatenate([[1, 65535], np.arange(0, 50000, 10), [0]])
    found, sizes, packed = pack_bitmaps(groups, docs)
    assert found.tolist() == [3, 8, 9] and sizes.tolist() == [2, 5000, 1]
    assert unpack_bitmaps(sizes, packed.to_pylist()).tolist() == docs.tolist()
