"""Corpus operators on small made-up tables with nulls, empty texts, repeats and further columns."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dugout.llm import near_duplicates
from dugout.llm.decontamination import contaminated_documents, drop_contaminated
from dugout.llm.encoding import chunk_encoder, tokenizer_path
from dugout.llm.language import fit_languages, identify_languages, keep_known_languages
from dugout.llm.near_duplicates import keep_one_of_each, near_duplicate_classes
from dugout.llm.neighbours import nearest_neighbours
from dugout.llm.packing import pack_documents
from dugout.llm.quality import fit_quality, score_quality
from dugout.llm.secrets import find_secrets, learn_formats, redact_secrets
from dugout.llm.token_counts import count_prefixes
from dugout.llm.token_files import read_token_file, token_file_index, write_token_file
from dugout.llm.toxicity import fit_toxicity, score_toxicity
from dugout.llm.workers import share_package

PASSAGE = " ".join(f"word{i}" for i in range(60))
SCHEMA = "doc_id long, text string, lang string, spot int, part int, score double, n_chars long"
CLASHING = ["_row", "_key", "row", "key", "number", "class_id", "member", "bucket", "spans"]  # names that the operators use themselves


@pytest.fixture(scope="module")
def docs(spark):
    share_package(spark)
    texts = [(1, PASSAGE), (2, PASSAGE.upper()), (3, PASSAGE + " more"), (4, None), (5, ""), (6, ""), (7, "..."),
             (8, "quite another text, with its own words and nothing shared"), (8, "quite another text, with its own words and nothing shared"),
             (None, "a text without an id"), (10, "x " * 5000)]
    return spark.createDataFrame([(i, t, "en", 1, 2, 0.5, len(t or "")) for i, t in texts], SCHEMA).repartition(3)


def test_near_duplicates(spark, docs):
    got = sorted(((r.doc_id or 0, r.class_id) for r in near_duplicate_classes(docs).collect()))
    assert got == [(0, None), (1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 5), (7, 7), (8, 8), (8, 8), (10, 10)]
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 7, 8, 10]
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_stages_keep_columns_of_any_name(spark, docs):
    items = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    named = docs.select("*", *[F.lit(i).alias(c) for i, c in enumerate(CLASHING)])
    for kept in (keep_one_of_each(named), drop_contaminated(named, items), redact_secrets(named, learn_formats(named))):
        assert kept.columns == named.columns
        assert {tuple(r[c] for c in CLASHING) for r in kept.collect()} == {tuple(range(len(CLASHING)))}


def test_copies_of_one_text_meet_it_in_large_buckets(spark, monkeypatch):
    share_package(spark)
    monkeypatch.setattr(near_duplicates, "BUCKET", 8)
    # Made-up copies, each with other words changed: similar to the original, but not to each other.
    words = [f"w{i}" for i in range(400)]
    texts = [(1000, " ".join(words))]
    for i in range(60):
        changed = {(i + 61 * k) % 400 for k in range(6)}
        texts.append((i, " ".join(f"c{i}x{j}" if j in changed else w for j, w in enumerate(words))))
    made = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r.class_id for r in near_duplicate_classes(made).collect()} == {0}


def test_decontamination(spark, docs):
    items = spark.createDataFrame([(1, "WORD3 word4, word5 word6 word7 word8 word9 word10 word11 word12 word13"), (2, "own words"),
                                   (3, None), (None, "word50 word51")], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contaminated_documents(docs, items).collect()}
    assert got[1] == got[2] == (60, 13, ["1"]) and got[3] == (61, 13, ["1"])
    assert got[8] == (10, 2, ["2"]) and got[4] == got[5] == got[7] == (0, 0, [])
    assert sorted(r.doc_id or 0 for r in drop_contaminated(docs, items).collect()) == [0, 4, 5, 6, 7, 10]
    assert contaminated_documents(docs, items.limit(0)).filter("n_hit > 0").count() == 0


def test_token_files_and_packing_hold_the_same_ids(spark, docs, tmp_dir):
    for name, end in (("byte_bpe_50k.json", 2), ("word_bpe_49k.json", 1)):
        tokenizer = chunk_encoder(tokenizer_path(name)).tokenizer
        expected = sorted([r.doc_id or 0, *tokenizer.encode(r.text or "", add_special_tokens=False).ids, end] for r in docs.collect())
        path = f"{tmp_dir}/{name}"
        write_token_file(docs, path, tokenizer_path(name), end)
        rows = read_token_file(spark, path).orderBy("start").collect()
        ids = [np.frombuffer(r["ids"], "<u4").tolist() for r in rows]
        assert sorted([r.doc_id or 0, *x] for r, x in zip(rows, ids)) == expected
        assert [r.start for r in rows] == [0, *np.cumsum([len(x) for x in ids])[:-1]]
        assert token_file_index(spark, path).agg(F.sum("n_tokens")).first()[0] == sum(map(len, ids))
        pieces = pack_documents(docs.filter("doc_id <> 8"), tokenizer_path(name), end, length=64).collect()
        whole = {}
        for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
            assert len(whole.setdefault(p.doc_id, [])) == p.start
            whole[p.doc_id] += np.frombuffer(p["ids"], "<u4").tolist()
        assert sorted([k, *v] for k, v in whole.items()) == [x for x in expected if x[0] not in (0, 8)]
        filled = {}
        for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
            assert filled.get(p.sequence_id, 0) == p.offset
            filled[p.sequence_id] = p.offset + p.length
        assert all(n <= 64 and n & (n - 1) == 0 for n in filled.values())


def test_token_counts(docs):
    tokenizer = chunk_encoder(tokenizer_path("byte_bpe_50k.json")).tokenizer
    got = sorted((r.doc_id or 0, r.n_tokens) for r in count_prefixes(docs, tokenizer_path("byte_bpe_50k.json")).collect())
    assert got == sorted((r.doc_id or 0, len(tokenizer.encode(r.text or "").ids)) for r in docs.collect())


def test_secrets(spark, docs):
    # Made-up credentials.
    keys = spark.createDataFrame([(i, f"say token={'0123456789abcdef' * 2}{i} to thewholewideworld", "en", 1, 2, 0.5, 0) for i in range(20, 30)], SCHEMA)
    rows = docs.unionAll(keys)
    model = learn_formats(rows)
    assert {r.doc_id for r in find_secrets(rows, model).filter("size(spans) > 0").collect()} == set(range(20, 30))
    clean = redact_secrets(rows, model)
    assert clean.columns == rows.columns and clean.count() == rows.count()
    assert clean.filter("text like '%0123456789%'").count() == 0 and clean.filter("doc_id = 20").first().n_chars == len("say [secret] to thewholewideworld")
    assert find_secrets(docs, learn_formats(docs.limit(0))).filter("size(spans) > 0").count() == 0


def test_bare_credentials_are_found_by_their_format(spark):
    share_package(spark)
    rng = np.random.default_rng(9)
    # Made-up credentials and words.
    signs = list("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789")
    texts = ["long " + "".join(rng.choice(["the", "on", "re", "ing", "and", "st"], 7)) for _ in range(1500)]
    texts += ["token=" + "".join(rng.choice(list("0123456789abcdef"), 32)) for _ in range(40)]
    bare = ["see " + "".join(rng.choice(signs, 32)) for _ in range(8)]
    made = spark.createDataFrame(list(enumerate(texts + bare)), "doc_id long, text string")
    found = find_secrets(made, learn_formats(made)).filter("exists(spans, s -> s.kind = 'format')")
    assert {r.doc_id for r in found.collect()} == set(range(len(texts), len(texts) + len(bare)))


def test_formats_are_learned_from_every_string_and_all_of_it(spark):
    share_package(spark)
    # Made-up credentials of 260 letters and then as many digits, each in a text with two ordinary strings.
    texts = [f"token={'x' * (260 + i)}{'7' * 260} {'word' * (3 + i)} {'WORD' * (3 + i)}" for i in range(40)]
    model = learn_formats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert model.credentials["assign"].per_character(["x" * 270 + "7" * 260]).min() > -0.2
    assert model.ordinary.per_character(["word" * 12, "WORD" * 12]).min() > -0.5


def test_words_and_addresses_are_no_credentials(spark):
    share_package(spark)
    rng = np.random.default_rng(4)
    # Made-up credentials behind a key name, among capitals, network and mail addresses.
    keys = ["token=" + "".join(rng.choice(list("0123456789ABCDEFabcdef"), 24)) for _ in range(30)]
    plain = ["NOTWITHSTANDING", "LONGCAPITALWORDS", "192.168.100.200", "jane.longname77@mail5.example.com", "thewholewideworld", "2024-01-31.12"]
    made = spark.createDataFrame(list(enumerate(keys + plain * 5)), "doc_id long, text string")
    found = find_secrets(made, learn_formats(made)).filter("size(spans) > 0").collect()
    assert {r.doc_id for r in found} == set(range(len(keys)))


def test_classifiers(spark, docs):
    rng = np.random.default_rng(1)
    # Made-up sentences in two artificial languages; half of them carry a marked word or symbols.
    rows = []
    for i in range(400):
        words = rng.choice(["the", "thing", "with", "ough"] if i % 2 else ["que", "leau", "été", "aux"], 40).tolist()
        if i % 4 < 2:
            words[7] = "horrid"
        rows.append((i, " ".join(words) + (" $$$ ###" if i % 3 == 0 else ""), "en" if i % 2 else "fr", int(i % 4 < 2), int(i % 3 != 0)))
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, quality int")
    learn, test = made.filter("doc_id < 300"), made.filter("doc_id >= 300")
    languages = fit_languages(learn)
    assert identify_languages(test, languages).join(test.select("doc_id", "lang"), "doc_id").filter("lang <> lang_pred").count() == 0
    unknown = {r.doc_id for r in identify_languages(docs, languages).filter("lang_pred = 'und'").collect()}
    assert unknown == {4, 5, 6, 7} and keep_known_languages(docs, languages).count() == docs.count() - 4
    for scores, label in ((score_toxicity(test, fit_toxicity(learn)), "toxic"), (score_quality(test, fit_quality(learn)), "quality")):
        joined = scores.join(test.select("doc_id", label), "doc_id")
        assert joined.filter((F.col("score") >= 0.5).cast("int") != F.col(label)).count() <= 3
    for scores in (score_toxicity(docs, fit_toxicity(learn)), score_quality(docs, fit_quality(learn)),
                   score_toxicity(docs, fit_toxicity(learn.limit(0))), score_quality(docs, fit_quality(learn.limit(0)))):
        assert scores.filter("score between 0 and 1").count() == docs.count()


def test_neighbours(spark):
    share_package(spark)
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((300, 8)).tolist()
    vectors[5:9] = [vectors[4]] * 4
    rows = [(i, v) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [math.nan] * 8), (903, [1.0, None] * 4), (904, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 4 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    x = np.array(vectors)
    hits = []
    for q in range(0, 300, 4):
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        true = [i for i in np.lexsort((np.arange(300), far)) if i != q][:10]
        assert all(abs(far[i] - s) < 1e-12 for i, s in got[q]) and len(got[q]) == 10
        hits.append(len({i for i, _ in got[q]} & set(true)) / 10)
    assert np.mean(hits) >= 0.9 and [i for i, _ in got[4][:4]] == [5, 6, 7, 8]
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(table.filter("vec_id < 3"), F.lit(True)).count() == 6
