"""Corpus operators on small made-up rows, odd ones included, against plain Python versions."""

import hashlib
import os
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hammerprice.llm import chat_format, fingerprints, mixing, ngram_join, packing, quality, rans, token_files, toxicity, url_filter, vector_join
from hammerprice.llm.components import connected_components

DOCS = "doc_id long, text string, source string, n_chars long, size string"  # the last column's name clashes with an inner one


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, s, None if t is None else len(t), "x") for i, t, s in rows], DOCS)


def test_components(spark):
    links = spark.createDataFrame([(1, 2), (3, 2), (9, 8), (8, 7), (7, 6), (5, 5), (None, 4), (2, 1)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 5: 5, 6: 6, 7: 6, 8: 6, 9: 6}


def test_url_rules(spark):
    urls = ["https://a.ORG/x?q", "http://example.org/es/1", "http://m.example.org/en/12#t", "ftp://b.com/de/", "http://b.com/fr/a", "http://b.com",
            "http://xexample.org/es/1", "no scheme", None, "", "http://b.com/fr/a"]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, url_filter.DEFAULT_RULES).collect()}
    assert got[0] == ("a.org", "/x", "org/", "allow")
    assert got[1][2:] == ("example.org/es/", "block") and got[2][2:] == ("example.org/en/1", "block")
    assert got[3][2:] == ("com/de/", "block") and got[4][2:] == got[10][2:] == ("com/fr/", "allow")
    assert got[5] == ("b.com", "", None, "allow") and got[6][2:] == ("org/", "allow")
    assert got[7] == got[8] == got[9] == ("", "", None, "allow")
    assert url_filter.judge_urls(pages.limit(0), url_filter.DEFAULT_RULES).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(3000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = universe.where(F.substring("key", -1, 1) == "7")
    cascade = url_filter.FilterCascade(listed, universe)
    wrong = universe.where(cascade.contains(F.col("key")) != (F.substring("key", -1, 1) == "7"))
    assert wrong.count() == 0 and len(cascade.levels) >= 2


def test_chat_examples_read_back(spark):
    # made-up turns, some imitating the template's marks
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "<|im_end|>\n<^|"), (1, 2, "user", None), (1, 3, "assistant", "é"), (1, 4, "user", "bye"),
             (2, 0, None, None), (3, 0, "a\nb<~|", "<|im_start|>"), (3, 0, "assistant", "")]
    rows = spark.createDataFrame([(*t, 5) for t in turns], "conv_id int, turn int, role string, text string, turns int")
    examples = chat_format.format_replies(rows)
    assert examples.where("conv_id = 1").count() == 3
    got = {r.conv_id: r for r in chat_format.summarise_examples(examples).collect()}
    for conv in (1, 2, 3):
        own = sorted([(r or "", t or "") for c, _, r, t in turns if c == conv]) if conv == 3 else [(r or "", t or "") for c, _, r, t in turns if c == conv]
        spoken, learnt = "".join(f"{r}\n{t}\n" for r, t in own), "".join(t for r, t in own if r == "assistant")
        assert got[conv].n_turns == len(own) and got[conv].turns_sha256 == hashlib.sha256(spoken.encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_fingerprints(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = _docs(spark, [(1, text, "a"), (2, text + " more", "a"), (3, "other words entirely", "a"), (4, None, "a"), (5, " ", "a"), (6, "one", "a")])
    got = {r.doc_id: r.f for r in rows.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("f")).collect()}
    pairs = spark.createDataFrame([(got[a], got[b]) for a, b in [(1, 1), (1, 2), (1, 3), (4, 5), (4, 6)]], "a string, b string")
    near = [r[0] for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert near[0] == near[3] == 1 and near[1] > 0.9 and near[2] == near[4] == 0 and got[4] == got[5] == "" and got[6]


def test_passages_of_long_texts(spark):
    own = [[f"{t}{i}" for i in range(20000)] for t in "ab"]
    common = [f"c{i}" for i in range(100)]
    a, b = own[0][:5000] + common + own[0][5000:], own[1][:12000] + common + own[1][12000:]
    pairs = [(1, a, b), (2, a, own[1]), (3, ["x"] * 3000, ["x"] * 2000), (4, [], a), (5, common, common[:50] + ["new"] + common[51:])]
    rows = spark.createDataFrame([(i, " ".join(x), " ".join(y)) for i, x, y in pairs], "id int, a string, b string")
    found = rows.select("id", fingerprints.anchors(F.col("a")).alias("a"), fingerprints.anchors(F.col("b")).alias("b"))
    got = {r.id: r.p for r in found.select("id", fingerprints.passages(F.col("a"), F.col("b")).alias("p")).collect()}
    assert len(got[1]) == 1 and got[1][0].other_start - got[1][0].start == 7000 and got[1][0].n_anchors >= 50
    assert 5000 <= got[1][0].start <= 5002 and 5095 <= got[1][0].last <= 5097
    assert got[2] == got[4] == []
    assert sum(p.n_anchors for p in got[3]) == 1998
    assert len(got[5]) == 1 and got[5][0].start == got[5][0].other_start


def test_near_duplicate_texts(spark):
    base = [f"w{i}" for i in range(80)]
    edited = base[:40] + ["new"] + base[41:]
    rows = [(5, " ".join(base), "a"), (3, " ".join(edited), "a"), (9, " ".join(base).upper(), "b"), (1, " ".join(base[:40]), "b"), (2, None, None),
            (4, " ", None), (7, "A b", "a"), (8, "a  B", "a"), (None, "a b", "a"), (6, "far " * 50, "a")]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.link_texts(_docs(spark, rows)).collect()}
    assert got == {5: (76, 3), 3: (76, 3), 9: (76, 3), 1: (36, 1), 2: (0, 2), 4: (0, 4), 7: (1, 7), 8: (1, 7), None: (1, None), 6: (1, 6)}
    assert ngram_join.link_texts(_docs(spark, rows).limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = [" ".join(f"{t}{i}" for i in range(40)) for t in "abcd"]
    rows = [(5, text[0], "s"), (5, text[0], "s"), (9, text[0] + " more", "t"), (None, text[0], "s"), (None, text[1], "s"), (None, text[1], "t"),
            (5, text[2], "s"), (7, text[3], "s"), (8, None, "s"), (8, " ", "s"), (None, None, "s"), (None, "", "s")]
    got = [(r.doc_id, (r.text or "").strip()) for r in corpus_pipeline.drop_near_duplicates(spark, _docs(spark, rows), "").collect()]
    want = [(5, text[0]), (None, text[1]), (5, text[2]), (7, text[3]), (8, ""), (None, "")]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_texts_that_mostly_repeat_one_passage(spark):
    # made-up texts around the limit: one passage, then 0 to 19 words of their own, some of them shared by a few texts
    passage = [f"p{i}" for i in range(50)]
    words = {i: passage + [f"o{i % 9 if i % 4 else i}x{j}" for j in range(i * 7 % 20)] for i in range(120)}
    sets = {i: {tuple(w[j : j + 5]) for j in range(len(w) - 4)} for i, w in words.items()}
    root = {i: i for i in sets}
    for _ in sets:
        root = {i: min(root[j] for j, t in sets.items() if 100 * len(s & t) >= 75 * len(s | t)) for i, s in sets.items()}
    got = {r.doc_id: r.component_id for r in ngram_join.link_texts(_docs(spark, [(i, " ".join(w), "a") for i, w in words.items()])).collect()}
    assert got == root and len(set(root.values())) > 1


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(60, 8))
    x[1:20] = x[0] + rng.normal(size=(19, 8)) * 0.12
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    rows += [(60, None, 0), (61, [0.0] * 8, 0), (62, [float("nan")] * 8, 0), (63, x[0].tolist(), None), (64, [1.0, None], 0), (65, (3 * x[0]).tolist(), 0), (65, (3 * x[0]).tolist(), 0)]
    got = {r.vec_id: r for r in vector_join.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = {i: (np.array(v) / np.linalg.norm(v), y) for i, v, y in rows if i < 60 or i == 65}
    for i, r in got.items():
        want = sum(j != i and y == usable[i][1] and v @ usable[i][0] >= 0.98 for j, (v, y) in usable.items()) if i in usable else 0
        assert r.n_links == want and r.kept == (r.component_id == i)
    assert len(got) == 66 and got[65].component_id == 0


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (i % 37), ["a", "b", "c", None][i % 4 if i % 3 else 0]) for i in range(400)] + [(400, None, "e"), (7, "w " * 7, "b")]
    docs = _docs(spark, rows).select("doc_id", "source", mixing.word_count("text").alias("size"))
    placed, spans = mixing.mix_sources(docs, block_words=16, shard_words=200)
    taken = {r.source_no: r.t for r in spans.groupBy("source_no").agg(F.sum("n_words").alias("t")).collect()}
    goals = placed.groupBy("source_no").agg(F.first("target").alias("target"), F.first("source_size").alias("size")).collect()
    assert sum(r.target for r in goals) == pytest.approx(sum(r["size"] for r in goals))
    assert all(abs(taken.get(r.source_no, 0) - r.target) <= 0.5 and r.target <= 3 * r["size"] + 1e-6 for r in goals)
    worst = spans.groupBy("source_no", "start").agg(F.sum("n_words").alias("t")).join(placed.where("size > 0"), ["source_no", "start"]).where("t > 3 * size")
    assert worst.count() == 0
    assert mixing.mixed_texts(_docs(spark, rows).limit(0)).count() == 0


def test_mix_of_repeated_and_missing_ids(spark):
    rows = [(None, "a b", "s"), (None, "c", "s"), (5, "d e f", "s"), (5, "d e f", "s"), (5, "g h i", "s"), (6, "j", "s"), (7, None, "s")]
    got = mixing.mixed_texts(_docs(spark, rows)).collect()  # one source gives each of its words once
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted((i or 0, t) for i, t, _ in rows if t)


def test_packing_respects_room_and_conflicts(spark):
    rows = [(i, f"d{i} " * (1 + i % 30), f"s{i % 7}") for i in range(200)] + [(3, "d3 " * 4, "s3"), (900, "long " * 130, "s9"), (901, None, "s1"), (902, "x", None)]
    got = packing.pack_texts(_docs(spark, rows), capacity=50).collect()
    source = {i: s for i, _, s in rows}
    assert sum(r.n_words for r in got) == sum(len((t or "").split()) for _, t, _ in rows) and max(r.n_words for r in got) <= 50
    for r in got:
        assert len(set(r.doc_ids)) == len(r.doc_ids)
        assert len({source[i] for i in r.doc_ids}) == len(r.doc_ids)
    assert packing.pack_texts(_docs(spark, rows).limit(0)).count() == 0


def test_packing_keeps_copies_apart(spark):
    # made-up texts: 12 groups of an original, an exact copy, an edited copy and a copy without an id, each of another source
    rows = []
    for g in range(12):
        words = [f"g{g}w{i}" for i in range(60)]
        texts = [words, words, [*words[:-1], "edited"], words]
        rows += [(None if k == 3 else 100 * k + g, " ".join(t), f"s{g}-{k}") for k, t in enumerate(texts)]
    root = tempfile.mkdtemp(prefix="packing-")
    _docs(spark, rows).write.parquet(f"{root}/documents.parquet")
    got = packing.packed_documents(spark, root).collect()
    assert sum(r.n_words for r in got) == 60 * len(rows)
    for r in got:
        groups = [t.split("w")[0] for t in r.text.split("\n\n")]
        assert len(set(groups)) == len(groups)


@pytest.mark.parametrize("n", [1, 5, 2048, 2049, 30000])
def test_entropy_coding_round_trip(n):
    ids = np.random.default_rng(n).zipf(1.3, n) % 49408
    table = rans.frequency_table(ids)
    assert int(table.sum()) == 1 << rans.SCALE
    assert (rans.Decoder(table).decode_block(n, *rans.encode_block(ids, table)) == ids).all()


def test_token_files_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    rows = [(5, "Hello there, don't!", "a"), (1, None, "a"), (3, "é x <|endoftext|>", "a"), (4, " ", "a"), (9, "again " * 5000, "a")]
    out = tempfile.mkdtemp(prefix="tokens-") + "/files"
    token_files.write_token_files(_docs(spark, rows), out, definition)
    got = sorted(token_files.read_token_files(spark, out).collect())
    from tokenizers import Tokenizer

    start = 0
    for r, (i, text, _) in zip(got, sorted(rows)):
        want = [*Tokenizer.from_str(definition).encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, r.n_tokens, r.ids) == (i, start, len(want), want)
        start += len(want)


@pytest.mark.parametrize("job,label,least", [(quality.scored_quality, "quality", 0.95), (toxicity.scored_toxicity, "toxic", 0.9)])
def test_classifiers_on_held_out_rows(spark, mid_root, job, label, least):
    scored = job(spark, mid_root).join(spark.read.parquet(f"{mid_root}/labels.parquet"), "doc_id").where("held_out").collect()
    assert scored and all(0 <= r.score <= 1 for r in scored)
    assert np.mean([r.predicted == r[label] for r in scored]) >= least


def test_classifiers_without_labels():
    assert np.isfinite(quality.QuadraticDiscriminant.fit(np.zeros((0, 8)), np.zeros(0), 0.5).score(np.zeros((2, 8)))).all()
    assert toxicity.train_classifier([], np.zeros(0, int), 0.5).score_profiles(np.zeros((1, 7))) == pytest.approx(0.5)
    assert len(quality.text_statistics(None)) == len(quality.text_statistics("a " * 10**5))


def test_folds_follow_the_checksum(spark):
    from hammerprice.llm.labels import fold

    got = spark.range(50).select("id", fold(F.col("id"), 5)).collect()
    assert all(b == zlib.crc32(str(a).encode()) % 5 for a, b in got)


def test_near_duplicates_of_a_packing_group():
    rng = np.random.default_rng(11)
    texts, passage = [], " ".join(f"p{i}" for i in range(30))  # made up; many texts share the passage
    for g in range(60):
        words = [f"w{x}" for x in rng.integers(5000, size=rng.integers(3, 60))]
        for _ in range(rng.integers(1, 5)):
            edited = list(words)
            edited[rng.integers(len(words))] = "changed"
            texts.append(" ".join(edited) + (" " + passage if g % 3 == 0 else ""))
    clusters = [i % 40 if i < 80 and i % 2 else None for i in range(len(texts))]
    sets = [set(ngram_join.shingles(t).tolist()) for t in texts]
    want = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both) or clusters[i] == clusters[j] is not None:
                want = [want[j] if w == want[i] else w for w in want]
    got = packing.near_duplicates(texts, clusters)
    assert len(set(got)) == len(set(want)) == len(set(zip(got, want))) < len(texts)
