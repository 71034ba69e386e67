"""Corpus operators against brute force, exact round trips and held-out texts.

All texts are made up for the tests, the credentials in them too.
"""

import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farebox.llm import encoding, hmm, knn, language, mixing, neardup, packing, quality, secrets

DOCS = "doc_id long, text string, lang string, source string, key string, node string, row string, kept string"
ODD_TEXTS = [None, "", " \n\t ", "word", "\n\n", "é ß 語", "long " * 30_000]


def documents(spark, rows):
    """``rows`` of (doc_id, text, lang, source), with further columns named like the operators' own."""
    return spark.createDataFrame([(*r, "k", None, "r", "x") for r in rows], DOCS)


def sentence(draws, n, words=400):
    return " ".join(f"w{draws.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Plain, copied, slightly changed and odd texts of three sources and none."""
    draws, texts = random.Random(3), []
    for _ in range(12):
        first = sentence(draws, draws.randrange(60, 200))
        changed = first.split()
        changed[draws.randrange(len(changed))] = "changed"
        texts += [first, first.upper(), " ".join(changed), sentence(draws, 40)]
    texts += ODD_TEXTS
    rows = [(i, t, None, [None, "a", "b", "b"][i % 4]) for i, t in enumerate(texts)]
    return rows + [rows[0], rows[-1]]  # repeated rows


@pytest.fixture(scope="module")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_near_duplicates_match_brute_force(spark, corpus):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {r[0]: shingles(r[1]) for r in corpus}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    found = neardup.group_near_duplicates(documents(spark, corpus)).collect()
    assert len(found) == len(corpus)
    assert {r.doc_id: r.component_id for r in found} == group
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    kept = neardup.drop_near_duplicates(documents(spark, corpus))
    assert kept.columns[-4:] == ["key", "node", "row", "kept"]
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_nearest_vectors_match_brute_force(spark):
    draws = np.random.default_rng(0)
    vectors = {i: draws.integers(-3, 4, 4).tolist() for i in range(300)}  # small numbers make ties
    rows = [*vectors.items(), (900, None), (901, [1, None, 2, 3]), (None, [1, 1, 1, 1])]
    found = knn.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), "vec_id % 10 = 0").collect()
    wanted = set()
    for q in range(0, 300, 10):
        best = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        wanted |= {(q, n + 1, i, -score) for n, (score, i) in enumerate(best)}
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def test_nearest_vectors_of_several_groups(spark, monkeypatch):
    monkeypatch.setattr(knn, "GROUP_QUERIES", 8)
    draws = np.random.default_rng(1)
    centres = 200 * np.eye(5, dtype=int)  # clusters, so that groups leave data out
    vectors = {i: (centres[i % 5] + draws.integers(-3, 4, 5)).tolist() for i in range(400)}
    found = knn.top_k(spark.createDataFrame([*vectors.items()], "vec_id long, vector array<long>"), "vec_id % 8 = 0").collect()
    wanted = set()
    for q in range(0, 400, 8):
        best = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        wanted |= {(q, n + 1, i, -score) for n, (score, i) in enumerate(best)}
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def test_mix_meets_targets(spark):
    draws = random.Random(5)
    rows = [(i, sentence(draws, draws.randrange(5, 15)), None, "a" if i % 3 else ["b", "c", None][i // 3 % 3]) for i in range(3000)]
    rows += [(9000 + i, t, None, "a") for i, t in enumerate([None, ""])]
    docs = documents(spark, rows)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    copies = mixed.groupBy("doc_id").count()
    assert copies.agg(F.max("count")).first()[0] <= mixing.MOST_COPIES
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    sizes = {s: sum(len((r[1] or "").split()) for r in rows if r[3] == s) for s in ("a", "b", "c", None)}
    targets, weights, left = {}, dict(zip(("a", "b", "c", None), (1, 2, 3, 1))), sum(sizes.values())
    while weights:  # fill sources that reach their limit, then share the rest anew
        level = left / sum(weights.values())
        full = [s for s in weights if weights[s] * level >= 3 * sizes[s]]
        for s in full or list(weights):
            targets[s] = 3 * sizes[s] if full else weights[s] * level
            left -= targets[s] if full else 0
            del weights[s]
    for s, target in targets.items():
        assert abs(taken[s] - target) <= 15
    assert sorted(r.doc_id for r in mixing.mix(docs).collect()) == sorted(r.doc_id for r in mixed.collect())


def test_quota_tree_deals_every_block(spark):
    quotas = [256, 3, 0, 77]
    shards = [r.quotas for r in mixing.split_quotas(spark.createDataFrame([(quotas,)], "quotas array<int>"), 3).collect()]
    assert len(shards) == 8 and np.sum(shards, 0).tolist() == quotas
    totals = np.sum(shards, 1)
    assert totals.max() - totals.min() <= 3 and np.min(shards) >= 0


def test_weak_credentials_need_their_complement(spark):
    key = "aB3dE6gH9jK2mN5pQ8sT1v"
    texts = ["login: robin " + key, "only " + key, "login: robin " + "x " * 300 + key, *ODD_TEXTS]
    found = {r.doc_id: r.spans for r in secrets.find_secrets(documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])).collect()}
    assert found[0] == f"login:0:12,key:13:{13 + len(key)}"
    assert not any(found[i] for i in range(1, len(texts)))


def test_languages_of_held_out_texts(spark):
    draws = random.Random(1)
    sounds = {"xa": ["ka", "lo", "mi", "ta", "no"], "xb": ["sch", "ung", "ei", "pf", "tz"]}
    word = lambda lang: "".join(draws.choice(sounds[lang]) for _ in range(3))
    rows = [(i, " ".join(word(lang) for _ in range(30)), lang, None) for i, lang in enumerate(["xa", "xb"] * 200)]
    rows += [(1000 + i, t, "xa", None) for i, t in enumerate([None, "", "12 34 !"])]
    found = language.identify(documents(spark, rows), F.col("doc_id") % 5 == 0).collect()
    wanted = {r[0]: r[2] for r in rows}
    assert np.mean([r.lang_pred == wanted[r.doc_id] for r in found if r.held_out and r.doc_id < 1000]) > 0.95
    assert {(r.lang_pred, r.score) for r in found if r.doc_id >= 1000} == {("und", 0.0)}


def test_quality_counts_match_brute_force(spark, corpus):
    rows = corpus + [(800, "a b c d e f a b c d e f g", None, None), (801, "# same line\n# same line\n\n\nother", None, None)]
    docs = documents(spark, rows)
    trusted = spark.createDataFrame([(i,) for i in range(0, 40, 4)], "doc_id long")
    found = quality.judge(docs, trusted).select("row.doc_id", "*").collect()
    assert len(found) == len(rows)
    texts = {r[0]: r[1] or "" for r in rows}
    for r in found:
        words = texts[r.doc_id].split()
        places = {}
        for i in range(len(words) - 4):
            places.setdefault(tuple(words[i : i + 5]), []).append(i)
        repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
        lines = [x for x in texts[r.doc_id].split("\n") if x.split()]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_forward_recursion_sums_all_paths():
    draws = np.random.default_rng(2)
    share = lambda *shape: (lambda x: x / x.sum(-1, keepdims=True))(draws.random(shape))
    model = hmm.Model(share(hmm.STATES), share(hmm.STATES, hmm.STATES), share(hmm.STATES, 5).T.copy())
    items = [3, 0, 4]
    total = 0.0
    for path in itertools.product(range(hmm.STATES), repeat=3):
        chance = model.start[path[0]] * model.emit[items[0], path[0]]
        for k in (1, 2):
            chance *= model.move[path[k - 1], path[k]] * model.emit[items[k], path[k]]
        total += chance
    assert hmm.likelihoods(model, np.array(items), np.array([0, 3]))[0] == pytest.approx(np.log(total))


def test_word_scores_match_brute_force(spark, corpus):
    found = hmm.score_texts(documents(spark, corpus), F.col("doc_id") % 4 == 0).collect()
    tokens = lambda text: [*(text or "").lower().split(), None]
    seen = [t for r in corpus if r[0] % 4 for t in tokens(r[1])]
    counts = {t: seen.count(t) for t in set(seen)}
    texts = {r[0]: r[1] for r in corpus}
    for r in found:
        own = [counts.get(t, 0) for t in tokens(texts[r.doc_id])]
        base = np.log10((np.array(own) + 0.1) / (len(seen) + 0.1 * (len(counts) + 1))).sum()
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), np.count_nonzero(own), len(seen))
        assert r.base_score == pytest.approx(base) and np.isfinite(r.score) and r.score < 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_and_packing_keep_every_id(spark, corpus, tokenizer_dir, name):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, name)
    tokenizer = Tokenizer.from_file(path)
    ids = lambda text: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, encoding.END_ID], "<u4").tobytes()
    marked = ["one<|endoftext|>two", "<|ENDOFTEXT|> in capitals", "plain words", "ends <|endoftext|>"]  # added tokens have ids of their own
    corpus = corpus + [(700 + i, t, None, None) for i, t in enumerate(marked)]
    wanted = sorted((r[0], ids(r[1])) for r in corpus)
    found = encoding.read_tokens(encoding.write_tokens(documents(spark, corpus), path)).orderBy("start").collect()
    assert [(r.doc_id, bytes(r.ids)) for r in found] == wanted
    assert [r.start for r in found] == [0, *itertools.accumulate(len(x) // 4 for _, x in wanted)][:-1]

    unique = {r[0]: r for r in corpus}.values()
    pieces = packing.pack(documents(spark, unique), path).orderBy("sequence_id", "offset").collect()
    texts, filled = {r[0]: b"" for r in unique}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start * 4 == len(texts[p.doc_id]) and p.length * 4 == len(p.ids)
        texts[p.doc_id] += bytes(p.ids)
    assert texts == dict(wanted)
    for p in pieces:
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert set(list(filled.values())[:-1]) == {packing.SEQUENCE_TOKENS}


def test_pipeline_returns_token_ids(spark, corpus, tokenizer_dir, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setenv("TOKENIZER_DIR", tokenizer_dir)
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    name, last = corpus_pipeline.STAGES[-1]
    found = last(spark, documents(spark, corpus[:3]), "").orderBy("doc_id", "start").collect()
    ids = np.frombuffer(b"".join(bytes(r.ids) for r in found), "<u4")
    wanted = [tokenizer.encode(r[1], add_special_tokens=False).ids + [encoding.END_ID] for r in corpus[:3]]
    assert name == "pack_sequences" and ids.tolist() == sum(wanted, [])
