"""Each document operator against a brute-force version on small odd documents."""

import hashlib
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
import xxhash
from helpers import MODEL, TEXTS, documents, no_documents

from salesmart.llm import class_lm, exact_dedup, fingerprints, mixing, piece_codec, pieces, quality, secrets, simhash, token_counts
from salesmart.operators.components import connected_components
from salesmart.storage import Workspace

PLAIN = [t or "" for t in TEXTS]
WORDS = [re.findall(r"[^\x20\x09-\x0D]+", t) for t in PLAIN]


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def deduplicated(spark, docs, index=None):
    work = Workspace(spark, "test")
    return exact_dedup.deduplicate(docs, index or exact_dedup.DigestIndex(spark, f"{work.path}/index"), work)


def labels(spark):
    return spark.createDataFrame([(i, i % 2) for i in range(len(TEXTS))] + [(3, None), (None, 1)], "doc_id long, quality int")


OPERATORS = {
    "exact_dedup": deduplicated,
    "simhash": lambda spark, docs: simhash.near_duplicates(docs, 4, 4),
    "mixing": lambda spark, docs: mixing.mix(docs, (5, 2, 1)),
    "secrets": lambda spark, docs: secrets.find_secrets(docs),
    "token_counts": lambda spark, docs: token_counts.count_tokens(docs, MODEL, 100),
    "pieces": lambda spark, docs: piece_codec.encode_documents(docs, MODEL, keep=True),
    "quality": lambda spark, docs: quality.score_quality(docs, labels(spark)),
    "class_lm": lambda spark, docs: class_lm.score_documents(docs),
    "fingerprints": lambda spark, docs: fingerprints.compare_versions(docs, ["source"]),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_empty_result(spark, name):
    assert OPERATORS[name](spark, no_documents(spark)).count() == 0


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_is_returned(spark, name):
    assert OPERATORS[name](spark, documents(spark)).count() == len(TEXTS) + 1


def test_exact_dedup_keeps_the_largest_id(spark):
    groups = defaultdict(list)
    for i, t in [*enumerate(PLAIN), (len(PLAIN) - 1, PLAIN[-1])]:
        groups[t].append(i)
    found = by_id(deduplicated(spark, documents(spark)))
    for t, ids in groups.items():
        for i in ids:
            r = found[i]
            assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), i == max(ids))
            assert r.text_sha256 == hashlib.sha256(t.encode()).hexdigest()


def test_exact_dedup_knows_texts_of_earlier_loads(spark):
    index = exact_dedup.DigestIndex(spark, f"{Workspace(spark, 'test').path}/index", 70 * exact_dedup.BUCKET_TEXTS)
    deduplicated(spark, spark.createDataFrame([(5, "a"), (6, "b")], "doc_id long, text string"), index).collect()
    later = by_id(deduplicated(spark, spark.createDataFrame([(7, "a"), (8, "c")], "doc_id long, text string"), index))
    assert (later[7].keep_id, later[7].kept, later[8].kept) == (5, False, True)
    reopened = exact_dedup.DigestIndex(spark, index.path)
    assert reopened.read().count() == 3 and reopened.buckets == 70
    reopened.close()
    assert not spark.catalog.tableExists(reopened.table)


def test_simhash_matches_all_pairs(spark):
    rng = np.random.default_rng(3)
    texts = PLAIN + [" ".join(rng.permutation(PLAIN[0].split() * 8).tolist()[: 150 + i % 3]) for i in range(30)]
    prints = []
    for t in texts:
        w = re.sub("[A-Z]", lambda m: m[0].lower(), t)
        w = re.findall(r"[^\x20\x09-\x0D]+", w)
        shingles = [" ".join(w[i : i + 4]) for i in range(max(1, len(w) - 3))] if w else []
        h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)))
    for distance in (4, 14):
        group = list(range(len(texts)))
        for i, a in enumerate(prints):
            for j in range(i):
                if (a ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                    low, high = sorted((group[i], group[j]))
                    group = [low if g == high else g for g in group]
        found = by_id(simhash.near_duplicates(documents(spark, texts), 4, distance))
        assert [(found[i].fingerprint, found[i].component_id) for i in range(len(texts))] == [
            (f"{p:016x}", g) for p, g in zip(prints, group, strict=True)
        ]


def test_crowded_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWD", 8)
    values = [(1 << 40) + sum(1 << b for b in range(12) if i >> b & 1) for i in range(200)]
    work = Workspace(spark, "test")
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    found = connected_components(simhash.close_links(prints, 1, work), work).collect()
    assert {r.node for r in found} == set(values) and {r.component for r in found} == {min(values)}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), Workspace(spark, "test")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}


def test_targets_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("a", 1), ("b", 100), (None, 100), ("c", 0)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1)).collect()}
    assert found["a"] == 3 and found["c"] == 0  # three times their sizes
    assert found["b"] == pytest.approx(198 * 2 / 7) and found[None] == pytest.approx(198 * 5 / 7)


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, "w " * (i % 50), "ab"[i % 7 > 4]) for i in range(3_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (mixing.mix(docs, (5, 2)).toPandas().sort_values("doc_id", ignore_index=True) for _ in range(2))
    assert first.equals(again)
    assert (first["taken"] <= 3 * first["size"]).all()
    for _, group in first.merge(docs.select("doc_id", "source").toPandas()).groupby("source"):
        assert group["taken"].sum() == pytest.approx(group["target"].iloc[0], abs=50)


def test_preferred_documents_are_included_more_often(spark):
    docs = spark.range(4_000).selectExpr("id as doc_id", "'a b' as text", "if(id < 3000, 'x', 'y') as source", "if(id % 2 = 0, 4.0, 1.0) as preference")
    found = mixing.mix(docs, (1, 1), max_repeats=3).where("doc_id < 3000").toPandas()
    assert found[found.doc_id % 2 == 0].copies.mean() > found[found.doc_id % 2 == 1].copies.mean() + 0.2


def test_secrets_match_plain_search(spark):
    # Made-up credentials.
    texts = [*PLAIN, "é Token: abc secret=abcdefg", "AKIA" + "Q7" * 10 + " " + "0a" * 13, 'API_KEY = "abc-123456" pass', "ab12" * 5, "ſecret=abcdefgh"]
    found = by_id(secrets.find_secrets(documents(spark, texts)))
    for i, t in enumerate(texts):
        spans = [
            (m.start(), k, m.end())
            for k, rule in enumerate(secrets.COUNTED)
            for m in re.finditer(rule.pattern, t, re.ASCII)
            if len(m[rule.group]) >= rule.least
        ]
        said = ",".join(f"{secrets.COUNTED[k].kind}:{a}:{b}" for a, k, b in sorted(spans))
        assert found[i].base_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert [found[i].n_assign, found[i].n_access, found[i].n_hex] == [sum(s[1] == k for s in spans) for k in range(3)]
    assert found[12].n_assign == 1 and found[13].n_hex == 1 and found[16].n_assign == 0


def test_logins_in_urls_are_found_at_any_length(spark):
    """The users and passwords are made up for this test."""
    lengths = [(1, 1), (64, 64), (65, 1), (4, 65), (4, 93), (300, 5_000)]
    docs = spark.createDataFrame([(i, f"see https://{'u' * a}:{'P' * b}@example.org/") for i, (a, b) in enumerate(lengths)], "doc_id long, text string")
    found = by_id(secrets.find_secrets(docs))
    assert [found[i].spans for i in range(len(lengths))] == [f"url_login:9:{14 + a + b}" for a, b in lengths]


def test_trigram_queries_never_exclude_a_match():
    for rule, text in ((secrets.COUNTED[0], b"PassWD : abcdefg"), (secrets.FURTHER[0], b"-----BEGIN RSA PRIVATE KEY-----")):
        assert secrets.finder([rule])([b"none", text])[1]
    parsed = secrets.parser.parse("(?:abc|[xyz]+)d")
    assert secrets.trigram_query(parsed) is True


def test_tokens_are_those_of_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    counted, encoded = by_id(token_counts.count_tokens(documents(spark), MODEL, 100)), by_id(piece_codec.encode_documents(documents(spark), MODEL))
    decoded = by_id(piece_codec.decode_tokens(piece_codec.encode_documents(documents(spark), MODEL), MODEL))
    for i, t in enumerate(PLAIN):
        tokens = library.encode(t)
        assert encoded[i].token_ids == tokens
        assert (counted[i].n_tokens, counted[i].n_bytes, counted[i].over_limit) == (len(tokens), len(t.encode()), len(tokens) > 100)
        assert decoded[i].text == library.decode(tokens) and encoded[i].lossless == (decoded[i].text == t)


def test_search_agrees_with_merging_on_random_words():
    rng = np.random.default_rng(5)
    _, vocabulary = pieces.load(pieces.model_bytes(MODEL))
    names = sorted(vocabulary.ids)
    words = {"".join(rng.choice(list("aabcdeinorst"), rng.integers(1, 14))) for _ in range(3_000)}
    words |= {"".join(names[i] for i in rng.integers(0, len(names), 3)) for _ in range(3_000)}
    lattice = piece_codec.Lattice(vocabulary)
    assert all(ids == lattice._merged(word) for word, ids in lattice.encode(words).items())


def test_quality_learns_from_texts_only(spark):
    good, bad = "the cat sat on the old mat and slept until noon", "BUY!! NOW!! CHEAP!! DEALS!!"
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.permutation((good if i % 3 else bad).split()).tolist()) for i in range(400)] + [None, ""]
    docs = documents(spark, texts)
    known = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)], "doc_id long, quality int")
    found = by_id(quality.score_quality(docs, known))
    held = [i for i in range(400) if crc32(str(i).encode()) % 5 == 0]
    assert all(found[i].held_out == (i in held) for i in range(400))
    assert np.mean([found[i].predicted == int(i % 3 > 0) for i in held]) > 0.95
    assert found[400].score == found[401].score


def test_language_model_base_scores(spark):
    rows = [*enumerate(PLAIN), (len(PLAIN) - 1, PLAIN[-1])]
    counts, held = Counter(), {i: crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    for i, t in rows:
        if not held[i]:
            counts.update([*t.encode().lower().split(), None])
    total, kinds = sum(counts.values()), len(counts)
    found = by_id(class_lm.score_documents(documents(spark)))
    for i, t in rows:
        tokens = [*t.encode().lower().split(), None]
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + kinds + 1)) for w in tokens))


def test_rare_words_are_counted_by_the_join(spark, monkeypatch):
    whole = by_id(class_lm.score_documents(documents(spark)))
    monkeypatch.setattr(class_lm, "CARRIED", 40)
    for i, r in by_id(class_lm.score_documents(documents(spark))).items():
        assert r.base_score == pytest.approx(whole[i].base_score) and r.n_known == whole[i].n_known


def test_exchange_finds_alternating_classes():
    pairs, rng = np.zeros((9, 9)), np.random.default_rng(4)
    pairs[:4, 4:8], pairs[4:8, :4] = rng.integers(5, 50, (2, 4, 4))
    own = class_lm.exchange(pairs, 2)
    assert len(set(own[:4])) == len(set(own[4:8])) == 1 and own[0] != own[4] and own[8] == 2


def test_gains_are_those_of_the_likelihood():
    """Every gain is the likelihood with the word in that class, less one constant."""
    follows = np.random.default_rng(5).integers(0, 9, (4, 12)).astype(float)  # class before x word
    own = np.arange(12) % 4
    table = follows @ np.eye(4)[own]
    before = [np.flatnonzero(follows[:, w]) for w in range(12)]
    rows = np.repeat(np.arange(12), [len(b) for b in before])
    before = np.concatenate(before)
    found = class_lm.gains(table, own, rows, before, follows[before, rows])
    for word in range(12):
        whole = [class_lm.likelihood(follows @ np.eye(4)[np.where(np.arange(12) == word, c, own)]) for c in range(4)]
        assert found[word] - found[word, 0] == pytest.approx(np.array(whole) - whole[0])


def test_scores_follow_from_counts_and_classes(spark, monkeypatch):
    """With few carried words and many others, so that every way of looking words up is taken."""
    monkeypatch.setattr(class_lm, "CARRIED", 60)
    models, fit = [], class_lm.fit
    monkeypatch.setattr(class_lm, "fit", lambda *args: models.append(fit(*args)) or models[0])
    rng = np.random.default_rng(7)
    texts = [" ".join(f"{'pq'[i % 2]}{x}" for x in rng.integers(1500, size=700)) for i in range(60)] + PLAIN
    found = by_id(class_lm.score_documents(documents(spark, texts)))
    lexicon = {bytes(r.word): (r.n, r["class"]) for r in models[0].lexicon.collect()}
    every = [t.encode().lower().split() for t in [*texts, texts[-1]]]
    ids = [*range(len(texts)), len(texts) - 1]
    usual = Counter(w for t in every for w in t)
    frequent = {w: i for i, w in enumerate(sorted(models[0].carried, key=lambda w: (-usual[w], w)))}

    def steps_of(words):
        before = [class_lm.CLASSES] + [int(models[0].items[frequent.get(w, class_lm.FREQUENT + crc32(w[-2:]) % class_lm.GROUPS)]) for w in words]
        return list(zip(before, [lexicon[w][1] for w in words] + [class_lm.CLASSES], strict=True))

    table = np.zeros((class_lm.CLASSES + 1,) * 2)
    for i, words in zip(ids, every, strict=True):
        for cell in steps_of(words) if crc32(str(i).encode()) % 7 != 2 else ():
            table[cell] += 1
    chance = np.log10((table + 0.5) / (table.sum(axis=1, keepdims=True) + 0.5 * (class_lm.CLASSES + 1)))
    sizes = np.bincount([c for n, c in lexicon.values() if n], minlength=class_lm.CLASSES + 1) + table.sum(axis=0) + 1
    assert any(n >= class_lm.LEAST and w not in frequent for w, (n, _) in lexicon.items())
    for i, words in zip(ids, every, strict=True):
        emitted = sum(np.log10((lexicon[w][0] + 1) / sizes[lexicon[w][1]]) for w in words)
        assert found[i].score == pytest.approx(emitted + sum(chance[cell] for cell in steps_of(words)))


def test_words_of_one_ending_get_classes_of_their_own(spark):
    """Words made up for this test: two kinds of rarer words with one ending, each
    among frequent words that the other kind never meets."""
    rng = np.random.default_rng(6)
    texts = []
    for k in range(400):
        words = [f"f{2 * i + k % 2}" for i in rng.integers(class_lm.FREQUENT // 2, size=300)]
        words[5::60] = [f"{'ab'[k % 2]}{i}xx" for i in rng.integers(30, size=5)]
        texts.append(" ".join(words))
    rows = spark.createDataFrame([(t, False) for t in texts], "text string, held_out boolean")
    model = class_lm.fit(rows, class_lm.count_words(rows), Workspace(spark, "test"))
    a, b = ({int(model.carried_own[model.carried[f"{kind}{i}xx".encode()]]) for i in range(30)} for kind in "ab")
    assert not a & b


def test_fingerprints_of_equal_edited_and_other_texts():
    rng = np.random.default_rng(2)
    a, b = (" ".join(f"{x:x}" for x in rng.integers(0, 1 << 30, 2_000)).encode() for _ in range(2))
    one, edited, other, empty, short = fingerprints.digest([a, a[: len(a) * 3 // 4] + b[: len(a) // 4], b, b"", b"abc"])
    assert (fingerprints.digest([a])[0] == one).all() and (fingerprints.read(fingerprints.written(one)) == one).all()
    assert fingerprints.likeness(one, one) == 1 and fingerprints.likeness(one, other) < 0.1
    assert 0.6 < fingerprints.likeness(one, edited) < 0.9
    assert (fingerprints.likeness(empty, empty), fingerprints.likeness(empty, one), len(short)) == (1, 0, 1)
