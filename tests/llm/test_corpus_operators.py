"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, vectors and credentials here are made up for the tests.
"""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from scorelake.llm import (fingerprints, language, lines, minhash, mixing, packing, quality, queries, secret_scan,
                           simhash, toxicity, vectors)
from scorelake.llm.graph import connected_components
from scorelake.llm.text import jaccard, utf8_column
from scorelake.llm.workspace import Workspace

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, node string"


def words(seed: int, count: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(r.randint(2, 8))) for _ in range(count)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and long texts, copies, near copies, a repeated row, and columns whose names the operators use too."""
    base = words(1, 120)
    texts = [None, "", "  \n\t ", " ".join(base), " ".join(base), " ".join([*base[:60], "changed", *base[61:]]),
             " ".join(words(2, 30_000)), "12345 !!", "ünï çode 😀 текст", "one", "a shared line of some length here\n" + "x" * 40,
             "a shared line of some length here\r\nother"]
    rows = [(i, t, None if i % 3 else "en", None if i == 4 else f"s{i % 2}", len(t or ""), "7", "n") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


def union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in pairs:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_components_of_chains_and_hubs(spark):
    pairs = [(i, i + 1) for i in range(100, 130)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(pairs, "a bigint, b bigint"), Workspace(spark, "test"))
    real = [p for p in pairs if None not in p and p[0] != p[1]]
    assert {r["node"]: r["component"] for r in found.collect()} == union_find(real, {n for p in real for n in p})


def test_simhash_groups_equal_brute_force(spark, odd_docs):
    found = simhash.near_duplicate_groups(odd_docs).collect()
    assert len(found) == odd_docs.count()
    bits = {r["doc_id"]: int(r["fingerprint"], 16) for r in found}
    assert all(bits[r["doc_id"]] == simhash.fingerprint(r["text"]) for r in odd_docs.collect())
    near = [(a, b) for a in bits for b in bits if a < b and (bits[a] ^ bits[b]).bit_count() <= 3]
    assert {r["doc_id"]: r["component_id"] for r in found} == union_find(near, bits)
    assert simhash.drop_near_duplicates(odd_docs).columns == odd_docs.columns


def test_anchors_meet_for_every_differing_bit():
    codes = simhash._coset_table(*simhash.GOLAY, 3), simhash._coset_table(*simhash.HAMMING, 1)
    x = np.random.default_rng(0).integers(0, 1 << 32, 500)
    home = next(simhash.anchors(x, *codes))[1]
    for bit in range(32):
        met = np.zeros(len(x), bool)
        for rows, anchor in simhash.anchors(x ^ (1 << bit), *codes):
            met[rows] |= home[rows] == anchor
        assert met.all()


def test_packing_round_trip(spark, odd_docs):
    from tokenizers import Tokenizer

    from scorelake.llm.tokens import default_ranks
    tokenizer = Tokenizer.from_file(default_ranks().replace(".tiktoken", ".json"))
    packed = packing.packed_documents(odd_docs.dropDuplicates(["doc_id"]), with_ids=True).toPandas()
    for row in odd_docs.collect():
        mine = packed[packed.doc_id == row["doc_id"]].sort_values("piece")
        ids = np.concatenate([np.asarray(x) for x in mine.ids]).tolist()
        assert ids == [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        assert mine.start.tolist() == [0, *mine.length.cumsum()[:-1]]
        assert mine.ids_crc32.tolist() == [zlib.crc32(np.asarray(x, "<u4").tobytes()) for x in mine.ids]
    for _, one in packed.sort_values("offset").groupby("sequence_id"):
        assert one.offset.tolist() == [0, *one.length.cumsum()[:-1]] and one.length.sum() <= 1024
    assert packed.sequence_id.nunique() <= 1 + 1.2 * packed.length.sum() / 1024


def test_packing_plan_is_tight():
    r = np.random.default_rng(3)
    counts = {int(n): int(c) for n, c in zip(range(1, 1025), r.integers(1, 50, 1024))}
    runs = packing._best_fit({n: c for n, c in counts.items() if n <= 128}, packing._fill_patterns(
        {n: c for n, c in counts.items() if n > 128}, 1024), 1024)
    placed = {}
    for copies, lengths in runs:
        assert sum(lengths) <= 1024
        for n in lengths:
            placed[n] = placed.get(n, 0) + copies
    assert placed == counts
    assert sum(c for c, _ in runs) <= 1.02 * sum(n * c for n, c in counts.items()) / 1024 + 1


def test_mix_meets_targets(spark, odd_docs):
    found = mixing.mix(odd_docs).toPandas()
    assert len(found) == odd_docs.count() and (found.taken <= 2 * found["size"]).all()
    docs = spark.createDataFrame([(i, "w " * (1 + i % 9), f"s{i % 5}") for i in range(3000)],
                                 "doc_id bigint, text string, source string")
    found = mixing.mix(docs).toPandas()
    sums = found.groupby("source").agg(size=("size", "sum"), all=("source_size", "first"), target=("target", "first"),
                                       taken=("taken", "sum"))
    assert (sums["size"] == sums["all"]).all() and (abs(sums.taken - sums.target) < 9).all()
    assert sums.target.sum() == pytest.approx(1.5 * sums["size"].sum())
    again = mixing.mix(docs.repartition(7)).toPandas()
    assert found.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()


def test_mix_draws_documents_by_their_score(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "'some words here' as text", "'s' || id % 3 as source")
    # half of the documents are good; one id has two scores, one none, and a null id has one
    scores = spark.range(5999).selectExpr("id as doc_id", "if(id % 2 = 0, 0.9, 0.3) as score").union(
        spark.createDataFrame([(0, 0.2), (None, 0.5)], "doc_id bigint, score double"))
    found = mixing.mix(docs, total_share=0.4, quality=scores).toPandas()
    assert len(found) == 6000
    taken = found.groupby(["source", found.doc_id % 2]).copies.mean().unstack()
    assert (taken[0] > 1.2 * taken[1]).all() and (taken[1] > 0).all()
    # drawn one by one with these chances: a share t ** weight of each kind is left over
    for source, (good, bad) in taken.iterrows():
        if good < 1:
            assert np.log1p(-good) / np.log1p(-bad) == pytest.approx(3, rel=0.25)
    assert mixing.mix(docs, quality=scores.limit(0)).count() == 6000


def test_mixed_documents_tell_rows_apart_by_more_than_their_id(spark):
    rows = [(None, "w " * (1 + i), "s") for i in range(40)] + [(7, "v " * (1 + i), f"s{i % 2}") for i in range(40)]
    rows += [(8, None, None), (8, "", "s")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    wanted = {(r["doc_id"], r["source"], r["size"]): r["copies"] for r in mixing.mix(docs).collect() if r["size"]}
    got = Counter((r["doc_id"], r["source"], len(r["text"].split()))
                  for r in mixing.mixed_documents(docs).collect() if r["text"])
    assert len(set(wanted.values())) > 1 and got == {k: n for k, n in wanted.items() if n}


def test_different_vectors_may_share_an_id(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (1, [0.0, 1.0, 0.0]), (2, [1.0, 0.1, 0.0]), (3, [0.0, 1.0, 0.1]), (3, [0.0, 0.0, 1.0]),
            (None, [0.1, 0.0, 1.0]), (None, [-1.0, 0.0, 0.0])]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    assert Counter(tuple(r) for r in found.collect()) == Counter([
        (1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 1, 1, False), (3, 1, 3, True), (None, 1, 3, False),
        (None, 0, None, True)])


def test_vector_links_equal_brute_force(spark):
    r = np.random.default_rng(5)
    x = r.standard_normal((300, 32))
    x[100:200] = x[:100] + 0.1 * r.standard_normal((100, 32))
    x[200:240] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 32), (902, [None] * 32), (903, []),
                                                        (904, [float("nan")] * 32), (905, [1.0])]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = [(a, b) for a, b in zip(*np.nonzero(unit @ unit.T >= 0.9)) if a != b]
    own = {r["vec_id"]: r for r in found.collect()}
    assert {i: own[i]["component_id"] for i in range(300)} == union_find(links, range(300))
    assert [own[i]["n_links"] for i in range(300)] == np.bincount([a for a, _ in links], minlength=300).tolist()
    assert all(own[i]["n_links"] == 0 and own[i]["kept"] for i in range(900, 906))


def test_secrets_by_pattern_and_by_randomness(spark, odd_docs):
    key = "q7Xk29fLmZp0VtR4sYb8"
    texts = [f'ü token = "abcd1234" AKIA{"X" * 12} {"0f" * 16}', "Secret: short", f"see {key}GhW3 there", None]
    rows = secret_scan.secret_report(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    found = {r["doc_id"]: r for r in rows.collect()}
    first = "assign:2:19,access:21:37,hex:38:70"
    assert found[0]["spans"] == first and found[0]["base_sha256"] == hashlib.sha256(first.encode()).hexdigest()
    assert found[1]["spans"] == found[3]["spans"] == "" and found[2]["spans"] == "random:4:28"
    assert secret_scan.secret_report(odd_docs).count() == odd_docs.count()


def test_long_random_keys_of_every_encoding_are_no_writing():
    r = random.Random(5)
    low, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    for alphabet in (low + digits, low.upper() + digits, low + "234567", low + low.upper() + digits):
        for size in (64, 100, 400):
            assert secret_scan.chance_of_writing("".join(r.choices(alphabet, k=size))) < 1e-4
    grouped = "-".join("".join(r.choices("0123456789abcdef", k=k)) for k in (8, 4, 4, 4, 12))
    assert secret_scan.chance_of_writing(grouped) < 1e-3
    for text in ("internationalization-and-localization", "this-is-a-long-article-about-new-york-in-2023"):
        assert secret_scan.chance_of_writing(text) > 0.01


def test_fingerprints_react_to_edits(spark, odd_docs):
    docs = odd_docs.dropDuplicates(["doc_id"])
    found = {r["doc_id"]: r for r in fingerprints.with_edited_neighbour(docs).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for i, text in texts.items():
        after, k = texts[i - 1 if i else max(texts)], len(text) // 3
        assert found[i]["edited_sha256"] == hashlib.sha256((text[:len(text) - k] + after[:k]).encode()).digest()
    assert found[3]["fingerprint"] == found[4]["fingerprint"] and found[4]["near_next"] == 1
    groups = {r["doc_id"]: r["component_id"] for r in fingerprints.near_duplicate_groups(odd_docs).collect()}
    assert groups[3] == groups[4] == groups[5] == 3 and groups[6] == 6


def test_fingerprint_job_names_near_duplicate_groups(spark, odd_docs, tmp_path):
    odd_docs.unionByName(odd_docs.limit(1).withColumn("doc_id", F.lit(None).cast("bigint"))).write.parquet(
        f"{tmp_path}/documents.parquet")
    rows = queries.edited_fingerprints(spark, str(tmp_path)).collect()
    assert len(rows) == odd_docs.count() + 1
    groups = {r["doc_id"]: r["component_id"] for r in rows}
    assert groups[3] == groups[4] == groups[5] == 3 and groups[6] == 6 and groups[None] is None


def test_groups_travel_with_their_documents(spark):
    docs = spark.createDataFrame([(i, f"text {i} {n}") for i in (None, *range(40)) for n in range(1 + (i or 0) % 3)], "doc_id bigint, text string")
    groups = spark.createDataFrame([(i, i // 4) for i in range(50) if i % 5], "doc_id bigint, component_id bigint")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        found = fingerprints.with_edited_neighbour(docs, groups).collect()
        plain = fingerprints.with_edited_neighbour(docs).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert all(r["component_id"] == (r["doc_id"] // 4 if r["doc_id"] and r["doc_id"] % 5 else None) for r in found)
    assert sorted(map(repr, (r[:-1] for r in found))) == sorted(map(repr, (r[:] for r in plain)))
    assert len(found) == docs.count()


def test_exact_similarities():
    r = np.random.default_rng(0)
    a, b = ([np.unique(r.integers(0, 50, n)).astype(np.uint64) for n in sizes] for sizes in ((5, 30, 0), (0, 60)))
    assert np.allclose(minhash.similarities(a, b), [[jaccard(x, y) for y in b] for x in a])


def test_repeated_and_nearly_repeated_lines_go(spark, odd_docs):
    long = " ".join(words(9, 40))
    texts = [f"{long}\nkept one {'a' * 30}", f"own {'b' * 30}\n{long}", f"{long[:-9]}different\nshort", None, ""]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id bigint, text string, n_chars int")
    found = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(docs).collect()}
    assert found == {0: texts[0], 1: f"own {'b' * 30}", 2: "short", 3: None, 4: ""}
    assert lines.drop_repeated_lines(odd_docs).count() == odd_docs.count()


def test_short_lines_repeat_too_and_blank_lines_stay(spark):
    texts = ["Menu\n\nfirst\n \né", "Menu\n\nsecond\n \né", "Menu"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(docs).collect()}
    assert found == {0: texts[0], 1: "\nsecond\n ", 2: ""}


def test_one_changed_character_links_lines_of_medium_length(spark):
    texts = ["Copyright 2023 Example Press, all rights reserved\nown words", "Copyright 2024 Example Press, all rights reserved",
             "Авторские права 2023, все права защищены", "Авторские права 2024, все права защищены"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(docs).collect()}
    assert found == {0: texts[0], 1: "", 2: texts[2], 3: ""}


def test_classifiers_on_held_out_rows(spark, odd_docs):
    r = random.Random(4)
    good, bad = words(11, 300), words(12, 300)
    text = lambda pool, extra=(): " ".join([*r.choices(pool, k=60), *extra])
    answers = np.arange(400) % 2
    noisy = [text(good) if a else text(good).replace(" ", "### ") for a in answers]
    scores = quality.all_scores(quality.train(noisy[:300], answers[:300], steps=80), _column(noisy[300:]))
    assert ((scores >= 0.5) == answers[300:]).mean() > 0.95
    rude = [text(good, ["blockhead"] * 2 if a else []) for a in answers]
    scores = quality.all_scores(toxicity.train(rude[:300], answers[:300], ["en"] * 300, steps=150), _column(rude[300:]))
    assert ((scores >= 0.5) == answers[300:]).mean() > 0.95
    tongues = [text([w + "en" for w in good]) if a else text([w + "os" for w in bad]) for a in answers]
    names = np.where(answers == 1, "x", "y")
    known = spark.createDataFrame([(i, t, str(n)) for i, (t, n) in enumerate(zip(tongues, names))],
                                  "doc_id bigint, text string, lang string")
    found = language.identify_language(known.drop("lang"), known.where("doc_id < 300")).collect()
    assert np.mean([row["lang_pred"] == names[row["doc_id"]] for row in found if row["doc_id"] >= 300]) > 0.95
    odd = {r["doc_id"]: r for r in language.identify_language(odd_docs, odd_docs.where("false")).collect()}
    assert odd[0]["lang_pred"] == odd[7]["lang_pred"] == "und"


def _column(texts):
    import pyarrow as pa
    return pa.array(texts)


def test_empty_tables(spark, odd_docs):
    none = odd_docs.where("false")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert packing.packed_documents(none).count() == 0
    for result in (simhash.near_duplicate_groups(none), mixing.mix(none), secret_scan.secret_report(none),
                   fingerprints.with_edited_neighbour(none), lines.drop_repeated_lines(none),
                   quality.score_quality(none, labels), toxicity.score_toxicity(none, labels),
                   language.identify_language(none, none),
                   vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>"))):
        assert result.count() == 0


def test_word_slots_of_many_texts_equal_those_hashed_at_once():
    data, offsets = utf8_column(pa.array(["One two", "", None, "three " * 400_000, "fin"]))
    for at_once, in_runs in zip(toxicity.word_slots(data, offsets), toxicity.compact_slots(data, offsets)):
        assert (at_once == in_runs).all()


def test_toxicity_is_learnt_from_few_labels():
    r, rude = random.Random(4), [f"rude{i}" for i in range(8)]  # made-up words in place of insults
    common = words(11, 300)

    def text(toxic: int) -> str:  # every text also has words of its own
        return " ".join(r.sample(common, 60) + words(r.randrange(1 << 30), 40) + toxic * r.sample(rude, 3))
    answers = np.array([int(i % 8 == 0) for i in range(400)])
    texts = [text(a) for a in answers]
    network = toxicity.train(texts[:300], answers[:300], [None] * 300)
    found = network.score(*utf8_column(pa.array(texts[300:]))) >= toxicity.TOXIC
    assert found[answers[300:] == 1].mean() > 0.8 and found[answers[300:] == 0].mean() < 0.05


def test_toxicity_is_learnt_from_every_labelled_text(spark):
    r, common = random.Random(5), words(11, 200)
    # made-up words in place of insults, each in a few texts only
    rude = [f"{w}rude" for w in words(13, 20)]
    answers = [int(i % 4 == 0) for i in range(600)]
    texts = [" ".join([*r.choices(common, k=30), *(a * [rude[i // 4 % 20]] * 2)]) for i, a in enumerate(answers)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, a, "en") for i, a in enumerate(answers)], "doc_id bigint, toxic int, lang string")
    network = toxicity.learn(docs, labels, training_rows=150)  # four blocks
    slots, _ = toxicity.word_slots(*utf8_column(pa.array([" ".join(rude)])))
    counted = np.exp(network.languages[slots[0][:20], 0])
    assert (counted > np.exp(network.languages).min() * 8).all()  # 8 or more texts hold each, twice
    found = {row["doc_id"]: row["predicted"] for row in toxicity.score_toxicity(docs, labels, training_rows=150).collect()}
    assert np.mean([found[i] == a for i, a in enumerate(answers)]) > 0.95
