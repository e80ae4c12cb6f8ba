"""Line deduplication and secret spans against plain versions.  All texts and keys are made up."""

import random
import re
import time
import zlib

import pyarrow as pa
from pyspark.sql import functions as F

from scorelake.llm import language, lines, minhash, queries, secret_scan

SCHEMA = "doc_id bigint, text string"


def grams(line):
    return {line[i:i + 3] for i in range(max(1, len(line) - 2))}


def left_by_comparing_all(docs):
    """Texts without lines that a chain of like lines joins to an earlier one."""
    places = sorted((doc, number, line) for doc, text in docs for number, line in enumerate(text.split("\n")) if line.strip())
    parent = list(range(len(places)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    sets = [grams(line) for _, _, line in places]
    for j in range(len(places)):
        for i in range(j):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    gone = {places[i][:2] for i in range(len(places)) if parent[i] != i}
    return {doc: "\n".join(line for n, line in enumerate(text.split("\n")) if (doc, n) not in gone) for doc, text in docs}


def made_up_docs(count):
    r = random.Random(8)
    say = lambda n: "".join(r.choice("abcdefghij klmnopé") for _ in range(n))
    pool = [say(r.randint(1, 120)) for _ in range(40)]

    def line():
        text = r.choice(pool)
        if len(text) > 50 and r.random() < 0.5:  # one letter differs
            at = r.randrange(len(text))
            text = text[:at] + "Z" + text[at + 1:]
        return text if r.random() < 0.7 else say(r.randint(0, 90))
    return [(i, "\n".join(line() for _ in range(r.randint(1, 6)))) for i in range(count)]


def test_lines_equal_comparison_of_all(spark):
    docs = made_up_docs(120)
    found = lines.drop_repeated_lines(spark.createDataFrame(docs, SCHEMA).repartition(3)).collect()
    assert {r["doc_id"]: r["text"] for r in found} == left_by_comparing_all(docs)


def test_crowded_keys_give_the_same_groups(spark, monkeypatch):
    docs = made_up_docs(60)
    monkeypatch.setattr(minhash, "SAMPLED", 1)
    monkeypatch.setattr(minhash, "CROWDED", 3)
    found = lines.drop_repeated_lines(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {r["doc_id"]: r["text"] for r in found} == left_by_comparing_all(docs)


def test_texts_that_share_an_id_keep_their_own_lines(spark):
    rows = [(1, "said here and there\nonly in the first"), (1, "something else\nsaid here and there"), (1, "something else\nsaid here and there"),
            (None, "said here and there")]
    found = sorted(r["text"] for r in lines.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect())
    kept = [text for text in found if "\n" in text or text != "said here and there"]
    assert "said here and there" in found and "".join(found).count("only in the first") == 1
    assert sum("something else" in text for text in found) == 2 and len(kept) == 3


def plain_spans(text):
    """The fixed patterns by plain regular expressions, filtered afterwards."""
    value = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"(?ai)(password|passwd|secret|token|api_?key)" + value, text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_fixed_patterns_equal_plain_expressions():
    r = random.Random(3)
    parts = ["token", "TOKEN", "passwd", "api_key", "apikey", "=", ":", '"', " ", "'", "AKIA", "ABCD1234", "ab12", "0f" * 9, "é", "\n", "secret", "x-Y_z"]
    for _ in range(5000):
        text = "".join(r.choices(parts, k=r.randint(1, 14)))
        assert secret_scan.base_spans(text) == plain_spans(text)


def test_long_text_full_of_keys_takes_seconds(spark):
    r = random.Random(2)
    key = lambda: "".join(r.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=40))
    text = "\n".join(f"token = {key()} then {key()}" for _ in range(20_000))
    docs = spark.createDataFrame([(1, text)], SCHEMA)
    began = time.monotonic()
    spans, = secret_scan.find_secrets(docs).select(F.size("spans")).first()
    assert spans > 39_900 and time.monotonic() - began < 60


def test_names_in_code_are_writing():
    for name in ("getElementsByClassNameAndId", "AbstractSingletonProxyFactoryBean", "shouldReturnEmptyListWhenNothingFound"):
        assert secret_scan.chance_of_writing(name) > 0.001


def test_language_job_holds_a_quarter_out_and_needs_letters(spark, tmp_path):
    texts = ["½ ² ①", None, "12 %", *(["the cat and the dog", "der Hund und die Katze"] * 40)]
    rows = [(i, text, None if i < 3 else ("en", "de")[i % 2 == 0]) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in queries.document_languages(spark, str(tmp_path)).collect()}
    assert [found[i]["lang_pred"] for i in range(3)] == [language.UNKNOWN] * 3
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in found.items())
    assert all(r["lang_pred"] == rows[i][2] for i, r in found.items() if i >= 3)


def test_only_lines_in_question_leave_their_documents(spark):
    """Long documents without repeats are not moved to find the texts of a few repeated lines."""
    texts = pa.array(["alone here\nsaid twice", "said twice\n" + "never again " * 50])
    nodes = [n for *_, found in lines._filled_lines(iter([pa.RecordBatch.from_arrays([texts], ["text"])])) for n in found.tolist()]
    pick = lines._texts_of_lines(lambda names: names == nodes[1])
    found = [row for batch in pick(iter([pa.RecordBatch.from_arrays([texts], ["text"])])) for row in batch.to_pylist()]
    assert found == [{"node": nodes[1], "text": "said twice"}]


def test_repeated_lines_are_found_in_two_readings_of_the_documents(spark):
    """One reading for the keys, one for the places and texts of lines."""
    readings = spark.sparkContext.accumulator(0)

    def read(text):
        readings.add(1)
        return text
    rows = [(i, f"said by all\n{chr(97 + i) * 9}") for i in range(20)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("text", F.udf(read, "string").asNondeterministic()("text"))
    found = sorted((r["doc_id"], r["line"]) for r in lines.repeated_lines(docs).collect())
    assert found == [(i, 0) for i in range(1, 20)]
    assert readings.value == 2 * len(rows)


def test_documents_that_lose_no_line_stay_where_they_are(spark):
    rows = [(i, f"{i * 7919} alone") for i in range(60)] + [(60 + i, f"said twice\nown {i * 104729}") for i in range(2)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumn("part", F.spark_partition_id())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = lines.drop_repeated_lines(docs).withColumn("now", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(found) == 62 and len({r["part"] for r in found}) == 3
    assert len({(r["part"], r["now"]) for r in found if r["doc_id"] < 60}) == len({r["now"] for r in found if r["doc_id"] < 60}) == 3


def test_only_unlinked_nodes_with_like_sketches_are_compared():
    texts = ["one line of some length", "one line of some length!", "quite another text", "one line of some length?"]
    rows = pa.RecordBatch.from_arrays([pa.array(range(4)), pa.array(texts)], ["node", "text"])
    cell = pa.Table.from_batches(minhash.sketched(lines._line_shingles)(iter([rows]))).append_column(
        "own", pa.array([0, 0, 2, 3])).append_column("cell", pa.array([5] * 4))
    pairs = [tuple(row.values()) for batch in minhash.likely_pairs(0.8)(iter(cell.to_batches())) for row in batch.to_pylist()]
    assert sorted(pairs) == [(0, 3), (1, 3)]


def test_sketches_never_hide_a_like_pair():
    r = random.Random(3)
    texts = [text for _, text in made_up_docs(150)] + ["".join(r.choice("ab") for _ in range(n)) for n in range(40)]
    rows = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["node", "text"])
    found = pa.Table.from_batches(minhash.sketched(lines._line_shingles)(iter([rows]))).to_pydict()
    sets = [grams(text) if text else set() for text in texts]
    assert found["size"] == [len(s) for s in sets]
    for i in range(len(texts)):
        for j in range(i):
            differing = sum(((found[name][i] ^ found[name][j]) & (1 << 64) - 1).bit_count() for name in minhash.SKETCH)
            assert differing <= len(sets[i] ^ sets[j])
