"""Benchmark passages in documents against a comparison of all windows.  All texts are made up."""

import random
import re

import pytest

from scorelake.llm import leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def cut(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, size=10):
    words, hit, named = cut(text), set(), set()
    for item, passage in items:
        run = cut(passage)
        if not run:
            continue
        for a in range(max(1, len(run) - size + 1)):
            window = run[a:a + size]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    named |= {str(item)} - {"None"}
    return len(words), hit, sorted(named)


@pytest.fixture(scope="module")
def tables(spark):
    r = random.Random(4)
    vocabulary = ["the", "of", "a", "Über", "x1", "émile", "ζήτα", *("w%d" % i for i in range(12))]
    say = lambda n: " ".join(r.choice(vocabulary) for _ in range(n))
    items = [(i, say(r.randint(9, 30))) for i in range(20)]
    items += [(20, "the of"), (21, "solo"), (22, None), (23, " .,! "), (10, items[3][1]), (None, say(12)), (24, "the " * 15),
              (25, "Ends. With-these; three"), (26, items[0][1] + " more")]
    texts = [None, "", " \n", "solo", "SOLO!", "übER the Of", "the " * 40, "Émile " + items[0][1].upper(), "with these three",
             items[24][1], say(3000)]
    for _ in range(40):
        _, passage = r.choice(items[:20])
        words = passage.split()
        a, b = sorted(r.sample(range(len(words) + 1), 2))
        texts.append(f"{say(r.randint(0, 30))} {', '.join(words[a:b])}\n{say(r.randint(0, 20))}")
    docs = [(i, text, "x", 3) for i, text in enumerate(texts)]
    docs += [docs[7], docs[7], (None, items[1][1], "x", 3)]
    return docs, items


def test_equals_comparison_of_all_windows(spark, tables):
    docs, items = tables
    found = leaks.find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string, words string, row int"),
                             spark.createDataFrame(items, "item_id bigint, text string")).collect()
    result = sorted((str(r["doc_id"]), r["n_words"], sorted(i for s in r["spans"] for i in range(s["start"], s["end"])), r["items"])
                    for r in found)
    assert result == sorted((str(d), n, sorted(hit), named) for d, text, *_ in docs for n, hit, named in [expected(text, items)])
    assert sum(bool(r["spans"]) for r in found) > 20


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame([(1, "some words")], "doc_id bigint, text string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    only, = leaks.find_leaks(docs, items).collect()
    assert (only["n_words"], only["spans"], only["items"]) == (2, [], [])
    assert leaks.find_leaks(docs.limit(0), spark.createDataFrame([(1, "a b")], items.schema)).collect() == []


def test_stays_with_built_in_functions(spark, tables, capsys):
    docs, items = tables
    leaks.find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string, words string, row int"),
                     spark.createDataFrame(items, "item_id bigint, text string")).explain()
    assert "Python" not in (plan := capsys.readouterr().out) and "Arrow" not in plan
