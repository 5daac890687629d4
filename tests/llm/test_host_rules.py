"""Measures match a plain count, and hosts that mostly fail lose their documents."""

import re
from collections import Counter

from quarry.llm import host_rules

SCHEMA = "doc_id long, text string, source string, kept string"


def plain(text):
    text = text or ""
    word = r"[^\x20\x09-\x0D]+"
    words = re.findall(word, text)
    lines = [x for x in text.split("\n") if re.search(word, x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    hit = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def test_measures(spark):
    texts = [None, "", "\n \n", "a b c a b c", "é é\né é\n é é\né é", "x" * 70_000, "a b | c\r\nd", "# a\n\n# a\n# a",
             "no repeats here at all", "one\ntwo\none\n"] + ["w%d ab cd " % (i % 7) * (i % 40) for i in range(300)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    rows = host_rules.measure(docs).orderBy("doc_id").collect()
    assert [tuple(r.measures) for r in rows] == [plain(t) for t in texts]


def test_hosts_are_judged_on_all_their_documents(spark):
    good = " ".join(f"word{i}" for i in range(60))
    bad = "again and again " * 40
    rows = [(i, good, "fine", "x") for i in range(50)] + [(100 + i, bad if i % 10 else good, "junk", None) for i in range(100)]
    rows += [(300, good, None, None), (301, bad, "fine", None), (302, good, "new", None), (302, good, "new", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = host_rules.keep_good(docs)
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.collect())
    assert ids == [*range(50), 300, 302, 302]


def test_no_rows_and_no_hosts(spark):
    assert host_rules.keep_good(spark.createDataFrame([], SCHEMA)).count() == 0
    assert host_rules.keep_good(spark.createDataFrame([(1, None, None, None)], SCHEMA)).count() == 0
