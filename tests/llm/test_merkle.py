"""The manifest of a dataset equals one built level by level in plain Python, and proofs notice changes."""

import hashlib

from pyspark.sql import functions as F

from quarry.llm import jobs, merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, path string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i:i + 8])) for i in range(0, len(out[-1]), 8)])
    return out


def siblings(tree, place):
    found = ""
    for level in tree[:-1]:
        start = place // 8 * 8
        found += "".join(level[start:place] + level[place + 1:start + 8])
        place //= 8
    return found


def expected(rows):
    """doc_id -> leaf, subroot, root, digest of the proof."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0)):
        groups.setdefault(row[2], []).append(row)
    leaf = lambda row: digest("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row[:5]))
    trees = [levels([leaf(row) for row in group]) for group in groups.values()]
    top = levels([tree[-1][0] for tree in trees])
    return {row[0]: (tree[0][i], tree[-1][0], top[-1][0], digest(siblings(tree, i) + siblings(top, k)))
            for k, (tree, group) in enumerate(zip(trees, groups.values())) for i, row in enumerate(group)}


def check(spark, rows):
    docs = spark.createDataFrame([(*row, row[4], "a column named like a helper's") for row in rows], SCHEMA).repartition(5)
    got = jobs.verify_received(docs).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == expected(rows)
    assert len(got) == len(rows) and all(r.verified and r.folded_root == r.root for r in got)


def test_equals_plain_version(spark):
    # One language holds most rows and needs more than one written level.
    rows = [(7 * i, "web", "en" if i % 3 else ["de", None][i % 2], i if i % 5 else None, f"Text é {i}")
            for i in range(900)]
    check(spark, rows + [(-1, None, "fr", None, None), (None, "web", "en", 3, "")])


def test_runs_of_one_and_full_runs(spark):
    for count in (1, 8, 9, 64, 65):
        check(spark, [(i, "s", "en", 1, "t") for i in range(count)])


def test_more_groups_than_one_run(spark):
    check(spark, [(i, "s", f"l{i % 11}", 1, "t") for i in range(30)])


def test_changed_text_is_noticed(spark):
    docs = spark.createDataFrame([(i, "s", "en", 4, "Text", "text" if i % 4 == 0 else "Text", "") for i in range(20)], SCHEMA)
    assert {r.doc_id for r in jobs.verify_received(docs).where(~F.col("verified")).collect()} == set(range(0, 20, 4))


def test_repeated_rows_and_empty_table(spark):
    rows = [(5, "s", "en", 4, "Text", "Text", "")] * 20
    got = jobs.verify_received(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 20 and all(r.verified for r in got)
    assert jobs.verify_received(spark.createDataFrame([], SCHEMA)).count() == 0


def test_order_of_groups_is_by_bytes(spark):
    leaves = spark.createDataFrame([("é", 1, "a"), ("z", 1, "b"), ("Z", 1, "c"), (None, 1, "d")], "g string, k int, leaf string")
    assert merkle.manifest(leaves, "g", "k").first().root == digest("dcba")
