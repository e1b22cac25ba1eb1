"""The manifest against trees built whole, level by level."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cinerank.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def root_and_siblings(leaves, place=None):
    siblings = []
    while len(leaves) > 1:
        runs = [leaves[n : n + 3] for n in range(0, len(leaves), 3)]
        if place is not None:
            siblings += [x for n, x in enumerate(runs[place // 3]) if n != place % 3]
            place //= 3
        leaves = [sha("".join(run)) for run in runs]
    return leaves[0], siblings


def plain(rows):
    """Proof, subroot, root and version of each (group, key), with whole trees."""
    groups = {}
    for key, group, digest, revised in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        groups.setdefault(group, []).append((key, digest, revised))
    subroots = [root_and_siblings([d for _, d, _ in own])[0] for own in groups.values()]
    root = root_and_siblings(subroots)[0]
    found = {}
    for at, (group, own) in enumerate(groups.items()):
        digests = [d for _, d, _ in own]
        for place, (key, _, revised) in enumerate(own):
            changed = root_and_siblings([*digests[:place], revised or digests[place], *digests[place + 1 :]])[0]
            version = root_and_siblings([*subroots[:at], changed, *subroots[at + 1 :]])[0]
            siblings = root_and_siblings(digests, place)[1] + root_and_siblings(subroots, at)[1]
            found[group, key] = ("".join(siblings), subroots[at], root, version)
    return found


def traced(spark, rows, **options):
    schema = "key long, group string, digest string, revised string"
    found = manifest.trace(spark.createDataFrame(rows, schema).repartition(3), **options)
    groups = {r[0]: r[1] for r in rows}
    own = found.withColumn("again", manifest.fold(F.col("digest"), F.col("left"), F.col("right")))
    out = {}
    for r in own.collect():
        assert r.again == r.root
        out[groups[r.key], r.key] = ("".join(a + b for a, b in zip(r.left, r.right)), r.subroot, r.root, r.version)
    return out


@pytest.mark.parametrize("height", [1, 2, 7])
def test_trees_of_any_size(spark, height):
    rows, key = [], 0
    for group, members in {None: 1, "b": 3, "B": 4, "é": 28, "": 9, "hot": 90}.items():
        for _ in range(members):
            key += 7 if key % 2 else 4
            rows.append((key, group, sha(f"row {key}"), sha(f"changed {key}") if key % 3 == 0 else None))
    assert traced(spark, rows, most=height) == plain(rows)


def test_versions_share_nodes():
    tree = manifest.grow([sha(str(n)) for n in range(20)], 3)
    version = manifest.revise(tree, manifest.turns(10, 3), sha("new"))
    same = lambda a, b: (a is b) + (0 if a is b else sum(same(x, y) for x, y in zip(a.children, b.children)))
    # Two neighbours at each level stay; only the leaf and its ancestors are new.
    assert same(tree, version) == 6 and version.digest != tree.digest
    assert manifest.revise(tree, manifest.turns(10, 3), sha("10")) == tree


def test_one_row_and_none(spark):
    (only,) = traced(spark, [(5, "a", sha("x"), sha("y"))]).values()
    assert only == ("", sha("x"), sha("x"), sha("y"))
    assert traced(spark, []) == {}


def test_digest_of_odd_values(spark):
    rows = spark.createDataFrame([(1, None, "é\n"), (None, "", None)], "a long, b string, c string")
    found = [r[0] for r in rows.select(manifest.digest([F.col("a"), F.col("b"), F.col("c")])).collect()]
    assert found == [sha("1:1-3:é\n"), sha("-0:-")]


def test_repeated_keys(spark):
    rows = spark.createDataFrame([(1, "a", sha("x"), None)] * 2 + [(None, "a", sha("z"), None)], "key long, group string, digest string, revised string")
    assert {r.root for r in manifest.trace(rows).collect()} == {sha(sha("z") + 2 * sha("x"))}
