"""Greedy redundancy pruning against a plain-Python version of the rule."""

import re

from panelcraft.jobs import screens as J
from panelcraft.operators.screens import prune_redundant


def _key(name):
    return (len(re.sub(r"[A-Za-z0-9_]", "", name)), len(name))


def brute_force(edges, names, thr=0.9):
    dropped = set()
    for v, f1, f2 in sorted(((-v, f1, f2) for f1, f2, v in edges if v >= thr)):
        if f1 not in dropped and f2 not in dropped:
            dropped.add(f2 if _key(f2) > _key(f1) else f1)
    return sorted(n for n in names if n not in dropped)


def _run(spark, edges, names):
    df = spark.createDataFrame(edges, "f1 string, f2 string, mean_abs_corr double")
    rows = prune_redundant(df, names).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    return [r.feature for r in rows]


def test_chain_keeps_first_and_last(spark):
    assert _run(spark, [("a", "bb", 0.99), ("bb", "ccc", 0.95)], ["a", "bb", "ccc"]) == ["a", "ccc"]


def test_full_tie_drops_first_name(spark):
    assert _run(spark, [("aa", "bb", 0.95)], ["aa", "bb"]) == ["bb"]


def test_punctuation_counts_before_length(spark):
    edges = [("x-y", "longname", 0.97), ("longname", "q", 0.2)]
    names = ["x-y", "longname", "q"]
    assert _run(spark, edges, names) == brute_force(edges, names)


def test_matches_brute_force_on_panel(spark, roots):
    for data in ("odd", "sf0.01"):
        root = roots[data]
        corr = J.mean_abs_corr(spark, root).collect()
        from panelcraft.sources.tables import read_panel
        from panelcraft.spec import DEFAULT_SPEC

        names = DEFAULT_SPEC.characteristics(read_panel(spark, root))
        got = [r.feature for r in J.prune_redundant(spark, root).orderBy("position").collect()]
        want = brute_force([(r.f1, r.f2, r.mean_abs_corr) for r in corr], names)
        assert got == want
