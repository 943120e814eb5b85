import math
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linkqa.operators import similarity
from linkqa.operators.assignment import best_one_to_one
from linkqa.operators.similarity import similar_pairs, words_of
from linkqa.plans import text_linkage as tl
from linkqa.plans.deeds import latest_deeds
from linkqa.sources.tables import read_table


def all_similar(a: dict, b: dict, least: float) -> dict:
    """Similarities of all pairs, by comparing each with each."""
    sets = [*a.values(), *b.values()]
    weight = {w: math.log(len(sets) / n) for w, n in Counter(w for s in sets for w in s).items()}
    weigh = lambda s: math.fsum(weight[w] for w in s)
    own = {s: weigh(s) for s in set(sets)}
    out = {}
    for i, s in a.items():
        for j, t in b.items():
            common = weigh(s & t)
            if common and common / (own[s] + own[t] - common) >= least:
                out[i, j] = common / (own[s] + own[t] - common)
    return out


def registry_words(spark, root, table) -> dict:
    rows = latest_deeds(read_table(spark, root, table), tl.TEXTS).collect()
    return {r.deed_id: frozenset(re.findall(r"[^\W_]+", " ".join(r[c] or "" for c in tl.TEXTS).upper())) for r in rows}


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_candidates_match_all_comparisons(spark, request, tables):
    root = request.getfixturevalue(tables)
    a, b = (registry_words(spark, root, t) for t in ("src_deeds", "tgt_deeds"))
    want = all_similar(a, b, 0.5)
    rows = tl.registry_candidate_search(spark, root).collect()
    got = {(r.src_deed_id, r.tgt_deed_id): r.similarity for r in rows}
    assert len(got) == len(rows) and want and not got.keys() - want.keys()
    assert all(abs(s - want[k]) < 1e-9 for k, s in got.items())
    assert len(got) >= 0.97 * len(want)
    assert not [k for k in want.keys() - got.keys() if a[k[0]] == b[k[1]]]


def test_odd_texts(spark):
    long = " ".join(f"w{i}" for i in range(20_000))
    rows = [(1, "Élan-Å 12"), (2, None), (3, ""), (4, "a a B"), (5, "-- ,"), (6, long), (7, "zoë")]
    df = spark.createDataFrame(rows, "id long, text string").withColumn("words", words_of("text")).drop("text")
    words = {r.id: r.words for r in df.collect()}
    assert words[1] == ["12", "Å", "ÉLAN"] and words[4] == ["A", "B"] and words[2] == words[3] == words[5] == []
    got = sorted(map(tuple, similar_pairs(df, df, 0.5).collect()))
    assert got == [(i, i, 1.0) for i in (1, 4, 6, 7)]
    assert similar_pairs(df.limit(0), df, 0.5).isEmpty() and similar_pairs(df.where("id = 4"), df.where("id = 4"), 0.5).isEmpty()


def test_copies_meet_in_one_class(spark):
    """A third of the rows has the same words; each pair of copies comes once."""
    text = F.when(F.col("id") % 3 == 0, "same words").otherwise(F.concat(F.lit("x"), F.col("id")))
    df = spark.range(90).select("id", words_of(text).alias("words"))
    assert similar_pairs(df, df, 0.5).count() == similar_pairs(df, df, 0.5).distinct().count() == 30 * 30 + 60


def test_the_same_words_make_one_key():
    """Any two of these three words weigh enough, so that all draws together make three keys at most."""
    words = pa.RecordBatch.from_pydict({"class": [1], "hashes": [[11, 22, 33]], "weights": [[5.0, 5.0, 5.0]], "total": [15.0]})
    keys = [k for b in similarity._keys_of(6.0, 0.5)(iter([words])) for k in b.column("key").to_pylist()]
    assert 1 <= len(keys) == len(set(keys)) <= 3


def test_auction_comes_close_to_the_best_choice(spark):
    import random

    draw = random.Random(5)
    groups = []
    for g in range(40):
        n = draw.randint(1, 5)
        alike = g % 4 == 0
        groups.append({(i, j): 0.9 if alike else round(draw.uniform(0.5, 1), 3) for i in range(n) for j in range(5) if alike or draw.random() < 0.7})
    best = sum(max(sum(g.get((i, j), 0) for i, j in enumerate(p)) for p in permutations(range(5))) for g in groups)
    rows = [(10 * k + i, 10 * k + j, w) for k, g in enumerate(groups) for (i, j), w in g.items()]
    pairs = spark.createDataFrame(rows, "a long, b long, weight double")
    links = best_one_to_one(pairs, 0.5).collect()
    assert len({r.a for r in links}) == len({r.b for r in links}) == len(links)
    assert {tuple(r) for r in links} <= set(rows)
    assert best / 1.04 - 1e-6 <= sum(r.weight for r in links) <= best + 1e-6
    assert best_one_to_one(pairs.limit(0), 0.5).isEmpty()


def test_a_standard_text_does_not_bring_all_its_records_together(spark, monkeypatch):
    """A third of the records has the same ten words besides names of its own (made up for this test)."""
    compared = []
    store = similarity.stored

    def noted(df):
        out = store(df)
        if out.columns == ["class_a", "class_b"]:
            compared.append(out.count())
        return out

    monkeypatch.setattr(similarity, "stored", noted)
    n = 1500
    trust = F.when(F.col("id") % 3 == 0, "the living trust as declared and dated under this deed").otherwise("")
    names = F.concat_ws(" ", *[F.concat(F.lit(c), F.abs(F.xxhash64("id", F.lit(c))) % n) for c in "abcd"])
    df = spark.range(n).select("id", words_of(trust, names).alias("words"))
    got = {(r.id_a, r.id_b) for r in similar_pairs(df, df, 0.5).collect()}
    assert {(i, i) for i in range(n)} <= got
    # the records with the standard text make 250,000 pairs among themselves
    assert compared[0] < 10 * n
