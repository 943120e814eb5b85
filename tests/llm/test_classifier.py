import zlib
from itertools import product

import numpy as np
import pytest

from linkqa.llm import classifier


def by_all_labellings(lines, weights):
    """Chances of good lines, and the logarithm of the sum over all labellings, one text after another."""
    score, follow = lines.features @ weights[:-4], weights[-4:].reshape(2, 2)
    good, totals, start = [], [], 0
    for n in lines.counts:
        own, parts = score[start : start + n], {}
        for y in product((0, 1), repeat=int(n)):
            parts[y] = np.exp(own @ np.array(y) + sum(follow[a, b] for a, b in zip(y, y[1:])))
        total = sum(parts.values())
        good += [sum(v for y, v in parts.items() if y[i]) / total for i in range(n)]
        totals.append(np.log(total))
        start += n
    return np.array(good), np.array(totals)


TEXTS = [b"", b"one line", b"a\n\nB!! B!! | |\na\na", "é\n1 2 3".encode(), b"\n" * 6, b"x y\n" * 7 + b"%%% %%%"]


def test_inference_matches_all_labellings():
    lines = classifier.describe(TEXTS)
    weights = np.random.default_rng(1).normal(size=classifier.WEIGHTS)
    good, pairs, _, total = classifier.infer(lines, weights)
    expected, totals = by_all_labellings(lines, weights)
    assert np.allclose(good, expected) and np.allclose(total, totals)
    first = np.cumsum(lines.counts) - lines.counts
    inner = np.setdiff1d(np.arange(len(good)), first)
    assert np.allclose(pairs[inner].sum(axis=1)[:, 1], good[inner]) and not pairs[first].any()


def test_gradient():
    lines, labels = classifier.describe(TEXTS), np.array([0, 1, 0, 1, 1, 0])
    weights = np.random.default_rng(2).normal(size=classifier.WEIGHTS)
    found = classifier.likelihood(lines, labels, weights)
    for i, step in enumerate(np.eye(classifier.WEIGHTS) * 1e-5):
        up, down = (classifier.likelihood(lines, labels, weights + s)[0] for s in (step, -step))
        assert found[1 + i] == pytest.approx((up - down) / 2e-5, abs=1e-4)


def test_texts_are_described_one_by_one():
    together = classifier.describe(TEXTS)
    alone = [classifier.describe([t]) for t in TEXTS]
    assert np.array_equal(together.features, np.concatenate([x.features for x in alone]))
    assert together.counts.tolist() == [t.count(b"\n") + 1 for t in TEXTS]


def test_learns_from_made_up_texts(spark):
    """Good texts are plain words, bad ones shout; each has a line of the other kind."""
    rng = np.random.default_rng(3)

    def text(good):
        words = lambda: [["tree", "house", "river", "of", "the"][i] for i in rng.integers(0, 5, 12)]
        rows = [" ".join(words() if good else [w.upper() + "!!" for w in words()]) for _ in range(6)]
        return "\n".join([*rows, "THE END!!" if good else "the end"])

    rows = [(int(i % 3 > 0), text(i % 3 > 0)) for i in range(240)]
    rows += [(None, "no label"), (7, "another label"), (1, None), (0, "")]
    weights = classifier.train(spark.createDataFrame(rows[:120] + rows[240:], "label int, text string").repartition(3))
    test = spark.createDataFrame([(i, t, "x") for i, (_, t) in enumerate(rows[120:240])], "doc_id long, text string, score string")
    scores = {r.doc_id: r.score for r in classifier.score(test, weights).collect()}
    assert all((scores[i] > 0.5) == (label == 1) for i, (label, _) in enumerate(rows[120:240]))


def test_odd_texts(spark, odd_docs, repeated_docs, no_docs):
    nothing = classifier.train(spark.createDataFrame([], "label int, text string"))
    weights = np.random.default_rng(4).normal(size=classifier.WEIGHTS)
    for docs in (odd_docs, repeated_docs, no_docs):
        assert all(r.score == 0.5 for r in classifier.score(docs, nothing).collect())
        rows = classifier.score(docs, weights).collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
        by_text = {}
        for r in docs.select("doc_id", "text").collect():
            by_text.setdefault(r.doc_id, set()).add(r.text or "")
        for r in rows:
            alone = []
            for t in by_text[r.doc_id]:
                lines = classifier.describe([t.encode()])
                alone.append(np.average(classifier.infer(lines, weights)[0], weights=lines.sizes + 1.0))
            assert any(r.score == pytest.approx(x) for x in alone)


def test_held_out_accuracy(spark, small):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{small}/labels.parquet").collect()}
    rows = classifier.document_scores(spark, small).collect()
    assert len(rows) == 1000
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and r.predicted == (r.score >= 0.5)
    tested = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in labels]
    assert len(tested) > 80 and np.mean([a == b for a, b in tested]) > 0.96
