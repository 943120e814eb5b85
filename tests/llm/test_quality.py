import random
from collections import Counter

import numpy as np

from linkqa.llm import quality


def expected(text):
    words = (text or "").encode().split()
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often, repeated = Counter(runs), set()
    for i, r in enumerate(runs):
        if often[r] > 1:
            repeated.update(range(i, i + 5))
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    return (
        len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""),
        len(lines) - len(set(lines)), len(repeated),
    )


def test_counts(spark, small, odd_docs):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("text").unionByName(odd_docs.select("text"))
    for (text,) in docs.collect():
        assert quality.counts(text or "") == expected(text)


def test_outliers_go_and_usual_texts_stay(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(900):
        words = ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 8))) for _ in range(rnd.randint(12, 300))]
        junk = i % 5 == 0
        rows.append((i, " ".join(w + "###" if junk else w for w in words), ["en", "de"][i % 2], ["a", "b", None][i % 3]))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == {i for i in range(900) if i % 5}


def prose(rnd, n, symbols=0.0):
    """Invented texts; ``symbols``: about how many symbols a word has."""
    texts = []
    for _ in range(n):
        words = ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 8))) for _ in range(rnd.randint(40, 300))]
        share = symbols * rnd.uniform(0.7, 1.3)
        texts.append(" ".join(w + "#" * (int(share) + (rnd.random() < share % 1)) for w in words))
    return texts


def test_junk_goes_where_it_is_two_fifths_of_a_source(spark):
    rnd = random.Random(5)
    texts = prose(rnd, 360) + prose(rnd, 240, symbols=3)
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == set(range(360))


def table(spark, **sources):
    rows = [(f"{name}{i}", t, "en", name) for name, texts in sources.items() for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id string, text string, lang string, source string")


def kept_of(docs):
    return Counter(r.source for r in quality.keep_good(docs).collect())


def test_small_sources_beside_a_large_one(spark):
    rnd = random.Random(6)
    sources = {
        "large": prose(rnd, 600), "junk": prose(rnd, 40, symbols=3), "mixed": prose(rnd, 24) + prose(rnd, 16, symbols=3),
        "style": prose(rnd, 40, symbols=0.1), "few": prose(rnd, 3),
    }
    assert kept_of(table(spark, **sources)) == {"large": 600, "mixed": 24, "style": 40, "few": 3}


def test_one_text_more_changes_no_verdict(spark):
    rnd = random.Random(7)
    large, style = prose(rnd, 600), prose(rnd, 100, symbols=0.8)
    for n in (99, 100):
        assert kept_of(table(spark, large=large, style=style[:n])) == {"large": 600, "style": n}


def usual(x):
    """Size, centre and covariances of the closest half of the rows of ``x``."""
    centre, spread = np.array([np.sort(v)[-(-len(x) // 2) - 1] for v in x.T]), np.zeros((4, 4))
    for _ in range(quality.STEPS):
        away = x - centre
        distance = np.einsum("ni,ij,nj->n", away, inverse(spread), away)
        half = x[distance <= np.sort(distance)[-(-len(x) // 2) - 1]]
        centre, spread = half.mean(axis=0), np.cov(half.T, bias=True).reshape(4, 4)
    return len(x), centre, spread


def inverse(spread):
    return np.linalg.inv(quality.CONSISTENCY * spread + np.diag(np.square(quality.LEAST_SPREAD)))


def drawn(own, prior):
    weight = own[0] / (own[0] + quality.PRIOR)
    return own[0], *(weight * a + (1 - weight) * b for a, b in zip(own[1:], prior[1:]))


def test_verdicts_match_numpy(spark, small):
    rows = quality.document_quality(spark, small).join(spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang", "source"), "doc_id").collect()
    usable = [r for r in rows if not r.base_failed]
    n = np.array([r.n_words for r in usable]) + 40.0
    column = lambda name: np.array([r[name] for r in usable], float)
    x = np.array([
        np.log((column("word_chars") + 200) / n), np.sqrt(column("n_symbols") / n), np.log1p(column("n_dup_lines")),
        np.sqrt(column("n_repeat_words") / n),
    ]).T
    langs, groups = (np.array([str(k) for k in keys]) for keys in ([r.lang for r in usable], [(r.lang, r.source) for r in usable]))
    whole, agree = usual(x), []
    for lang in set(langs):
        of_lang = drawn(usual(x[langs == lang]), whole)
        for group in set(groups[langs == lang]):
            own = groups == group
            _, centre, spread = drawn(usual(x[own]), of_lang)
            away = x[own] - centre
            kept = np.einsum("ni,ij,nj->n", away, inverse(spread), away) <= quality.CUT
            agree += [k == r.kept for k, r in zip(kept, [u for u, o in zip(usable, own) if o])]
    assert len(agree) == len(usable) and np.mean(agree) > 0.995  # ties within a half may go either way


def test_corpus(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    rows = {r.doc_id: r for r in quality.document_quality(spark, small).collect()}
    for doc_id, text in docs.select("doc_id", "text").collect():
        r, want = rows[doc_id], expected(text)
        assert tuple(r[1:6]) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.kept and r.base_failed)
    labels = spark.read.parquet(f"{small}/labels.parquet").collect()
    good = [rows[x.doc_id].kept for x in labels if x.quality == 1 and not rows[x.doc_id].base_failed]
    bad = [rows[x.doc_id].kept for x in labels if x.quality == 0]
    assert sum(good) == len(good) and sum(bad) < 0.3 * len(bad)


def test_odd_rows(odd_docs, repeated_docs, no_docs):
    for docs in (odd_docs, repeated_docs, no_docs):
        kept = quality.keep_good(docs)
        assert kept.columns == docs.columns
        assert kept.exceptAll(docs).isEmpty()
