import datetime as dt

from linkqa.session import fresh_path
from linkqa.sources.schemas import DEED_PAIRS
from linkqa.sources.tables import read_table
from linkqa.streaming import parcel_clusters as pc


def expected(rows) -> set:
    """The clusters after all rows, by walking over the edges."""
    latest, first = {}, {}
    for r in rows:
        if r.pair_id not in latest or r.scored_at > latest[r.pair_id].scored_at:
            latest[r.pair_id] = r
        if r.apn_lev_ratio_score == 0:
            first[r.pair_id] = min(first.get(r.pair_id, r.scored_at), r.scored_at)
    near, since = {}, {}
    for p, r in latest.items():
        if r.apn_lev_ratio_score == 0:
            ends = ("A:" + r.src_deed_key, "B:" + r.tgt_deed_key)
            for one, other in (ends, ends[::-1]):
                near.setdefault(one, set()).add(other)
                since[one] = min(since.get(one, first[p]), first[p])
    out, seen = set(), set()
    for node in near:
        group, todo = set(), [node]
        while todo and node not in seen:
            n = todo.pop()
            if n not in group:
                group.add(n)
                todo.extend(near[n])
        seen |= group
        out |= {(n, since[n], min(group, key=lambda m: (since[m], m)), len(group)) for n in group}
    return out


def clusters(spark, out) -> list:
    return [tuple(r) for r in pc.read_parcel_clusters(spark, out).collect()]


def test_whole_table_as_one_stream(spark, odd):
    got = [tuple(r) for r in pc.parcel_clusters_stream(spark, odd).collect()]
    assert set(got) == expected(read_table(spark, odd, "deed_pairs").collect()) and len(got) == len(set(got)) > 0


def test_clusters_grow_merge_and_split_in_any_batches(spark):
    """Made-up scorings: (pair, A, B, score, day)."""
    batches = [
        [(1, "a", "x", 0.0, 3), (2, "b", "y", 0.0, 2), (9, "z", "z", 0.4, 1)],
        [(3, "a", "y", 0.0, 5), (4, "c", "w", 0.0, 6)],  # the first two clusters merge
        [(2, "b", "y", 0.5, 7), (4, "c", "w", None, 8), (3, "a", "y", 0.0, 5)],  # b leaves, c and w have no edge
        [(2, "b", "y", 0.0, 4), (5, "d", "x", 0.0, 1)],  # a late scoring that is out of date, and an older link
    ]

    def frame(rows):
        full = [{"pair_id": p, "src_deed_key": a, "tgt_deed_key": b, "apn_lev_ratio_score": s, "scored_at": dt.datetime(2024, 1, d), "batch_id": "b"} for p, a, b, s, d in rows]
        return spark.createDataFrame([tuple(r.get(c) for c in DEED_PAIRS.fieldNames()) for r in full], DEED_PAIRS)

    out, seen = fresh_path(spark, "clusters"), []
    for n, rows in enumerate(batches):
        seen += frame(rows).collect()
        for _ in range(2 if n == 2 else 1):  # the third batch runs again, as after a stop
            pc.merge_pairs(frame(rows), n, out)
        got = clusters(spark, out)
        assert set(got) == expected(seen) and len(got) == len(set(got))
