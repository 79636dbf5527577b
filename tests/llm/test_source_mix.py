import pytest

from vitrina.llm import source_mix as m


def targets_by_hand(sizes, weights, share, epochs):
    """Share out by weight, stop full sources, share the excess again, until none is above."""
    goal = dict.fromkeys(sizes, 0.0)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, open_sources = share * sum(sizes.values()), set(sizes)
    while left > 1e-9 and open_sources:
        total = sum(weight[s] for s in open_sources)
        for s in open_sources:
            goal[s] += left * weight[s] / total
        left = sum(max(0.0, goal[s] - epochs * sizes[s]) for s in open_sources)
        full = {s for s in open_sources if goal[s] >= epochs * sizes[s]}
        for s in full:
            goal[s] = epochs * sizes[s]
        open_sources -= full
    return goal


def test_targets_and_taken_words(documents):
    # Sources of very different sizes, made up for the test; one is NULL and one has no words.
    docs = documents(*[(i, "w " * (i % 40), "en", s) for i, s in enumerate(["a", "b", "b", None, "c", "d", "d", "d"] * 150)],
                     (5000, None, "en", "empty"), (5001, "", "en", "empty"))
    rows = m.mix_sources(docs).collect()
    sizes = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
    goal = targets_by_hand(sizes, (5, 2, 1), 1.5, 2)
    assert len(rows) == docs.count()
    for source, size in sizes.items():
        mine = [r for r in rows if r.source == source]
        assert {r.source_size for r in mine} == {size}
        assert all(r.target == pytest.approx(goal[source]) for r in mine)
        assert abs(sum(r.copies * r["size"] for r in mine) - goal[source]) <= 20
        taken = {r.copies for r in mine if r["size"]}
        assert not taken or max(taken) - min(taken) <= 1
    again = m.mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_mixed_corpus_repeats_whole_rows(documents):
    docs = documents((1, "a b c", "en", "x"), (2, "d e f", "en", "x"), (None, "g", "en", None))
    taken = {r.doc_id: r.copies for r in m.mix_sources(docs).collect()}
    mixed = m.mixed_corpus(docs).collect()
    assert {i: sum(r.doc_id == i for r in mixed) for i in taken} == taken
    assert m.mixed_corpus(docs.limit(0)).count() == 0


def test_low_weights_spread_over_the_ranges(documents):
    docs = documents(*[(i, f"<b>|{i}|</b> <i>") for i in range(2000)])
    fullest = m.sized_documents(docs, 1).groupBy("bin").count().agg({"count": "max"}).first()[0]
    assert fullest < 40
