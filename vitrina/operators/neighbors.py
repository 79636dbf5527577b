"""Exact nearest customers by cosine similarity, without storing or shuffling pairs of customers.

A task holds one block of targets, and all customers pass it block by block. There a target's articles
are looked up in lists of their buyers, the least bought first. What its
remaining articles can still add to a similarity is bounded by their share of
the target's vector. Once a customer met through those articles alone can't
reach the n best any more, their long lists of buyers are no longer walked:
only the customers already met get the rest of their similarity. A best seller
so costs a task little, however many customers bought it. The n best of earlier blocks
set the limit for later ones from the start.

Of each block only the customers that are among the n best so far stay, with their purchases. So when the
last block has passed, the task can also score what the nearest customers bought, and only results leave it.
Targets with equal purchases fall into one block and are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1e9
#: Customers of one block; a block's purchases must fit a task.
BLOCK = 50_000
#: Targets of one task; it holds the purchases of their nearest customers, and all customers are sent to each task.
TARGETS = 20_000
#: Pairs and scores that are handed on at a time.
CHUNK = 1 << 20
#: Articles with more than this share of a block's customers are also kept as a column of counts.
DENSE = 1 / 64
#: Lists of up to this many buyers are short.
SHORT = 256


def customer_vectors(matrix: DataFrame) -> DataFrame:
    """One row per customer of (customer_id, article_id, interaction_count): parallel arrays, and their squared norm."""
    pairs = F.array_sort(F.collect_list(F.struct("article_id", F.col("interaction_count").cast("int").alias("count"))))
    rows = matrix.groupBy("customer_id").agg(pairs.alias("pairs"))
    square = F.aggregate("pairs", F.lit(0).cast("long"), lambda s, p: s + p["count"].cast("long") * p["count"])
    return rows.select("customer_id", F.col("pairs.article_id").alias("articles"), F.col("pairs.count").alias("counts"), square.alias("square"))


def reached_by(values: np.ndarray, n: int) -> float:
    """A value that at least ``n`` of ``values`` reach, close to the n-th largest: the n-th largest maximum of small groups."""
    size = min(32, len(values) // (4 * n))
    if size < 2:
        return np.partition(values, -n)[-n] if len(values) >= n else -math.inf
    return np.partition(values[:len(values) // size * size].reshape(-1, size).max(axis=1), -n)[-n]


class Buyers:
    """The customers of a block by article."""

    def __init__(self, customers: pa.Table):
        customers = customers.take(pc.sort_indices(customers["customer_id"])).combine_chunks()
        self.ids = customers["customer_id"]
        self.square = customers["square"].to_numpy().astype(np.float64)
        self.per_unit = SCALE / np.sqrt(self.square)
        articles = pc.list_flatten(customers["articles"]).to_numpy()
        owner = np.repeat(np.arange(len(customers)), pc.list_value_length(customers["articles"]).to_numpy())
        order = np.argsort(articles, kind="stable")
        self.customer, self.count = owner[order], pc.list_flatten(customers["counts"]).to_numpy()[order].astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(articles))])
        self.columns: dict[int, np.ndarray] = {}
        self.walked = 0

    def length(self, article: int) -> int:
        return int(self.starts[article + 1] - self.starts[article]) if article + 1 < len(self.starts) else 0

    def column(self, article: int) -> np.ndarray:
        """Units of one article for every customer."""
        if article not in self.columns:
            column = np.zeros(len(self.ids), np.int32)
            part = slice(self.starts[article], self.starts[article + 1])
            column[self.customer[part]] = self.count[part]
            self.columns[article] = column
        return self.columns[article]

    def weights(self, dots: np.ndarray, customers: np.ndarray, square: float) -> np.ndarray:
        """Cosine similarity in units of 1e-9, rounded half up."""
        return np.floor(dots / np.sqrt(square * self.square[customers]) * SCALE + 0.5).astype(np.int64)

    def similar(self, articles: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and weights of all customers that share an article."""
        dots = np.zeros(len(self.ids), np.int64)
        for article, count in zip(articles.tolist(), counts.tolist()):
            if self.length(article):
                part = slice(self.starts[article], self.starts[article + 1])
                dots[self.customer[part]] += count * self.count[part]
        found = np.flatnonzero(dots)
        return found, self.weights(dots[found], found, float((counts.astype(np.int64) ** 2).sum()))

    def nearest(self, articles: np.ndarray, counts: np.ndarray, n: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Places and weights of the ``n`` most similar customers, the best first, ties by smaller ID.

        Customers with a weight under ``least`` may be left out.
        """
        square = float((counts.astype(np.int64) ** 2).sum())
        here = articles < len(self.starts) - 1
        articles, counts = articles[here], counts[here].astype(np.int64)
        starts, lengths = self.starts[articles], self.starts[articles + 1] - self.starts[articles]
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] > 0]
        # What this article and those after it can still add: a customer met only from here on has at most that cosine.
        left = np.sqrt(np.cumsum(counts[order[::-1]] ** 2)[::-1] / square) * SCALE + 2
        # Short lists are walked in one go. Finding the customers already met reads all places, so it must spare as many.
        short = int(np.searchsorted(lengths[order], SHORT, "right"))
        rest = np.cumsum(lengths[order[::-1]])[::-1]
        some, order = order[:short], order[short:]
        at = spread(starts[some], lengths[some])
        dots, walked, checked, met, reached = np.zeros(len(self.ids), np.int64), len(at), 0, None, least
        np.add.at(dots, self.customer[at], self.count[at] * np.repeat(counts[some], lengths[some]))
        lists = zip(*(x[order].tolist() for x in (articles, starts, lengths, counts)), left[short:].tolist(), rest[short:].tolist())
        for article, start, length, count, more, ahead in lists:
            if met is None and ahead >= len(self.ids):
                if not least and walked >= 2 * checked:
                    checked, reached = walked, self.reached(dots, square, n)
                if more < reached:
                    met = self.reaching(dots, square, reached - more)
            if met is None or length <= max(DENSE * len(self.ids), len(met)):
                units = self.count[start:start + length]
                np.add.at(dots, self.customer[start:start + length], units if count == 1 else count * units)
                walked += length
            else:
                dots[met] += count * self.column(article)[met]
                walked += len(met)
        self.walked += walked
        found = self.reaching(dots, square, least or self.reached(dots, square, n)) if met is None else met
        weights = self.weights(dots[found], found, square)
        best = weights >= max(least, 1)
        if best.sum() > n:
            best &= weights >= np.partition(weights, -n)[-n]
        found, weights = found[best], weights[best]
        order = np.lexsort((found, -weights))[:n]
        return found[order], weights[order]

    def reached(self, dots: np.ndarray, square: float, n: int) -> float:
        """A weight that at least ``n`` customers have, or 0."""
        return max(0.0, reached_by(dots * self.per_unit, n) / math.sqrt(square) - 1)

    def reaching(self, dots: np.ndarray, square: float, weight: float) -> np.ndarray:
        """Places of all customers with at least this weight, and of a few just under it."""
        return np.flatnonzero(dots * self.per_unit >= (weight - 2) * math.sqrt(square)) if weight > 2 else np.flatnonzero(dots != 0)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several runs, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def places_in_groups(groups: np.ndarray) -> np.ndarray:
    """1, 2, ... within each run of equal values."""
    first = np.flatnonzero(np.diff(groups, prepend=-1))
    return np.arange(len(groups)) - np.repeat(first, np.diff(first, append=len(groups))) + 1


class Nearest:
    """A block of targets and the ``n`` customers most similar to each among those that have passed.

    Row i says that ``customer[i]``, a row of ``held``, is number ``rank[i]`` for ``target[i]``, with similarity ``w[i]``.
    """

    def __init__(self, targets: pa.Table, n: int):
        self.n, self.names = n, pa.array([], pa.string())
        targets = self.numbered(targets)
        self.ids = targets["customer_id"].combine_chunks()
        self.offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(targets["articles"]).to_numpy())])
        self.articles, self.counts = (pc.list_flatten(targets[c]).to_numpy() for c in ("articles", "counts"))
        self.held = targets.slice(0, 0).select(["customer_id", "articles", "counts"])
        self.target = self.customer = self.w = self.rank = np.zeros(0, np.int64)
        kinds: dict[bytes, int] = {}
        #: Targets with equal purchases have the same number.
        self.kind = np.array([kinds.setdefault(a.tobytes() + c.tobytes(), len(kinds)) for _, a, c in self.vectors()], np.int64)

    def numbered(self, customers: pa.Table) -> pa.Table:
        """``customers`` with numbers for article IDs; the same ID always gets the same number."""
        lists = customers["articles"]
        found = pc.list_flatten(lists).combine_chunks().dictionary_encode()
        known = pc.index_in(found.dictionary, self.names)
        numbers, new = pc.fill_null(known, -1).to_numpy().copy(), pc.is_null(known)
        numbers[numbers < 0] = len(self.names) + np.arange(known.null_count)
        self.names = pa.concat_arrays([self.names, found.dictionary.filter(new)])
        numbers = numbers[found.indices.to_numpy()]
        offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())]).astype(np.int32)
        articles = pa.ListArray.from_arrays(pa.array(offsets), pa.array(numbers, pa.int32()))
        return customers.set_column(customers.column_names.index("articles"), "articles", articles)

    def vectors(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for i, (start, end) in enumerate(zip(self.offsets[:-1], self.offsets[1:])):
            yield i, self.articles[start:end], self.counts[start:end]

    def own_places(self, customers: pa.Array) -> np.ndarray:
        """Where each target stands in ``customers``, -1 for nowhere."""
        return pc.fill_null(pc.index_in(self.ids, customers), -1).to_numpy()

    def meet(self, customers: pa.Table) -> None:
        """Let another block of customers pass."""
        customers = self.numbered(customers)
        customers = customers.take(pc.sort_indices(customers["customer_id"])).combine_chunks()
        buyers, known = Buyers(customers), {}
        own = self.own_places(buyers.ids.combine_chunks())
        targets, places, weights = [self.target], [self.customer], [self.w]
        least = np.zeros(len(self.ids), np.int64)
        last = self.rank == self.n
        least[self.target[last]] = self.w[last]
        least_of_kind = np.full(len(self.ids), np.iinfo(np.int64).max)
        np.minimum.at(least_of_kind, self.kind, least)
        for i, articles, counts in self.vectors():
            kind = self.kind[i]
            if kind not in known:
                # One more, as the target may be among them.
                known[kind] = buyers.nearest(articles, counts, self.n + 1, int(least_of_kind[kind]))
            place, weight = known[kind]
            better = (place != own[i]) & (weight >= least[i])
            places.append(place[better] + len(self.held))
            weights.append(weight[better])
            targets.append(np.full(len(places[-1]), i))
        target, customer, w = map(np.concatenate, (targets, places, weights))
        # Only those that may stay are copied.
        used, customer = np.unique(customer, return_inverse=True)
        held = pa.concat_tables([self.held, customers.select(self.held.column_names)]).take(pa.array(used))
        by_id = np.empty(len(held), np.int64)
        by_id[pc.sort_indices(held["customer_id"]).to_numpy()] = np.arange(len(held))
        order = np.lexsort((by_id[customer], -w, target))
        rank = places_in_groups(target[order])
        order, self.rank = order[rank <= self.n], rank[rank <= self.n]
        self.target, self.w = target[order], w[order]
        used, self.customer = np.unique(customer[order], return_inverse=True)
        self.held = held.take(pa.array(used)).combine_chunks()

    def scores(self, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each target: articles, sums of similarity times units over the ``n`` nearest customers, and whether the target bought it."""
        near = self.rank <= n
        target, customer, w = self.target[near], self.customer[near], self.w[near]
        lengths = pc.list_value_length(self.held["articles"]).to_numpy().astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        articles, counts = (pc.list_flatten(self.held[c]).to_numpy().astype(np.int64) for c in ("articles", "counts"))
        # One place for each article, cleared again after each target.
        sums, last, bought = np.zeros(len(self.names), np.int64), np.zeros(len(self.names), np.int64), np.zeros(len(self.names), bool)
        first = np.flatnonzero(np.diff(target, prepend=-1))
        for start, end in zip(first.tolist(), [*first[1:].tolist(), len(target)]):
            i, some = int(target[start]), customer[start:end]
            at = spread(starts[some], lengths[some])
            found = articles[at]
            np.add.at(sums, found, np.repeat(w[start:end], lengths[some]) * counts[at])
            if len(sums) <= 8 * len(found):
                found = np.flatnonzero(sums != 0)
            else:  # Only the places that were written are read.
                places = np.arange(len(at))
                last[found] = places
                found = found[last[found] == places]
            own = self.articles[self.offsets[i]:self.offsets[i + 1]]
            bought[own] = True
            yield i, found, sums[found], bought[found]
            sums[found], bought[own] = 0, False

    def top_unbought(self, n: int, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each target: articles, ranks and scores of the ``k`` best articles that it hasn't bought, ties by smaller ID."""
        by_id = np.empty(len(self.names), np.int64)
        by_id[pc.sort_indices(self.names).to_numpy()] = np.arange(len(self.names))
        for target, article, score, own in self.scores(n):
            article, score = article[~own], score[~own]
            if len(score) > k:
                best = score >= reached_by(score, k)
                article, score = article[best], score[best]
            order = np.lexsort((by_id[article], -score))[:k]
            yield target, article[order], np.arange(1, len(order) + 1), score[order]


def together(parts: Iterable[tuple[int, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Columns of many rows from a number and columns for each target; the number is repeated."""
    waiting, rows = [], 0
    for number, *columns in parts:
        waiting.append((np.full(len(columns[0]), number), *columns))
        rows += len(columns[0])
        if rows >= CHUNK:
            yield tuple(map(np.concatenate, zip(*waiting)))
            waiting, rows = [], 0
    if rows:
        yield tuple(map(np.concatenate, zip(*waiting)))


def customer_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """The blocks of a stream sorted by ``customer_block``."""
    waiting: list[pa.RecordBatch] = []
    number = None
    for batch in batches:
        numbers = batch["customer_block"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if start == end:
                continue
            if waiting and numbers[start] != number:
                yield number, pa.Table.from_batches(waiting)
                waiting = []
            number = int(numbers[start])
            waiting.append(batch.slice(start, end - start))
    if waiting:
        yield number, pa.Table.from_batches(waiting)


def dealt(matrix: DataFrame, targets: DataFrame, block: int = BLOCK) -> DataFrame:
    """A partition per block of targets: first the targets (customer block -1), then all customers block by block."""
    vectors, asked = customer_vectors(matrix), targets.select("customer_id").distinct()
    blocks = max(1, math.ceil(matrix.select("customer_id").distinct().count() / block))
    # Few targets are dealt more finely, so that every core gets some; more parts would only index the same customers again.
    parts = max(math.ceil(asked.count() / TARGETS), matrix.sparkSession.sparkContext.defaultParallelism)
    alike = F.pmod(F.xxhash64("articles", "counts"), F.lit(parts)).cast("int")
    mine = F.pmod(F.xxhash64("customer_id"), F.lit(blocks)).cast("int")
    first = vectors.join(asked, "customer_id", "left_semi").select("*", F.lit(-1).alias("customer_block"), alike.alias("part"))
    passing = vectors.select("*", mine.alias("customer_block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    return first.unionByName(passing).repartitionById(parts, "part").sortWithinPartitions("customer_block")


def from_nearest(
    matrix: DataFrame, targets: DataFrame, n: int, answer: Callable[[Nearest], Iterable[pa.RecordBatch]], schema: str, block: int = BLOCK
) -> DataFrame:
    """What ``answer`` makes of each block of targets and their ``n`` nearest customers."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = None
        for number, customers in customer_blocks(batches):
            if number < 0:
                near = Nearest(customers, n)
            elif near:
                near.meet(customers)
        if near:
            yield from answer(near)

    return dealt(matrix, targets, block).mapInArrow(compare, schema)


def similar_customers(matrix: DataFrame, targets: DataFrame, block: int = BLOCK) -> DataFrame:
    """(target_id, neighbor_id, w) for every target and every other customer who shares an article."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = None
        for number, customers in customer_blocks(batches):
            if number < 0:
                near = Nearest(customers, 0)
            elif near:
                buyers = Buyers(near.numbered(customers))
                ids = buyers.ids.combine_chunks()
                own = near.own_places(ids)
                for i, articles, counts in near.vectors():
                    place, weight = buyers.similar(articles, counts)
                    others = place != own[i]
                    place, weight = place[others], weight[others]
                    target = near.ids.take(pa.array(np.full(len(place), i)))
                    yield pa.RecordBatch.from_arrays([target, ids.take(pa.array(place)), pa.array(weight)], ["target_id", "neighbor_id", "w"])

    return dealt(matrix, targets, block).mapInArrow(compare, "target_id string, neighbor_id string, w long")


def nearest_customers(matrix: DataFrame, targets: DataFrame, n: int = 200, block: int = BLOCK) -> DataFrame:
    """(target_id, neighbor_id, w, neighbor_rank): the ``n`` customers most similar to each target in the matrix.

    ``w`` is the cosine of the purchase counts in units of 1e-9. Customers without a common article are left out;
    ties go to the smaller ID.
    """

    def rows(near: Nearest) -> Iterator[pa.RecordBatch]:
        held = near.held["customer_id"].combine_chunks()
        for start in range(0, len(near.target), CHUNK):
            part = slice(start, start + CHUNK)
            columns = [near.ids.take(pa.array(near.target[part])), held.take(pa.array(near.customer[part])), pa.array(near.w[part]), pa.array(near.rank[part], pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["target_id", "neighbor_id", "w", "neighbor_rank"])

    return from_nearest(matrix, targets, n, rows, "target_id string, neighbor_id string, w long, neighbor_rank int", block)
