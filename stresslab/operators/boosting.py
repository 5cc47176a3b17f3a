"""Boosted trees on log loss, with exact early stopping on a validation set.

A tree is grown on all rows at once, level by level. The rows stay binned in the
memory of the executors, one block a task; for each level every task sums the
slopes and curvatures of its own rows by node, feature and bin, and the splits are
chosen from the total. So what reaches the driver depends on the size of a tree
and the number of tasks, not on the number of rows, and nothing is shuffled.

The levels of one tree must wait for each other, and a job takes far longer to
start than to add up a level. So up to ``IN_FLIGHT`` trees grow side by side, each a
level behind the one before, and one job serves them all. A tree's splits thus rest
on the slopes that were left when it was begun, up to ``IN_FLIGHT`` trees earlier. Its
leaves are set once all trees before it are finished: each value is a Newton step on
the log loss of the whole model so far.

Validation quality is measured in batches: each batch ends exactly where
patience could next run out, so the loop fits exactly the trees that
round-by-round early stopping would fit, and no more.
"""

from __future__ import annotations

import math
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stresslab.functions.columns import sigmoid
from stresslab.operators import trees as T
from stresslab.operators.metrics import roc_auc
from stresslab.session import cut_lineage

MAX_BATCH = 64
BLOCK_ROWS = 4096  # a table is dealt into blocks of about so many rows, as long as there are cores for more
MOST_BLOCK_ROWS = 2 ** 20
IN_FLIGHT = 8  # trees whose splits are chosen side by side
STORED_EVERY = 8  # trees after which the margins of the training rows are stored anew
SUMMARY = 257  # quantiles by which a task describes a feature when the bins are chosen


@dataclass(frozen=True)
class BoostConfig:
    """One boosted model. ``metric`` is 'auc' or 'logloss'; ``patience`` None means a fixed round count."""

    name: str = "model"
    max_depth: int = 6
    learning_rate: float = 0.08
    rounds: int = 900
    seed: int = 42
    metric: str = "auc"
    patience: int | None = 120
    row_share: float = 1.0
    feature_share: float = 1.0
    min_rows_per_leaf: int = 1
    max_bins: int = 32
    leaf_l2: float = 1.0


@dataclass
class BoostedModel:
    """Trees of a fit, the starting log-odds and the learning rate; ``kept`` trees score."""

    config: BoostConfig
    base: float
    trees: list[T.Tree] = field(default_factory=list)
    kept: int = 0
    curve: list = field(default_factory=list)

    def margin(self, df: DataFrame, features: str = "features", out: str = "margin", k: int | None = None) -> DataFrame:
        trees, rate, base = self.trees[:self.kept if k is None else k], self.config.learning_rate, self.base

        @F.arrow_udf("double")
        def total(values: pa.Array) -> pa.Array:
            return pa.array(T.last_margin(trees, rate, _matrix(values), np.full(len(values), base)))
        return df.withColumn(out, total(vector_to_array(F.col(features))))

    def predict(self, df: DataFrame, features: str = "features", out: str = "probability", k: int | None = None) -> DataFrame:
        scored = self.margin(df, features, "__margin", k)
        return scored.withColumn(out, sigmoid("__margin")).drop("__margin")

    def transform(self, df: DataFrame) -> DataFrame:
        """The rows with ``probability``, a vector of the probabilities of labels 0 and 1, as MLlib's classifiers give it."""
        scored = self.predict(df, out="__p")
        return scored.withColumn("probability", array_to_vector(F.array(1 - F.col("__p"), F.col("__p")))).drop("__p")


def assemble(df: DataFrame, feature_cols: list[str], keep: list[str], out: str = "features") -> DataFrame:
    """Feature vector of numeric columns (already cleaned), with the kept columns beside it."""
    staged = df.select(*keep, *[F.col(c).cast("double").alias(f"__f{i}") for i, c in enumerate(feature_cols)])
    return VectorAssembler(inputCols=[f"__f{i}" for i in range(len(feature_cols))], outputCol=out).transform(staged).select(
        *keep, out)


def tree_features(config: BoostConfig, round_index: int, n_features: int) -> list[int]:
    """The features that one tree may split on: a seeded sample without repeats."""
    picked = max(1, round(config.feature_share * n_features))
    return sorted(random.Random(config.seed + round_index).sample(range(n_features), picked))


def _matrix(values: pa.Array) -> np.ndarray:
    """Arrays of equal length as the rows of a matrix."""
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1) if len(values) else np.empty((0, 1))


def _bytes_matrix(codes: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1) if len(codes) else np.empty((0, 1), np.uint8)


def bin_edges(df: DataFrame, max_bins: int) -> list[np.ndarray]:
    """Per feature, the values that part its bins: evenly spaced quantiles over all rows.

    Each task describes its rows by ``SUMMARY`` quantiles a feature, which the driver puts together."""
    def summaries(batches):
        points, weights = [], []
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0))
                points.append(T.quantiles(x, np.ones(len(x)), SUMMARY))
                weights.append(np.full(SUMMARY, len(x) / SUMMARY))
        if points:
            weight = np.concatenate(weights)
            merged = T.quantiles(np.concatenate(points), weight, SUMMARY) if len(points) > 1 else points[0]
            yield pa.RecordBatch.from_pydict({"points": [merged.tobytes()], "rows": [float(weight.sum())]})
    parts = df.select(vector_to_array("features")).mapInArrow(summaries, "points binary, rows double").collect()
    points = np.concatenate([np.frombuffer(r["points"]).reshape(SUMMARY, -1) for r in parts])
    weights = np.concatenate([np.full(SUMMARY, r["rows"] / SUMMARY) for r in parts])
    return [np.unique(column) for column in T.quantiles(points, weights, max_bins - 1).T]


def _binned(df: DataFrame, edges: list[np.ndarray], *more) -> DataFrame:
    """(y, codes) with the features of a row as one byte each."""
    @F.arrow_udf("binary")
    def codes(values: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in T.bin_codes(_matrix(values), edges)] if len(values) else [], pa.binary())
    return df.select(F.col("y").cast("double").alias("y"), codes(vector_to_array("features")).alias("codes"), *more)


def _blocks(train: DataFrame, edges: list[np.ndarray], base: float, rows: int) -> RDD:
    """The training rows as one block a task: bins by feature, labels, hashes of the rows' features, and margins."""
    def pack(batches):
        found = [b for b in batches if b.num_rows]
        if found:
            codes = np.concatenate([_bytes_matrix(b.column("codes")) for b in found]).T
            y, key = (np.concatenate([b.column(c).to_numpy(zero_copy_only=False) for b in found]) for c in ("y", "key"))
            yield pa.RecordBatch.from_pydict({"codes": [codes.tobytes()], "y": [y.tobytes()], "key": [key.tobytes()]})

    def unpack(row):
        y = np.frombuffer(row["y"])
        return (np.frombuffer(row["codes"], np.uint8).reshape(-1, len(y)), y, np.frombuffer(row["key"], np.uint64), np.full(len(y), base))
    cores = train.sparkSession.sparkContext.defaultParallelism
    tasks = max(min(math.ceil(rows / BLOCK_ROWS), cores), math.ceil(rows / MOST_BLOCK_ROWS))
    binned = _binned(train, edges, F.xxhash64(vector_to_array("features")).alias("key"))
    packed = binned.repartition(tasks).mapInArrow(pack, "codes binary, y binary, key binary")
    return cut_lineage(packed).rdd.map(unpack)


def _sampled(key: np.ndarray, share: float, seed: int) -> np.ndarray:
    """A seeded choice of rows that depends on their features only, not on their place."""
    mixed = (key ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2 ** 64)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return (mixed >> np.uint64(11)) < share * 2.0 ** 53


class _Growing:
    """A tree whose splits are being chosen, by the slopes that the first ``known`` trees leave."""

    def __init__(self, config: BoostConfig, number: int, known: int, n_features: int):
        self.number, self.known = number, known
        self.features = np.array(tree_features(config, number, n_features) if config.feature_share < 1 else range(n_features))
        self.steps = T.grow(config.max_depth, self.features, config.leaf_l2, config.min_rows_per_leaf)
        self.tree, self.nodes = next(self.steps)

    def go_on(self, parts: tuple[np.ndarray, ...]) -> None:
        """Choose the splits of a level from the sums of all blocks. ``nodes`` is None once there are no more to choose."""
        try:
            _, self.nodes = self.steps.send(np.sum(parts, axis=0, dtype=np.int64))
        except StopIteration:
            self.nodes = None


class _Training:
    """The blocks of training rows, with the finished trees and those that are growing."""

    def __init__(self, source: RDD, config: BoostConfig, edges: list[np.ndarray]):
        self.source, self.config, self.edges = source, config, edges
        self.trees: list[T.Tree] = []
        self.growing: list[_Growing] = []
        self.stores, self.stored, self.blocks = 0, 0, source.persist(StorageLevel.MEMORY_AND_DISK)
        self.pool = ThreadPoolExecutor(IN_FLIGHT)

    def add_tree(self) -> T.Tree:
        """Finish the next tree."""
        wanted = len(self.trees) + 1
        while len(self.trees) < wanted:
            if len(self.growing) < IN_FLIGHT and len(self.trees) + len(self.growing) < self.config.rounds:
                self.growing.append(_Growing(self.config, len(self.trees) + len(self.growing), len(self.trees), len(self.edges)))
            self._step()
        if self._known() - self.stored >= STORED_EVERY:
            self._store()
        return self.trees[-1]

    def _known(self) -> int:
        """How many trees every growing tree knows; their share of the margins can be stored."""
        return min((g.known for g in self.growing), default=len(self.trees))

    def _step(self) -> None:
        """One job: a further level of each growing tree, or the leaves of the eldest if it has all its splits."""
        config, stored, pending = self.config, self.stored, self.trees[self.stored:]
        asked = [g for g in self.growing if g.nodes is not None]
        levels = [(g.number, g.known - stored, g.features, g.tree, g.nodes) for g in asked]
        eldest = self.growing[0]
        last = (eldest.number, eldest.tree) if eldest.nodes is None else None

        def of_block(block):
            codes, y, key, margin = block
            margins = [margin, *T.prefix_margins(pending, config.learning_rate, codes.T, margin)]

            def taken(number: int) -> np.ndarray | bool:
                return _sampled(key, config.row_share, config.seed + number) if config.row_share < 1 else True
            entries, ends = [], np.cumsum([0, *[len(nodes) for *_, nodes in levels]])
            for end, (number, known, _features, tree, nodes) in zip(ends, levels):
                slots = np.full(len(tree.feature), -1)
                slots[nodes] = end + np.arange(len(nodes))
                slot = slots[tree.nodes(codes.T, tree.cut)]
                row = np.flatnonzero((slot >= 0) & taken(number))
                entries.append((slot[row], row, *[g[row] for g in T.gradients(y, margins[known], T.SPLIT_UNIT)]))
            sums = T.bin_sums(codes, *map(np.concatenate, zip(*entries)), ends[-1], config.max_bins, config.min_rows_per_leaf > 1) if levels else None
            leaves = None
            if last:
                number, tree = last
                leaf = tree.nodes(codes.T, tree.cut)
                leaves = np.stack([np.bincount(leaf, g * taken(number), len(tree.feature)) for g in T.gradients(y, margins[-1], T.UNIT)])
            return [T.narrowed(sums[:, features, start:end]) for start, end, (_, _, features, _, _) in zip(ends, ends[1:], levels)], leaves
        parts = self.blocks.map(of_block).collect()
        list(self.pool.map(_Growing.go_on, asked, zip(*[p[0] for p in parts])))
        if last:
            slope, curvature = sum(p[1] for p in parts)
            self._finish(eldest.tree, slope / (curvature + config.leaf_l2 * T.UNIT))

    def _finish(self, tree: T.Tree, value: np.ndarray) -> None:
        tree.value[:] = value
        for i in np.flatnonzero(tree.feature != T.LEAF):
            tree.threshold[i] = self.edges[tree.feature[i]][tree.cut[i]]
        self.trees.append(tree)
        self.growing.pop(0)

    def _store(self) -> None:
        """Store the blocks with the margins that all growing trees know. Now and then these are worked out from the
        source, so that a lost block never has a long history to repeat."""
        self.stores += 1
        afresh, known = self.stores % 10 == 0, self._known()
        old, pending, rate = self.blocks, self.trees[0 if afresh else self.stored:known], self.config.learning_rate
        self.blocks = (self.source if afresh else old).map(
            lambda b: (*b[:3], T.last_margin(pending, rate, b[0].T, b[3]))).persist(StorageLevel.MEMORY_AND_DISK)
        self.blocks.count()
        if old is not self.source:
            old.unpersist()
        self.stored = known

    def losses(self, first: int) -> list[float]:
        """Log loss on the training rows after each tree from number ``first`` on."""
        trees, stored, rate, source = self.trees, first, self.config.learning_rate, self.source

        def of_block(block):
            codes, y, _key, margin = block
            start = T.last_margin(trees[:stored], rate, codes.T, margin)
            return len(y), np.array([np.sum(np.logaddexp(0.0, m) - y * m) for m in T.prefix_margins(trees[stored:], rate, codes.T, start)])
        parts = source.map(of_block).collect()
        return list(sum(p[1] for p in parts) / sum(p[0] for p in parts))

    def close(self) -> None:
        self.pool.shutdown()
        self.blocks.unpersist()
        self.source.unpersist()


def _loss(y: str, margin: str) -> F.Column:
    """Log loss from the margin, which stays finite where the probability rounds to 0 or 1."""
    m = F.col(margin)
    return F.log1p(F.exp(-F.abs(m))) + F.greatest(m, F.lit(0.0)) - F.col(y) * m


def _evaluate_batch(data: DataFrame, trees: list[T.Tree], rate: float) -> tuple[list[dict], DataFrame]:
    """Metrics of the prefix models after each tree of a batch, in one pass over the rows, and the rows' last margins."""
    @F.arrow_udf("array<double>")
    def margins(codes: pa.Array, start: pa.Array) -> pa.Array:
        steps = list(T.prefix_margins(trees, rate, _bytes_matrix(codes), start.to_numpy(zero_copy_only=False)))
        return pa.array(list(np.stack(steps, axis=1)), pa.list_(pa.float64()))
    after = cut_lineage(data.select("y", "codes", margins("codes", "F0").alias("m")))
    # AUC is taken on the probabilities, as a scored table would be: margins that differ
    # only in their last bits can map to one probability and tie.
    staged = after.select("y", F.posexplode("m").alias("step", "m")).withColumn("p", sigmoid("m"))
    rows = {r["step"]: {"valid_logloss": r["logloss"]} for r in staged.groupBy("step").agg(F.avg(_loss("y", "m")).alias("logloss")).collect()}
    for r in roc_auc(staged, "y", "p", ["step"]).collect():
        rows[r["step"]].update(valid_auc=r["auc"], valid_auc_num=int(r["auc_num"]) if r["auc_num"] is not None else None)
    return [rows[j] for j in range(len(trees))], after.select("y", "codes", F.element_at("m", -1).alias("F0"))


def _better(config: BoostConfig, row: dict, best: dict | None) -> bool:
    if best is None:
        return True
    if config.metric == "logloss":
        return row["valid_logloss"] < best["valid_logloss"]
    a, b = row.get("valid_auc_num"), best.get("valid_auc_num")
    if a is None or b is None:
        return False
    return a > b


def fit_boosted(train: DataFrame, config: BoostConfig, valid: DataFrame | None = None,
                track_train_loss: bool = False) -> BoostedModel:
    """Grow boosted trees on ``train`` (columns ``features`` and ``y`` in {0, 1}).

    With ``valid`` and a patience, stops ``patience`` rounds after the best
    validation round (highest AUC or lowest log loss, earliest on ties) and keeps
    the trees up to it. ``model.curve`` holds one dict per fitted round.
    """
    count, mean = train.agg(F.count(F.lit(1)), F.avg(F.col("y").cast("double"))).first()
    mean = min(max(mean if mean is not None else 0.5, 1e-6), 1 - 1e-6)
    model = BoostedModel(config=config, base=math.log(mean / (1 - mean)))
    if not count:
        return model
    edges = bin_edges(train, config.max_bins)
    grown = _Training(_blocks(train, edges, model.base, count), config, edges)
    vdata = None if valid is None else cut_lineage(_binned(valid, edges, F.lit(model.base).alias("F0")))
    stopping = valid is not None and config.patience is not None
    best, best_index = None, -1
    t = 0
    while t < config.rounds:
        batch = min(MAX_BATCH, config.rounds - t)
        if stopping:
            batch = min(batch, best_index + config.patience + 1 - t)
        new_trees = [grown.add_tree() for _ in range(batch)]
        rows = [{"iteration": t + j} for j in range(batch)]
        if track_train_loss:
            for r, loss in zip(rows, grown.losses(t)):
                r["train_logloss"] = float(loss)
        if vdata is not None:
            found, vdata = _evaluate_batch(vdata, new_trees, config.learning_rate)
            for r, metrics in zip(rows, found):
                r.update(metrics)
        model.trees.extend(new_trees)
        model.curve.extend(rows)
        t += batch
        if stopping:
            for r in rows:
                if _better(config, r, best):
                    best, best_index = r, r["iteration"]
            if t - 1 - best_index >= config.patience:
                break
    grown.close()
    model.kept = (best_index + 1) if stopping and best is not None else len(model.trees)
    return model


def fit_fixed_rounds(train: DataFrame, config: BoostConfig) -> BoostedModel:
    """The same trees for a fixed round count on every row, without validation."""
    return fit_boosted(train, config)
