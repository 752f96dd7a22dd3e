"""Learn a record's item type from its attribute rows, to flag records whose stored type looks wrong.

Features come only from the record's attribute rows: one token per field present (``f<id>``) and
one per word of each value (``<id>:<word>``, whole values, lower-cased, split on anything that is
not a letter or digit). Tokens are hashed into a sparse binary vector and a multinomial logistic
regression is trained on them. The item type itself is never a feature.

Training goes in rounds over all training records. In a round each task improves the shared weights
on its own share of the records by small gradient steps, and the tasks' weights are averaged. A few
rounds do what takes an optimizer that makes one step per pass a hundred passes or more.

Records split by item_id: ``item_id % 5 <> 0`` trains, ``item_id % 5 = 0`` is held out and scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from folioflow import KEY
from folioflow.operators.assemble import assemble_records
from folioflow.session import checkpoint_root

# Hashed feature space; the model holds (item types x NUM_FEATURES) weights whatever the data size.
NUM_FEATURES = 1 << 15
HOLDOUT_MODULUS = 5
# Training records that one task holds in memory; more records make more tasks, not larger ones.
TASK_RECORDS = 100_000
BATCH_RECORDS = 256
# Gradient steps of a task in a round, at least; a small share of records is gone through repeatedly.
ROUND_STEPS = 250
FIRST_STEP = 0.03


class TypeModel(NamedTuple):
    """Item types and their weights: one row per type, one column per feature, the last the intercept."""

    types: np.ndarray
    weights: np.ndarray


def record_tokens(records: DataFrame, fields: DataFrame) -> DataFrame:
    """(shard_id, item_id, actual_type, tokens) for each record, from its attribute rows."""
    words = F.filter(F.split(F.lower(F.coalesce(F.col("value"), F.lit(""))), "[^\\p{L}\\p{N}]+"), lambda w: w != "")
    fid = F.col("field_id").cast("string")
    row_tokens = F.concat(
        F.array(F.concat(F.lit("f"), fid)),
        F.transform(words, lambda w: F.concat(fid, F.lit(":"), w)),
    )
    per_row = fields.join(records.select(*KEY), KEY, "left_semi").select(*KEY, row_tokens.alias("t"))
    per_record = per_row.groupBy(*KEY).agg(F.array_distinct(F.flatten(F.collect_list("t"))).alias("tokens"))
    return records.select(*KEY, F.col("item_type_id").alias("actual_type")).join(per_record, KEY, "left").select(
        *KEY, "actual_type", F.coalesce("tokens", F.array().cast("array<string>")).alias("tokens")
    )


def is_holdout(modulus: int = HOLDOUT_MODULUS):
    return F.col("item_id") % modulus == 0


def with_features(tokens: DataFrame) -> DataFrame:
    """Replace each record's tokens by the numbers of its features; the last one, the intercept, is in all."""
    hashed = F.transform("tokens", lambda t: F.pmod(F.hash(t), F.lit(NUM_FEATURES)))
    features = F.concat(F.array_distinct(hashed), F.array(F.lit(NUM_FEATURES)))
    return tokens.select(*KEY, "actual_type", features.alias("features"))


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The features of all records in one array, and how many each record has."""
    return column.flatten().to_numpy().astype(np.int64), column.value_lengths().to_numpy().astype(np.int64)


def _log_probabilities(weights: np.ndarray, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    starts = np.cumsum(sizes) - sizes
    scores = np.stack([np.add.reduceat(row[features], starts) for row in weights]).astype(np.float64)
    scores -= scores.max(axis=0)
    return scores - np.log(np.exp(scores).sum(axis=0))


def _improve(
    weights: np.ndarray, labels: np.ndarray, features: np.ndarray, sizes: np.ndarray, reg_param: float, step: float
) -> tuple[np.ndarray, float]:
    """Improve the weights on these records: their mean over the later half of the steps, and its mean loss."""
    n = len(labels)
    starts = np.cumsum(sizes) - sizes
    penalty = np.full(NUM_FEATURES + 1, reg_param, np.float32)
    penalty[-1] = 0
    # Rare features have flat gradients and take longer steps.
    share = np.bincount(features, minlength=NUM_FEATURES + 1) / n
    scale = (step / (0.25 * share + reg_param)).astype(np.float32)
    batches = -(-n // BATCH_RECORDS)
    steps = batches * -(-ROUND_STEPS // batches)
    rng = np.random.default_rng(0)
    weights, total, loss = weights.copy(), np.zeros_like(weights), 0.0
    for done in range(steps):
        if done % batches == 0:
            parts = np.array_split(rng.permutation(n), batches)
        rows = parts[done % batches]
        size, label, at = sizes[rows], labels[rows], np.arange(len(rows))
        shift = starts[rows] - (np.cumsum(size) - size)
        chosen = features[np.repeat(shift, size) + np.arange(size.sum())]
        logs = _log_probabilities(weights, chosen, size)
        error = np.exp(logs)
        error[label, at] -= 1
        error /= len(rows)
        for row, wrong in zip(weights, error):
            slope = np.bincount(chosen, np.repeat(wrong, size), NUM_FEATURES + 1).astype(np.float32)
            row -= scale * (slope + penalty * row)
        if done >= steps // 2:
            total += weights
            loss -= logs[label, at].mean()
    return total / (steps - steps // 2), loss / (steps - steps // 2)


def _mean_weights(group: pa.Table) -> pa.Table:
    """Average the tasks' weights of one type, each task counting by its records."""
    records = group["records"].to_numpy()
    weights = np.stack([w.values.to_numpy() for w in group["weights"]])
    return pa.table({
        "label": group["label"][:1].cast(pa.int32()),
        "weights": pa.array([np.average(weights, axis=0, weights=records).astype(np.float32)], pa.list_(pa.float32())),
        "loss": [float(np.average(group["loss"].to_numpy(), weights=records))],
    })


def train_type_model(
    training: DataFrame, reg_param: float = 0.001, max_rounds: int = 20, tolerance: float = 0.002
) -> TypeModel:
    """Fit a multinomial logistic regression with an L2 penalty on (actual_type, features) rows.

    Stops when a round lowers the mean loss by less than ``tolerance`` of it.
    """
    sc = training.sparkSession.sparkContext
    counts = {r.actual_type: r["count"] for r in training.groupBy("actual_type").count().collect()}
    types = np.array(sorted(counts), np.int32)
    weights = np.zeros((len(types), NUM_FEATURES + 1), np.float32)
    if not counts:
        return TypeModel(types, weights)
    records = sum(counts.values())
    weights[:, -1] = np.log([counts[t] / records for t in types.tolist()])
    dealt = training.select("actual_type", "features").repartition(-(-records // TASK_RECORDS)).checkpoint()

    before = np.inf
    for done in range(max_rounds):
        shared, step = sc.broadcast(weights), FIRST_STEP / (1 + done)

        def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = [(b["actual_type"].to_numpy(), *_lists(b["features"])) for b in batches if b.num_rows]
            if held:
                actual, features, sizes = (np.concatenate(c) for c in zip(*held))
                better, loss = _improve(shared.value, np.searchsorted(types, actual), features, sizes, reg_param, step)
                for label, row in enumerate(better):
                    yield pa.RecordBatch.from_pydict({
                        "label": pa.array([label], pa.int32()),
                        "weights": pa.array([row], pa.list_(pa.float32())),
                        "loss": [float(loss)],
                        "records": [len(actual)],
                    })

        improved = dealt.mapInArrow(improve, "label int, weights array<float>, loss double, records long")
        rows = improved.groupBy("label").applyInArrow(_mean_weights, "label int, weights array<float>, loss double").collect()
        weights = np.array([r.weights for r in sorted(rows, key=lambda r: r.label)], np.float32)
        shared.unpersist()
        if rows[0].loss > before * (1 - tolerance):
            break
        before = rows[0].loss
    return TypeModel(types, weights)


def predict_types(model: TypeModel, records: DataFrame) -> DataFrame:
    """Predicted type (one seen in training) and its probability for each record."""
    shared = records.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types, weights = shared.value
        for batch in batches:
            if batch.num_rows:
                logs = _log_probabilities(weights, *_lists(batch["features"]))
                kept = batch.select([*KEY, "actual_type"])
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array(types[logs.argmax(axis=0)]), pa.array(np.exp(logs.max(axis=0)))],
                    [*kept.schema.names, "predicted_type", "confidence"],
                )

    schema = records.select(*KEY, "actual_type").schema.add("predicted_type", IntegerType()).add("confidence", DoubleType())
    return records.mapInArrow(predict, schema)


def item_type_classifier(lib) -> DataFrame:
    """Train on most records and score the held-out ones.

    The features are written once to the shared checkpoint folder: training and held-out scoring
    read them instead of re-joining the attribute rows.
    """
    records = assemble_records(lib, with_authors=False).filter(F.col("item_type_id").isNotNull())
    checkpoint_root(records.sparkSession)
    features = with_features(record_tokens(records, lib.fields)).checkpoint()
    model = train_type_model(features.filter(~is_holdout()))
    return predict_types(model, features.filter(is_holdout()))
