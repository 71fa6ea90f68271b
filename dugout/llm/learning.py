"""What the text classifiers share: the split into learned and held-out documents, and bounded samples."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.words import feature_profile


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents, by their id's checksum, that no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def sample_by_label(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each label, or all if there are fewer, chosen by a hash of ``key``."""
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect() if r[0] is not None}
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_label / n))])
    spot = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    return rows.filter(spot < F.element_at(share, F.col(label)))


def collect_profiles(rows: DataFrame, text: str, label: str, sizes: tuple[int, ...], bits: int,
                     words: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(profiles, labels) of a bounded sample, profiled on the workers; sorted, so fits repeat exactly."""
    def profile(batches):
        for batch in batches:
            found = [feature_profile(t, sizes, bits, words).astype(np.float16).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["label", "profile"])

    kind = rows.schema[label].dataType.simpleString()
    got = (rows.filter(F.col(text).isNotNull() & F.col(label).isNotNull()).select(F.col(label), F.col(text))
           .mapInArrow(profile, f"label {kind}, profile binary").toArrow())
    order = sorted(zip(got.column(0).to_pylist(), got.column(1).to_pylist()))
    del got  # the profiles are large: hold as few copies of them as possible
    profiles = np.zeros((len(order), 1 << bits), np.float32)
    for row, (_, found) in zip(profiles, order):
        row[:] = np.frombuffer(found, np.float16)
    return profiles, np.array([x for x, _ in order]) if order else np.empty(0)


def logistic_fit(x: np.ndarray, y: np.ndarray, rounds: int = 200) -> tuple[float, float]:
    """(slope, offset) of P(y=1) = 1 / (1 + exp(-(slope * x + offset))), by Newton's method with a slight prior."""
    a = np.stack([x, np.ones_like(x)], 1).astype(float)
    w = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 1e-3 * np.eye(2), a.T @ (y - p) - 1e-3 * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0]), float(w[1])
