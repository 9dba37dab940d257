"""Toxic passages, found as maximum-scoring segments over token log-odds.

Each token weighs the log-odds of its use in toxic against clean documents, with a Dirichlet prior
in proportion to its use in both, so that rare tokens stay near zero. Tokens that are not
significantly toxic share one small negative weight. A linear scan then finds every segment of a
text whose sum no extension or cut improves. How high the best segment of a clean text of some
length gets follows an extreme-value law; fitted to clean documents, it turns each segment's sum
into an expected number of such segments by chance, and those into one score for the document.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavefold.llm.text import as_bytes, slices, texts_of

#: Labelled documents that a model is fitted on at most, which bounds the tokens that it keeps as well.
FIT_ROWS = 20_000
#: A segment counts as a toxic passage if chance makes fewer than this many like it in such a text.
SIGNIFICANT = 0.01
#: A-Z to lower case, ASCII punctuation to blanks; other bytes stay.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

_PASSAGES = "array<struct<first_word:int,n_words:int,chance:double>>"


def maximal_segments(at: list[int], weights: list[float], other: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, sum) of a text whose tokens at the places `at` have
    these positive weights, and all others the negative weight `other`. Each candidate is merged
    with the nearest earlier one that starts lower and ends lower, if there is one."""
    found: list[tuple[int, int, float, float]] = []  # start, end, sum before, sum through
    total, last = 0.0, -1
    for place, weight in zip(at, weights):
        before = total + (place - last - 1) * other
        start, low, total, last = place, before, before + weight, place
        k = len(found) - 1
        while k >= 0:
            if found[k][2] >= low:
                k -= 1
            elif found[k][3] >= total:
                break
            else:
                start, low = found[k][0], found[k][2]
                del found[k:]
                k -= 1
        found.append((start, place + 1, low, total))
    return [(start, end, high - low) for start, end, low, high in found]


@dataclass
class ToxicityModel:
    """Weights of toxic tokens, the weight of any other, the extreme-value law's rate and scale, and
    the logistic curve from a document's evidence to its score."""

    weights: dict[bytes, float]
    other: float
    rate: float = 1.0
    scale: float = 1.0
    offset: float = 0.0
    slope: float = 1.0

    def segments(self, text: bytes) -> tuple[int, list[tuple[int, int, float]]]:
        words = text.translate(_FOLD).split()
        at = [i for i, w in enumerate(words) if w in self.weights]
        return len(words), maximal_segments(at, [self.weights[words[i]] for i in at], self.other)

    def judge(self, text: bytes) -> tuple[float, list[tuple[int, int, float]]]:
        """Evidence (0 and up) and the significant passages (first word, words, expected by chance)."""
        n, segments = self.segments(text)
        chance = [(a, b - a, self.scale * n * float(np.exp(-self.rate * s))) for a, b, s in segments]
        return sum(max(0.0, -float(np.log(max(c, 1e-300)))) for _, _, c in chance), [x for x in chance if x[2] < SIGNIFICANT]

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.offset + self.slope * np.log1p(evidence), -30, 30)))


def _token_uses(batches):
    """Documents of each label that use a token, per slice."""
    for batch in slices(batches, "text"):
        uses: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for text, toxic in zip(as_bytes(batch.column("text")), batch.column("toxic").to_pylist()):
            uses[toxic].update(set(text.translate(_FOLD).split()))
        rows = [(w, k, n) for k, counts in uses.items() for w, n in counts.items()]
        if rows:
            token, toxic, n = zip(*rows)
            yield pa.RecordBatch.from_pydict({"token": pa.array(token, pa.binary()), "toxic": pa.array(toxic, pa.int32()), "n": pa.array(n, pa.int64())})


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """A model from labelled documents (`labels`: `doc_id`, `toxic` 0 or 1; other values are left out).

    It is fitted on at most FIT_ROWS of them, picked by a hash of the id. Four fifths give the
    weights; the rest, which those have not seen, the calibration. Without toxic examples the
    model finds nothing."""
    sample = (labels.where("toxic IN (0, 1)").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS))
    rows = (texts_of(docs, id_col, text_col).join(F.broadcast(sample), "doc_id")
            .withColumn("check", F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(5)) == 0))
    uses = (rows.where("NOT check").select("text", "toxic").mapInArrow(_token_uses, "token binary, toxic int, n long")
            .groupBy("token").pivot("toxic", [0, 1]).agg(F.sum("n")).toDF("token", "clean", "toxic").fillna(0))
    size = uses.agg(F.sum("clean"), F.sum("toxic")).first()
    clean_all, toxic_all = size[0] or 0, size[1] or 0
    if not toxic_all or not clean_all:
        return ToxicityModel({}, -1.0, offset=-30.0)
    # The prior adds, in all, a tenth of each side's uses, dealt by use on both sides.
    prior = (F.col("clean") + F.col("toxic")) * (0.1 / (clean_all + toxic_all))
    toxic, clean = F.col("toxic") + prior * toxic_all + 0.5, F.col("clean") + prior * clean_all + 0.5
    odds = F.log(toxic / (1.1 * toxic_all - F.col("toxic"))) - F.log(clean / (1.1 * clean_all - F.col("clean")))
    top = (uses.where("toxic >= 3").withColumn("weight", odds).withColumn("z", F.col("weight") / F.sqrt(1 / toxic + 1 / clean))
           .where("z > 4 AND weight > 1").select("token", "weight", "toxic", "clean").collect())
    weights = {bytes(r.token): r.weight for r in top}
    if not weights:
        return ToxicityModel({}, -1.0, offset=-30.0)
    held = sum(r.toxic for r in top) / toxic_all, sum(r.clean for r in top) / clean_all
    model = ToxicityModel(weights, min(-0.02, float(np.log((1 - held[0]) / (1 - held[1])))))
    return _calibrated(model, rows.where("check").select("text", "toxic"))


def _calibrated(model: ToxicityModel, rows: DataFrame) -> ToxicityModel:
    def run(batches):
        for batch in slices(batches, "text"):
            found = [model.segments(t) for t in as_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_pydict({
                "toxic": batch.column("toxic"), "n": pa.array([n for n, _ in found], pa.int64()),
                "sums": pa.array([[s for _, _, s in x] for _, x in found], pa.list_(pa.float64()))})

    seen = rows.mapInArrow(run, "toxic int, n long, sums array<double>").collect()  # a part of FIT_ROWS
    clean = [(r.n, max(r.sums, default=0.0)) for r in seen if not r.toxic and r.n]
    if not clean:
        return model
    n, best = np.array(clean, float).T
    # Sums are log-odds, whose extreme-value rate is near 1; the scale then has a closed estimate.
    model.scale = len(n) / float((n * np.exp(-model.rate * best)).sum())
    evidence = np.array([sum(max(0.0, model.rate * s - np.log(model.scale * r.n)) for s in r.sums) if r.n else 0.0 for r in seen])
    x, y = np.stack([np.ones(len(seen)), np.log1p(evidence)]), np.array([r.toxic for r in seen], float)
    beta = np.zeros(2)
    for _ in range(30):  # Newton steps with a small ridge, which keeps separable classes finite
        p = 1 / (1 + np.exp(-np.clip(beta @ x, -30, 30)))
        beta += np.linalg.solve((x * (p * (1 - p))) @ x.T + 0.01 * np.eye(2), x @ (y - p) - 0.01 * beta)
    model.offset, model.slope = map(float, beta)
    return model


def toxic_passages(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: `doc_id`, `score` (0 to 1), `passages` (first word, number of words, and
    how many such passages chance would make). A null or empty text has no passages and the
    lowest score. Repeated rows are scored alike."""
    def run(batches):
        for batch in slices(batches, "text"):
            found = [model.judge(t) for t in as_bytes(batch.column("text"))]
            passages = [[{"first_word": a, "n_words": n, "chance": c} for a, n, c in x] for _, x in found]
            kind = pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()), ("chance", pa.float64())]))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(model.score(np.array([e for e, _ in found]))),
                                              "passages": pa.array(passages, kind)})
    return texts_of(docs, id_col, text_col).mapInArrow(run, f"doc_id long, score double, passages {_PASSAGES}")


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose own text scores under 0.5. Rows need no id; null texts stay."""
    def run(batches):
        for batch in slices(batches, text_col):
            texts = as_bytes(batch.column(text_col))
            yield batch.filter(pa.array(model.score(np.array([model.judge(t or b"")[0] for t in texts])) < 0.5))
    return docs.mapInArrow(run, docs.schema)


def toxicity_scores(spark, tables_dir: str) -> DataFrame:
    """Every document's toxicity. A fifth of the ids is held out: labels there are never learnt from."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = toxic_passages(docs, fit_toxicity(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         F.size("passages").alias("n_passages"))
