"""Mix documents to target token weights of domains to which each belongs only in part."""

from __future__ import annotations

import logging
import zlib
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kicau.llm.texts import flat, slices, whole, written

WORD_BUCKETS = 1 << 16
LEVELS = 16
FEATURES = WORD_BUCKETS + 3 * LEVELS
KEPT_FEATURES = 400
SAMPLE = 4000
PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
IS_MARK = np.array([chr(b) in PUNCTUATION for b in range(256)])
IS_CAPITAL = np.array([65 <= b <= 90 for b in range(256)])

log = logging.getLogger(__name__)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, and (text, feature) pairs with repeats.

    A feature is the bucket of a lower-cased word without outer punctuation, or the level of
    a text's share of punctuation, of capitals or of words that repeat the word before.
    """
    n = len(texts)
    parts = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    coded = parts.flatten().dictionary_encode()
    bucket = np.array([zlib.crc32(w.encode()) % WORD_BUCKETS for w in pc.ascii_trim(coded.dictionary, PUNCTUATION).to_pylist()], np.int64)
    at = coded.indices.to_numpy()
    sizes = np.diff(parts.offsets.to_numpy())
    doc = np.repeat(np.arange(n), sizes)
    again = np.zeros(len(at), bool)
    again[1:] = (at[1:] == at[:-1]) & (doc[1:] == doc[:-1])
    data, offsets = flat(texts)
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    shares = [np.bincount(doc, again, n) / np.maximum(sizes, 1)]
    for table in (IS_MARK, IS_CAPITAL):
        so_far = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])[offsets]
        shares.append(np.diff(so_far) / np.maximum(np.diff(offsets), 1))
    levels = [WORD_BUCKETS + k * LEVELS + np.minimum(np.sqrt(s) * LEVELS, LEVELS - 1).astype(np.int64) for k, s in enumerate(shares)]
    full = pc.binary_length(coded.dictionary).to_numpy()[at] > 0
    return np.bincount(doc[full], minlength=n), np.concatenate([doc, *[np.arange(n)] * 3]), np.concatenate([bucket[at], *levels])


class Memberships:
    """Softmax regression from a few hundred telling features to domains."""

    def __init__(self, domains: list[str], columns: np.ndarray, weights: np.ndarray):
        self.domains, self.columns, self.weights = domains, columns, weights

    @classmethod
    def fit(cls, domains: list[str], target: np.ndarray, text: np.ndarray, feature: np.ndarray) -> Memberships:
        """Fit to labelled texts, given as distinct (text, feature) pairs; the most telling features are used."""
        given = np.eye(len(domains))[target]
        counts = np.bincount(target[text] * FEATURES + feature, minlength=len(domains) * FEATURES).reshape(-1, FEATURES)
        expected = np.outer(given.mean(0), counts.sum(0))
        surprise = np.abs(counts - expected) / np.sqrt(expected + 1)
        columns = np.argsort(-surprise.max(0), kind="stable")[:KEPT_FEATURES]
        inputs = cls.inputs(columns, len(target), text, feature)
        weights = np.zeros((inputs.shape[1], len(domains)))
        step = 4 / np.linalg.norm(inputs.T @ inputs / len(inputs), 2)
        ahead = weights
        for k in range(400):
            error = _softmax(inputs @ ahead) - given
            new = ahead - step / 2 * (inputs.T @ error / len(inputs) + 1e-3 * ahead)
            ahead, weights = new + k / (k + 3) * (new - weights), new
        return cls(domains, columns, weights)

    @staticmethod
    def inputs(columns: np.ndarray, n: int, text: np.ndarray, feature: np.ndarray) -> np.ndarray:
        """Which of the features in ``columns`` each text has, and a constant."""
        place = np.full(FEATURES, -1)
        place[columns] = np.arange(len(columns))
        told = place[feature] >= 0
        found = np.zeros((n, len(columns) + 1))
        found[text[told], place[feature[told]]] = 1
        found[:, -1] = 1
        return found

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Words and domain probabilities of each text."""
        words, text, feature = features(texts)
        inputs = self.inputs(self.columns, len(texts), text, feature)
        return words, _softmax(inputs @ self.weights)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def learn_domains(docs: DataFrame, labelled: DataFrame, id: str = "doc_id", text: str = "text", domain: str = "domain", sample: int = SAMPLE) -> Memberships | None:
    """Fit the memberships on at most ``sample`` labelled documents, chosen by a hash of their id."""
    chosen = (
        labelled.where(f"{id} is not null and {domain} is not null")
        .select(F.col(id).alias("_id"), F.col(domain).cast("string").alias("domain"))
        .orderBy(F.xxhash64("_id"), "_id", "domain").limit(sample)
    )

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, doc, feature = features(batch.column("text"))
            found = [np.unique(feature[doc == k]).astype(np.int32) for k in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column("domain"), pa.array(found, pa.list_(pa.int32()))], ["domain", "features"])

    texts = docs.select(F.col(id).alias("_id"), whole(text).alias("text"))
    rows = texts.join(F.broadcast(chosen), "_id").select("_id", "domain", "text")
    told = rows.select("domain", "text").mapInArrow(tell, "domain string, features array<int>").toArrow()
    if not told.num_rows:
        return None
    names = told.column("domain").to_pylist()
    domains = sorted(set(names))
    found = told.column("features").combine_chunks()
    text = np.repeat(np.arange(len(names)), found.value_lengths().to_numpy())
    return Memberships.fit(domains, np.searchsorted(domains, names), text, found.flatten().to_numpy())


def document_rates(
    docs: DataFrame, members: Memberships | None, targets: dict[str, float], most: float | None = None,
    id: str = "doc_id", text: str = "text", tolerance: float = 1e-3, ceilings: Collection[str] = (),
) -> DataFrame:
    """How often to use each document so that the expected domain tokens match the targets.

    Tokens are words between white space. ``targets`` are the domains' weights; they are scaled to the tokens of
    all documents, or with ``most``, the largest rate allowed, to what can be reached below it. The weights of
    domains in ``ceilings`` are then upper limits: such a domain is thinned out if it has more, and if it has
    less, no other domain shrinks for it. Rates
    start at 1 and follow the projected gradient of the squared distance to the targets, measured
    in the memberships' spread among the documents whose rate is not at a limit, until every domain is within ``tolerance`` of its
    target. If that can't be reached, a warning says how near the rates came. Each
    round sums a few numbers for each domain; documents replay their rate from them.

    Domains that no labelled document has are left out, and without any all rates are 1. Returns (id,
    n_tokens, membership, rate) for every row; null texts count as empty.
    """
    domains = [d for d in members.domains if d in targets] if members else []
    weight = np.array([targets[d] for d in domains])
    columns = [members.domains.index(d) for d in domains]

    def belong(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            if domains:
                words, chance = members.of(batch.column("text"))
            else:
                words, chance = features(batch.column("text"))[0], np.zeros((batch.num_rows, 0))
            part = chance[:, columns]
            ends = pa.array(np.arange(len(part) + 1) * len(domains), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(words.astype(np.int64)), pa.ListArray.from_arrays(ends, pa.array(part.ravel()))], ["id", "n_tokens", "part"]
            )

    rows = docs.select(F.col(id).alias("id"), whole(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    table = written(rows.mapInArrow(belong, f"id {kind}, n_tokens long, part array<double>"), "mixing")
    steps = _fit_rates(table, weight, most, tolerance, np.isin(domains, list(ceilings))) if domains else []
    names = F.array(*map(F.lit, domains)).cast("array<string>")
    return table.select(
        F.col("id").alias(id), "n_tokens", F.map_from_arrays(names, "part").alias("membership"), _rate(steps, most).alias("rate")
    )


def _moved(rate, step):
    """A rate after one more step, a number for each domain, before it is cut to what is allowed."""
    return rate - F.aggregate(F.arrays_zip(F.col("part").alias("p"), step.alias("s")), F.lit(0.0), lambda a, x: a + x["p"] * x["s"])


def _rate(steps: list[np.ndarray], most: float | None):
    """The rate of a document after the given steps."""
    if not steps:
        return F.lit(1.0)
    allowed = lambda rate: F.greatest(F.lit(0.0), F.least(F.lit(most or float("inf")), rate))
    return F.aggregate(F.lit([[float(x) for x in s] for s in steps]), F.lit(1.0), lambda rate, step: allowed(_moved(rate, step)))


def _goal(totals: np.ndarray, weight: np.ndarray, most: float | None, ceiling: np.ndarray) -> np.ndarray:
    """Tokens wanted of each domain, given those it has and which weights are only upper limits."""
    weight = weight / weight.sum()
    if most is None:
        return weight * totals.sum()
    firm = ~ceiling & (weight > 0)
    goal = np.where(ceiling, min(most, 1) * totals, weight * most * min(totals[firm] / weight[firm], default=0))
    over = np.zeros(len(goal), bool)
    while True:
        reach = goal[~over].sum() / (1 - weight[over].sum())
        above = ceiling & (weight * reach < goal * (1 - 1e-9))
        if (above == over).all():
            return np.where(over, weight * reach, goal)
        over = above


def _fit_rates(table: DataFrame, weight: np.ndarray, most: float | None, tolerance: float, ceiling: np.ndarray) -> list[np.ndarray]:
    k = range(len(weight))
    part = [F.col("part")[i] * F.col("n_tokens") for i in k]

    def totals(steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Each domain's tokens at the present rates, and the spread of the documents that the last step moved freely."""
        free = F.lit(True)
        if steps:
            last = _moved(_rate(steps[:-1], most), F.lit([float(x) for x in steps[-1]]))
            free = (last >= 0) & (last <= (most or float("inf")))
        rows = table.select("part", "n_tokens", _rate(steps, most).alias("rate"), free.alias("free"))
        found = rows.agg(
            *(F.sum(p * F.col("rate")) for p in part), *(F.sum(F.when(F.col("free"), p * F.col("part")[j]).otherwise(0.0)) for p in part for j in k)
        ).first()
        return np.array(found[: len(weight)], float), np.array(found[len(weight) :], float).reshape(len(weight), -1)

    steps: list[np.ndarray] = []
    now, spread = totals(steps)
    if not now.sum() > 0:
        return []
    goal, inverse = _goal(now, weight, most, ceiling), np.linalg.pinv(spread)
    far = lambda reached: (reached - goal) @ inverse @ (reached - goal)
    while np.max(np.abs(now - goal) / np.where(goal > 0, goal, goal.sum() or 1)) > tolerance:
        # Documents at a limit don't follow, so the others have to move further. Where that overshoots, all move as one.
        quick = [*steps, np.linalg.pinv(spread) @ (now - goal)]
        reached, moved = totals(quick)
        if far(reached) < 0.99 * far(now):
            steps, now, spread = quick, reached, moved
            continue
        steps = [*steps, inverse @ (now - goal)]
        reached, spread = totals(steps)
        small = np.abs(reached - now).max() <= tolerance * now.sum()
        now = reached
        if small:
            log.warning("rates can't reach the goal of %s tokens; they give %s", goal.round().tolist(), now.round().tolist())
            break
    return steps


def mixed(docs: DataFrame, rates: DataFrame, id: str = "doc_id") -> DataFrame:
    """Use each document as often as its rate says: the whole part always, one more time by a hash of its id."""
    draw = F.pmod(F.xxhash64("_id", F.lit("mix")), F.lit(1 << 30)) / (1 << 30)
    times = rates.select(F.col(id).alias("_id"), (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")).cast("int").alias("_times"))
    used = times.where("_times > 0").dropDuplicates(["_id"])
    repeated = docs.join(used, docs[id].eqNullSafe(F.col("_id")))
    own = [docs[c] for c in docs.columns]
    return repeated.select(*own, F.explode(F.sequence(F.lit(1), "_times")).alias("_again")).select(*own)
