"""Language identification with a byte-level convolutional network trained in numpy."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kicau.llm.texts import flat, ragged, slices, whole

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
CHANNELS = 8
SAMPLE_PER_LANGUAGE = 600
EPOCHS = 14
UNKNOWN = "und"


class ByteNetwork:
    """Byte vectors, filters of several widths, max pooling over the window, softmax over languages."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.languages = languages
        self.weights = {"bytes": draw(256, CHANNELS, scale=0.5), "bias": np.zeros(len(languages), np.float32)}
        self.weights["out"] = draw(FILTERS * len(WIDTHS), len(languages), scale=0.2)
        for w in WIDTHS:
            self.weights[f"filter{w}"] = draw(w * CHANNELS, FILTERS, scale=1 / np.sqrt(w * CHANNELS))
            self.weights[f"shift{w}"] = np.zeros(FILTERS, np.float32)

    def patches(self, vectors: np.ndarray, width: int) -> np.ndarray:
        """(windows, positions, width * channels) of embedded bytes."""
        n, length, channels = vectors.shape
        rows = sliding_window_view(vectors.reshape(n, -1), width * channels, axis=1)
        return np.ascontiguousarray(rows[:, ::channels])

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Logits of (windows, WINDOW) bytes."""
        vectors, pooled = self.weights["bytes"][windows], []
        for w in WIDTHS:
            best = (self.patches(vectors, w) @ self.weights[f"filter{w}"]).max(1)
            pooled.append(np.maximum(best + self.weights[f"shift{w}"], 0))
        return np.hstack(pooled) @ self.weights["out"] + self.weights["bias"]

    def gradients(self, windows: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy; through the pooling only each filter's best place counts."""
        n = len(windows)
        vectors, seen, pooled = self.weights["bytes"][windows], {}, []
        for w in WIDTHS:
            patches = self.patches(vectors, w)
            responses = patches @ self.weights[f"filter{w}"]
            place = responses.argmax(1)
            best = np.take_along_axis(responses, place[:, None], 1)[:, 0] + self.weights[f"shift{w}"]
            seen[w] = patches[np.arange(n)[:, None], place], place, best > 0
            pooled.append(np.maximum(best, 0))
        hidden = np.hstack(pooled)
        error = softmax(hidden @ self.weights["out"] + self.weights["bias"])
        error[np.arange(n), target] -= 1
        error /= n
        found = {"out": hidden.T @ error, "bias": error.sum(0), "bytes": np.zeros_like(self.weights["bytes"])}
        back = error @ self.weights["out"].T
        for k, w in enumerate(WIDTHS):
            patch, place, active = seen[w]
            part = back[:, k * FILTERS : (k + 1) * FILTERS] * active
            found[f"filter{w}"] = np.einsum("nf,nfk->kf", part, patch)
            found[f"shift{w}"] = part.sum(0)
            spread = (part[:, :, None] * self.weights[f"filter{w}"].T).reshape(n, FILTERS, w, CHANNELS)
            at = windows[np.arange(n)[:, None, None], place[:, :, None] + np.arange(w)]
            np.add.at(found["bytes"], at, spread)
        return found

    def fit(self, windows: np.ndarray, target: np.ndarray, epochs: int = EPOCHS, rate: float = 0.01, seed: int = 7) -> None:
        """Adam over shuffled batches; half of the windows are cut short, as short texts are."""
        rng, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for batch in (order[k : k + 64] for k in range(0, len(order), 64)):
                cut = np.where(rng.random(len(batch)) < 0.5, rng.integers(16, WINDOW, len(batch)), WINDOW)
                shown = np.where(np.arange(WINDOW) < cut[:, None], windows[batch], 0)
                step += 1
                for k, gradient in self.gradients(shown, target[batch]).items():
                    mean[k] += 0.1 * (gradient - mean[k])
                    square[k] += 0.001 * (gradient**2 - square[k])
                    scaled = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
                    self.weights[k] -= rate * scaled.astype(np.float32)

    def chances(self, text: pa.Array) -> np.ndarray:
        """Probabilities (texts, languages) of whole texts: the windows' mean logits, weighted by their bytes."""
        data, offsets = flat(text)
        lengths = np.diff(offsets)
        count = -(-lengths // WINDOW)
        doc = np.repeat(np.arange(len(text)), count)
        first = np.cumsum(count) - count
        start = offsets[:-1][doc] + (np.arange(len(doc)) - first[doc]) * WINDOW
        size = np.minimum(WINDOW, offsets[1:][doc] - start)
        total = np.zeros((len(text), len(self.languages)))
        for k in range(0, len(doc), 128):
            part = slice(k, k + 128)
            windows = np.zeros((len(size[part]), WINDOW), np.uint8)
            windows[np.arange(WINDOW) < size[part, None]] = data[ragged(start[part], size[part])]
            np.add.at(total, doc[part], self.scores(windows) * size[part, None])
        return softmax(total / np.maximum(lengths, 1)[:, None])

    def predict(self, text: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and its probability for whole texts."""
        chance = self.chances(text)
        best = chance.argmax(1)
        return [self.languages[k] for k in best], chance[np.arange(len(best)), best]


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def foreign(windows: np.ndarray, seed: int = 7) -> np.ndarray:
    """Windows that read like other languages: each has its letters exchanged in a way of its own.

    In every second one, vowels and consonants are exchanged among themselves, so that its words could be
    spoken. White space, digits and marks stay.
    """
    rng, table = np.random.default_rng(seed), np.tile(np.arange(256, dtype=np.uint8), (len(windows), 1))
    letters = np.arange(ord("a"), ord("z") + 1)
    vowel = np.isin(letters, np.frombuffer(b"aeiouy", np.uint8))
    for k, row in enumerate(table):
        for group in (letters[vowel], letters[~vowel]) if k % 2 else (letters,):
            row[group] = rng.permutation(group)
            row[group - 32] = row[group] - 32
        row[0x80:0xC0] = rng.permutation(row[0x80:0xC0])
    return np.take_along_axis(table, windows.astype(np.int64), 1)


def train(labelled: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang",
          sample: int = SAMPLE_PER_LANGUAGE, with_unknown: bool = False) -> ByteNetwork | None:
    """Fit the network on a bounded sample of rows with a language; None if there are none.

    The sample has about ``sample`` rows of each language, chosen by a hash of the id, and one
    window of each row from a hashed place in its text, so the driver gets a few hundred kB. ``with_unknown`` adds
    a class for texts in none of the languages, learned from the same windows with their letters exchanged.
    """
    rows = labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    counts = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, sample / counts[k]))))
    place = F.pmod(F.xxhash64(F.col(id), F.lit("place")), F.greatest(F.length(text) - WINDOW // 2, F.lit(1)))
    chosen = (
        rows.withColumn("_draw", F.pmod(F.xxhash64(F.col(id)), F.lit(1 << 20)) / (1 << 20))
        .where(F.col("_draw") < share[F.col(lang)])
        .select("_draw", F.col(lang), F.substring(F.col(text), (place + 1).cast("int"), F.lit(WINDOW)))
        .orderBy("_draw", lang).limit(2 * sample * len(languages)).collect()
    )
    windows = np.zeros((len(chosen), WINDOW), np.uint8)
    for row, (_, _, part) in zip(windows, chosen, strict=True):
        part = part.encode()[:WINDOW]
        row[: len(part)] = np.frombuffer(part, np.uint8)
    target = [r[1] for r in chosen]
    if with_unknown:
        windows, target = np.concatenate([windows, foreign(windows)]), target + [UNKNOWN] * len(chosen)
        languages = sorted({*languages, UNKNOWN})
    network = ByteNetwork(languages)
    network.fit(windows, np.array([languages.index(name) for name in target]))
    return network


def has_letter(text: str | None) -> bool:
    return bool(text) and (re.search("[A-Za-z]", text) is not None or any(map(str.isalpha, text)))


def identify(network: ByteNetwork | None, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(language, probability) of each text; "und" with probability 0 where it is null or has no letter."""
    letters = np.array([has_letter(t) for t in texts.to_pylist()], bool)
    names, chance = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    if network and letters.any():
        names[letters], chance[letters] = network.predict(texts.filter(pa.array(letters)))
    return names, chance


def predict_languages(docs: DataFrame, network: ByteNetwork | None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, lang_pred, score) of every row, from its whole text alone."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            names, chance = identify(network, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(names, pa.string()), pa.array(np.clip(chance, 0, 1))], ["id", "lang_pred", "score"]
            )

    rows = docs.select(F.col(id).alias("id"), whole(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id)


def held_out(id: str, folds: int = 4, fold: int = 2) -> Column:
    """Rows that are kept from training: a fixed quarter by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def in_known_language(docs: DataFrame, network: ByteNetwork | None, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows whose text is in any of the learned languages with at least that probability.

    That takes a network with a class for unknown languages; with another one, all texts that have a letter stay. Rows
    without text or without a letter go, and all rows go if no language was learned.
    """
    place = docs.columns.index(text)

    def known(texts: pa.Array) -> np.ndarray:
        found = np.array([has_letter(t) for t in texts.to_pylist()], bool)
        if network and found.any() and UNKNOWN in network.languages:
            found[found] = 1 - network.chances(texts.filter(pa.array(found)))[:, network.languages.index(UNKNOWN)] >= least
        return found & (network is not None)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filled = batch.column(place).fill_null("")
            found = [known(part.column("text")) for part in slices(iter([pa.RecordBatch.from_arrays([filled], ["text"])]), "text")]
            if found:
                yield batch.filter(pa.array(np.concatenate(found)))

    return docs.mapInArrow(keep, docs.schema)
