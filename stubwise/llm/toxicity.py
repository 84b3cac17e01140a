"""Toxicity scores from subword-bag embeddings.

A word is the mean of the embeddings of its character n-grams (3 to 6 bytes of
UTF-8, with the spaces around the word), a passage the mean of its words, and
a linear softmax over the passage gives the probability.  Embeddings and
softmax are trained jointly, in numpy, so a misspelt or inflected word that was
never seen still has the vectors of the n-grams it shares with known ones.

A few toxic words in a long text must not drown in it: a text is as toxic as
its most toxic passage.  Labels are given per text, so training starts with
every passage under its text's label and then counts, of a toxic text, only
the passages that score as toxic as the text itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stubwise.llm.texts import fold, share, shared, table
from stubwise.session import materialize, ship_package

GRAMS = (3, 4, 5, 6)
BITS = 20
PASSAGE = 4
BLOCK = 1 << 15
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def grams(text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Buckets of all n-grams in ``text``, the number of the word each belongs
    to, and how many words there are.  ``text`` starts and ends with a space."""
    raw = np.frombuffer(text, np.uint8)
    space = SPACES[raw]
    number = np.cumsum(space[:-1] & ~space[1:], dtype=np.int32)
    raw = np.where(space, 32, raw).astype(np.uint32)
    n_words = int(number[-1]) if len(number) else 0
    number = np.append(0, number)[:len(raw)]  # at a letter: its word, from 1
    buckets, owners = [], []
    for n in GRAMS:
        size = len(raw) - n + 1
        if size <= 0:
            continue
        # Only the ends of an n-gram may be spaces.
        inside = np.zeros(size, bool)
        for k in range(1, n - 1):
            inside |= space[k:k + size]
        at = np.flatnonzero(~inside)
        code = np.full(len(at), n, np.uint32)
        for k in range(n):
            code = (code ^ raw[at + k]) * np.uint32(0x01000193)
        buckets.append(((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)).astype(np.int32))
        owners.append(number[at + 1] - 1)
    if not buckets:
        return np.array([], np.int32), np.array([], np.int32), n_words
    return np.concatenate(buckets), np.concatenate(owners), n_words


def clean(text: str | None) -> bytes:
    """Text as the n-grams see it: lower case, with a space on either side."""
    return b" " + (text or "").lower().encode("utf-8", "surrogatepass") + b" "


def mean_by(owner: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Mean of the values of each owner, 0 for one without any."""
    return np.bincount(owner, values, size) / np.maximum(np.bincount(owner, minlength=size), 1)


class Scorer:
    """A trained model folded into one weight per bucket (4 MB)."""

    def __init__(self, of_gram: np.ndarray, bias: float):
        self.of_gram, self.bias = of_gram, bias

    def logits(self, texts: Iterable[str | None]) -> np.ndarray:
        """Log odds of the most toxic passage of each text; the bias alone for
        a text without words.  Long texts are read in overlapping blocks."""
        out = []
        for text in texts:
            found, best = clean(text).split(), -np.inf
            for start in range(0, max(len(found) - PASSAGE + 1, 1), BLOCK):
                bucket, owner, n = grams(b" " + b" ".join(found[start:start + BLOCK + PASSAGE - 1]) + b" ")
                if n:
                    total = np.append(0, np.cumsum(mean_by(owner, self.of_gram[bucket], n)))
                    k = min(n, PASSAGE)
                    best = max(best, float((total[k:] - total[:-k]).max()) / k)
            out.append(self.bias + (best if found else 0.0))
        return np.array(out)


class Model:
    """N-gram embeddings and the softmax over their averages (two classes, so
    one weight vector and a bias)."""

    def __init__(self, dims: int = 8, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.embeddings = np.zeros((1 << BITS, dims), np.float32)
        self.weights = draw.normal(0, 1, dims).astype(np.float32)
        self.bias = 0.0

    def fit(self, texts: list[str], labels: np.ndarray, rounds: int = 3, steps: int = 20,
            rate: float = 0.3, decay: float = 1e-3) -> Model:
        """Train on whole texts; without both classes the score is constant."""
        known: dict[bytes, int] = {}
        counts, flat = [], []
        for text in texts:
            found = clean(text).split()
            counts.append(len(found))
            flat.extend(known.setdefault(w, len(known)) for w in found)
        share = float(np.mean(labels)) if len(labels) else 0.0
        if not known or share in (0.0, 1.0):
            self.bias = 4.0 if share == 1.0 else -4.0
            return self
        word, sizes = np.array(flat, np.intp), np.array(counts)
        text_of = np.repeat(np.arange(len(texts)), sizes)
        within = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        first = np.flatnonzero(within % PASSAGE == 0)
        length = np.diff(np.append(first, len(word)))
        text_of = text_of[first]
        truth = np.asarray(labels)[text_of].astype(float)
        bucket, owner, v = grams(b" " + b" ".join(known) + b" ")
        used, slot = np.unique(bucket, return_inverse=True)
        owner = owner.astype(np.intp)
        per_word = np.maximum(np.bincount(owner, minlength=v), 1)

        e, w, b = self.embeddings[used], self.weights, np.zeros(1, np.float32)
        state = [(np.zeros_like(x), np.zeros_like(x)) for x in (e, w, b)]
        weight = np.ones(len(first))
        for step in range(1, rounds * steps + 1):
            of_word = np.bincount(owner, (e @ w)[slot], v) / per_word
            odds = np.add.reduceat(of_word[word], first) / length + b
            if step % steps == 0:
                # Passages of a toxic text that are neither toxic nor its worst
                # no longer count as toxic.
                top = np.full(len(texts), -np.inf)
                np.maximum.at(top, text_of, odds)
                weight = np.where((truth == 1) & (odds < np.minimum(top[text_of], 0)), 0.0, 1.0)
            error = weight * (1 / (1 + np.exp(-np.clip(odds, -50, 50))) - truth) / weight.sum()
            back = np.bincount(word, np.repeat(error / length, length), v) / per_word
            of_gram = np.bincount(slot, back[owner], len(used)).astype(np.float32)
            slopes = [of_gram[:, None] * w + (decay / len(used)) * e, of_gram @ e, error.sum()]
            pace = rate * (1 - 0.9 * step / (rounds * steps))
            for x, (m, s), g, r in zip((e, w, b), state, slopes, (pace, pace / 10, pace), strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                x -= r * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-7)
        self.embeddings[used], self.weights, self.bias = e, w, float(b[0])
        return self

    def scorer(self) -> Scorer:
        """The part of the model that scoring needs: one number per bucket."""
        return Scorer((self.embeddings @ self.weights).astype(np.float32), float(self.bias))

    def centre(self, texts: list[str], labels: np.ndarray) -> Model:
        """Move the bias so that log odds 0 errs least on texts not trained on;
        among equally good places, halfway between the classes."""
        if len(set(labels.tolist())) == 2:
            odds = self.scorer().logits(texts)
            order = np.argsort(odds, kind="stable")
            toxic = np.asarray(labels)[order] == 1
            errors = np.append(0, np.cumsum(toxic)) + np.append(np.cumsum(~toxic[::-1])[::-1], 0)
            best = np.flatnonzero(errors == errors.min())
            ends = np.concatenate([[odds.min() - 1], odds[order], [odds.max() + 1]])
            cut = best[len(best) // 2]
            self.bias -= float((ends[cut] + ends[cut + 1]) / 2)
        return self


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 4000, max_chars: int = 20_000) -> Scorer:
    """Train on a bounded sample of ``docs`` (doc_id, text) with ``labels``
    (doc_id, label).

    The sample is drawn from the labels by id hash, about ``max_rows`` of them;
    texts of over ``max_chars`` characters are passed over, so one task holds
    all.  Every fourth row only places the threshold.  The model is trained
    inside a Spark task and comes back as 4 MB.  Without labelled rows all
    scores are low.
    """
    ship_package()
    known = labels.filter(F.col("label").isNotNull())
    share = max_rows / max(known.count(), 1)
    # Written first, so that Spark knows how few they are and sends them to the
    # texts instead of moving the texts.
    drawn = materialize(known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
                        .select(F.col("doc_id").alias("_id"), "label"))
    sample = (docs.filter(F.length("text") <= max_chars).join(drawn, F.col("doc_id") == F.col("_id"))
              .select("text", "label", F.xxhash64("doc_id", "text").alias("_order")))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        model = Model()
        if frames:
            rows = pd.concat(frames).sort_values(["_order", "label"], ignore_index=True)
            held = (rows.index % 4 == 3) & (len(rows) >= 40)
            texts, labels = rows["text"].tolist(), rows["label"].to_numpy()
            model.fit([t for t, h in zip(texts, held, strict=True) if not h], labels[~held])
            model.centre([t for t, h in zip(texts, held, strict=True) if h], labels[held])
            scorer = model.scorer()
            yield pd.DataFrame({"of_gram": [scorer.of_gram.tobytes()], "bias": [scorer.bias]})

    found = sample.coalesce(1).mapInPandas(fit, "of_gram binary, bias double").first()
    if found is None:
        return Scorer(np.zeros(1 << BITS, np.float32), -4.0)
    return Scorer(np.frombuffer(found["of_gram"], np.float32), found["bias"])


def toxicity(scorer: Scorer, text: Column, spark: SparkSession) -> Column:
    """Probability, from 0 to 1, that a text is toxic; a null text counts as empty."""
    handle = share(spark, scorer)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared(handle)
        for texts in batches:
            yield pd.Series(1 / (1 + np.exp(-np.clip(model.logits(texts), -500, 500))))

    return probability(text)


def score_documents(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """``docs`` with ``held_out``, ``score`` and ``predicted`` (score of 0.5 or
    more).  ``labels`` (doc_id, toxic) teach the model, except those of fold 0,
    which are held out.  Repeated rows are scored alike."""
    known = labels.filter(fold(F.col("doc_id"), folds) != 0).select("doc_id", F.col("toxic").alias("label"))
    score = toxicity(train(docs.select("doc_id", "text"), known), F.col("text"), docs.sparkSession)
    return (docs.withColumn("held_out", fold(F.col("doc_id"), folds) == 0)
            .withColumn("score", score)
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside fold 0."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_documents(docs, table(spark, tables_dir, "labels")).drop("text")
