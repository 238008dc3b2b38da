"""Toxicity of documents and sentences by multiple-instance learning.

Only whole documents carry labels, yet a few sentences make a document toxic.
Each sentence gets a logistic score from its words, and a document's score is
their noisy-or: the probability that at least one sentence is toxic.  Weights are
trained through the noisy-or from document labels alone, so the same model
then points at the offending sentences.

Harmless sentences score a little above zero, and a long text has many of them.
What that many sentences of clean documents add up to is therefore taken off.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.llm.lookup import rows_where

START_BYTES = 4
#: ASCII capitals to small letters, sentence ends to line ends, other ASCII but letters, digits and ' to spaces.
SENTENCES = bytes(
    code + 32 if 65 <= code <= 90 else 10 if chr(code) in ".!?\n" else code if code > 127 or chr(code).isalnum() or chr(code) == "'" else 32 for code in range(256)
)
SCORE = "doc_id long, score double, sentences array<struct<start:long,end:long,score:double>>"


@dataclass
class SentenceModel:
    """Weights of known words, and of word beginnings for all other words; zero where a word says nothing."""

    words: dict[bytes, float]
    starts: dict[bytes, float]
    bias: float
    #: Mean and standard deviation of what a sentence of a clean document adds to a text's evidence.
    noise: tuple[float, float] = (0.0, 0.0)

    def score(self, sentence: bytes) -> float:
        """Probability that a plain sentence is toxic; zero if none of its words has a weight."""
        words, starts = self.words, self.starts
        weights = [words[word] if word in words else starts.get(word[:START_BYTES], 0.0) for word in sentence.split()]
        if not any(weights):
            return 0.0
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.bias + sum(weights)))))

    def judge(self, text: bytes, offending: float = 0.5) -> tuple[float, list[dict]]:
        """Score of a text, and its sentences that score ``offending`` or more."""
        evidence, at, found = 0.0, 0, []
        read = characters = 0
        sentences = text.translate(SENTENCES).split(b"\n")
        for sentence in sentences:
            if toxic := self.score(sentence):
                evidence -= math.log1p(-min(toxic, 1 - 1e-9))
                if toxic >= offending:
                    characters += len(text[read:at].decode())
                    length = len(text[at : at + len(sentence)].decode())
                    found.append({"start": characters, "end": characters + length, "score": toxic})
                    read, characters = at + len(sentence), characters + length
            at += len(sentence) + 1
        usual, spread = self.noise
        return -math.expm1(-max(0.0, evidence - len(sentences) * usual - 2 * math.sqrt(len(sentences)) * spread)), found


def train(samples: Iterable[tuple[bytes, int]], steps: int = 150, rate: float = 0.1, penalty: float = 1e-3, features: int = 500) -> SentenceModel:
    """Fit a model to (text, label) pairs by gradient steps through the noisy-or.

    Words that occur in fewer than three samples share a weight with words of
    the same beginning.  The ``features`` words and beginnings whose presence
    differs most between the labels get weights.  A fifth of the clean texts is
    kept apart to measure what harmless sentences score.  Without both labels every
    score is zero.
    """
    texts, labels, unseen = [], [], []
    once: dict[bytes, bytes] = {}
    for number, (text, label) in enumerate(samples):
        if not label and number % 5 == 4:
            unseen.append(text)
            continue
        texts.append([[once.setdefault(word, word) for word in sentence.split()] for sentence in text.translate(SENTENCES).split(b"\n")])
        labels.append(label)
    toxic = np.array(labels, dtype=float)
    counts = Counter(word for text in texts for word in {word for sentence in text for word in sentence})
    known = {word for word, count in counts.items() if count >= 3}
    present: Counter = Counter()
    offending: Counter = Counter()
    for text, label in zip(texts, labels, strict=True):
        found = {(word in known, word if word in known else word[:START_BYTES]) for sentence in text for word in sentence}
        present.update(found)
        if label:
            offending.update(found)
    share = toxic.mean() if len(toxic) else 0.0
    if not 0 < share < 1:
        return SentenceModel({}, {}, 0.0)
    contrast = {feature: abs(offending[feature] - count * share) / math.sqrt(count * share * (1 - share) + 1) for feature, count in present.items() if count >= 3}
    chosen = {feature: number for number, feature in enumerate(sorted(contrast, key=lambda feature: (-contrast[feature], feature))[:features]) if contrast[feature] >= 1.5}
    if not chosen:
        return SentenceModel({}, {}, 0.0)

    numbers, sentence_of, document_of = [], [], []
    for document, text in enumerate(texts):
        for sentence in text:
            own = [chosen[feature] for word in sentence if (feature := (word in known, word if word in known else word[:START_BYTES])) in chosen]
            if own:
                numbers += own
                sentence_of += [len(document_of)] * len(own)
                document_of.append(document)
    numbers, sentence_of, document_of = map(np.array, (numbers, sentence_of, document_of))
    weights = np.zeros(len(chosen) + 1)
    weights[-1] = -2.0
    slope, power = np.zeros_like(weights), np.zeros_like(weights)
    balance = np.where(toxic > 0, 0.5 / share, 0.5 / (1 - share))
    for step in range(1, steps + 1):
        sums = np.bincount(sentence_of, weights[numbers], len(document_of)) + weights[-1]
        scores = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
        joint = np.maximum(-np.expm1(np.bincount(document_of, np.log1p(-np.minimum(scores, 1 - 1e-9)), len(texts))), 1e-6)
        pull = (scores * (1 - (toxic / joint)[document_of])) * balance[document_of]
        gradient = np.append(np.bincount(numbers, pull[sentence_of], len(chosen)), pull.sum()) / len(texts)
        gradient[:-1] += penalty * weights[:-1] / math.sqrt(len(texts))
        slope, power = 0.9 * slope + 0.1 * gradient, 0.99 * power + 0.01 * gradient**2
        weights -= rate * (slope / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
    by_word = {word: float(weights[chosen[True, word]]) if (True, word) in chosen else 0.0 for word in known}
    model = SentenceModel(by_word, {start: float(weights[number]) for (whole, start), number in chosen.items() if not whole}, float(weights[-1]))
    added = np.array([-math.log1p(-min(model.score(sentence), 1 - 1e-9)) for text in unseen for sentence in text.translate(SENTENCES).split(b"\n")])
    # The mean is taken at the upper end of what so many sentences can tell.
    return replace(model, noise=(float(added.mean() + 2 * added.std() / math.sqrt(len(added))), float(added.std())) if len(added) else (0.0, 0.0))


def drawn_sentences(text: bytes, size: int) -> bytes:
    """Sentences from all over a text, together about ``size`` bytes; a text no longer than that stays whole."""
    if len(text) <= size:
        return text
    sentences = text.translate(SENTENCES).split(b"\n")
    step = len(text) / size
    return b"\n".join([sentences[int(number * step)][:size] for number in range(int(len(sentences) / step))])[: 2 * size]


def train_on_labels(docs: DataFrame, labels: DataFrame, sample_documents: int = 8_000, most_bytes: int = 1 << 14) -> SentenceModel:
    """Train on a bounded sample of the labelled documents.

    The sample holds at most ``sample_documents`` labels (doc_id, toxic), picked
    by a hash of the id.  Of a longer document it holds sentences of about
    ``most_bytes`` bytes together, drawn from the whole text.  Rows without an id
    or a label are left out.
    """
    picked = labels.where("doc_id is not null and toxic is not null").select(F.col("doc_id").alias("_label_id"), "toxic").orderBy(F.xxhash64("_label_id"), "toxic").limit(sample_documents)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [drawn_sentences(text.as_py(), most_bytes) for text in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "text": pa.array(texts, pa.binary())})

    sample = docs.select("doc_id", text.alias("text")).join(F.broadcast(picked), F.col("doc_id") == F.col("_label_id"))
    drawn = sample.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"), "text").mapInArrow(draw, "doc_id long, toxic int, text binary")
    rows = sorted(drawn.collect(), key=lambda row: (row["doc_id"], row["toxic"], bytes(row["text"])))
    return train((bytes(row["text"]), row["toxic"]) for row in rows)


def score_documents(docs: DataFrame, model: SentenceModel, offending: float = 0.5) -> DataFrame:
    """(doc_id, score, sentences) of every document; null and empty texts score 0.

    ``sentences`` lists start, end (in characters) and score of the sentences
    that score ``offending`` or more.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = [shared.value.judge(text.as_py(), offending) for text in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array([score for score, _ in judged], pa.float64()), "sentences": pa.array([found for _, found in judged], kind)})

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(scan, SCORE)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more under a model trained on ``labels``."""
    model = docs.sparkSession.sparkContext.broadcast(train_on_labels(docs, labels))
    return rows_where(docs, lambda text: model.value.judge(text)[0] < threshold)
