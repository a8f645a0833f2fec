"""Language of texts, and of each word in texts that switch language.

A linear-chain conditional random field labels every word.  Its features are
the letters around each position, the word's first and last letters, and a
lexicon of words seen in training.  Transition weights are learned with them.
Forward-backward gives each word's language probabilities, and a text's
language is the one with the largest share of its words.

Training takes a bounded sample of labelled stretches.  Stretches of
different languages are joined into sequences, which teaches the model how
texts switch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.batches import row_slices
from plantpulse.llm.near_dedup import mixed
from plantpulse.llm.text import SPACE_RUN, read_documents, stored
from plantpulse.llm.workers import send_package

UNKNOWN = "und"
BUCKETS = 1 << 16  # hashed letter features
AFFIX = 3
BLOCK = 128
SPREADS = 10  # a text's letters may be rarer than usual by so many standard deviations of the labelled ones

_WORDS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """The text's words in lower case: runs of letters."""
    found = _WORDS.findall(text or "")
    return [w.lower() for w in found if w.isalpha() or any(map(str.isalpha, w))]


def letter_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words in one array, and where each word's begin.

    Each letter gives the three letters around it, word ends included; each
    word also gives its first and its last ``AFFIX`` letters.
    """
    codes = np.frombuffer(("\n" + "\n".join(words) + "\n").encode("utf-32-le"), np.uint32).astype(np.uint64)
    size = np.array([len(w) for w in words])
    first = np.concatenate([[0], np.cumsum(size + 1)[:-1]]) + 1
    owner = np.repeat(np.arange(len(words)), size)
    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + first[owner]
    around = mixed(codes[at - 1] << np.uint64(42) | codes[at] << np.uint64(21) | codes[at + 1], 1)
    prefix, suffix = np.zeros(len(words), np.uint64), np.zeros(len(words), np.uint64)
    for i in range(AFFIX):
        inside = i < size
        prefix = mixed(prefix ^ np.where(inside, codes[first + np.minimum(i, size - 1)], 0).astype(np.uint64), 2)
        suffix = mixed(suffix ^ np.where(inside, codes[first + np.maximum(size - 1 - i, 0)], 0).astype(np.uint64), 3)
    starts = np.concatenate([[0], np.cumsum(size + 2)[:-1]])
    out = np.empty(size.sum() + 2 * len(words), np.uint64)
    out[starts], out[starts + 1] = prefix, suffix
    out[at - first[owner] + starts[owner] + 2] = around
    return (out % np.uint64(BUCKETS)).astype(np.int64), starts


def _norm(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def messages(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word potentials, forward and backward messages of all sequences at once, each up to a factor per word.

    ``scores`` and ``transitions`` are log potentials; ``lengths`` (none zero)
    cut ``scores`` into sequences.  Sequences are cut into blocks.  A block's
    matrix carries messages across it, so the steps taken depend on the block
    size and hardly on the longest text.
    """
    labels = scores.shape[1]
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    a = np.exp(transitions - transitions.max())
    per = -(-lengths // BLOCK)
    owner = np.repeat(np.arange(len(lengths)), per)
    ordinal = np.arange(per.sum()) - np.repeat(np.cumsum(per) - per, per)
    begin = (np.cumsum(lengths) - lengths)[owner] + ordinal * BLOCK
    size = np.minimum(BLOCK, lengths[owner] - ordinal * BLOCK)
    enter = np.where((ordinal == 0)[:, None, None], 1.0, a)  # the first word has no word before it

    order = np.argsort(-size, kind="stable")
    begin_o, size_o, enter_o = begin[order], size[order], enter[order]
    active = [int((size_o > t).sum()) for t in range(int(size_o[0]))]
    step = lambda t, n: enter_o[:n] if t == 0 else a

    across = np.broadcast_to(np.eye(labels), (len(order), labels, labels)).copy()
    for t, n in enumerate(active):
        m = across[:n] @ step(t, n) * e[begin_o[:n] + t][:, None, :]
        across[:n] = m / m.max(axis=(1, 2), keepdims=True)
    matrix = np.empty_like(across)
    matrix[order] = across

    into, back = np.full((len(order), labels), 1.0 / labels), np.full((len(order), labels), 1.0 / labels)
    by_ordinal = np.split(np.argsort(ordinal, kind="stable"), np.cumsum(np.bincount(ordinal))[:-1])
    for i in by_ordinal[1:]:
        into[i] = _norm((into[i - 1][:, None, :] @ matrix[i - 1])[:, 0])
    for i in by_ordinal[:0:-1]:
        back[i - 1] = _norm((matrix[i] @ back[i][:, :, None])[:, :, 0])

    forward, backward = np.empty_like(e), np.empty_like(e)
    now = into[order]
    for t, n in enumerate(active):
        now[:n] = _norm((now[:n, None, :] @ step(t, n))[:, 0] * e[begin_o[:n] + t])
        forward[begin_o[:n] + t] = now[:n]
    now = back[order]
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        backward[begin_o[:n] + t] = now[:n]
        now[:n] = _norm(((e[begin_o[:n] + t] * now[:n])[:, None, :] @ np.swapaxes(np.broadcast_to(step(t, n), (n, labels, labels)), 1, 2))[:, 0])
    return e, forward, backward


def posteriors(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Each word's label probabilities."""
    _, forward, backward = messages(scores, lengths, transitions)
    return _norm(forward * backward)


@dataclass
class Tagger:
    """A trained model; ``known`` holds the scores of words met before."""

    languages: list[str]
    letters: np.ndarray
    lexicon: dict[str, int]
    lexicon_weights: np.ndarray
    transitions: np.ndarray
    letter_chances: np.ndarray  # log of each letter feature's share in training
    familiar: tuple[float, float] = (0.0, -np.inf)  # how common a labelled text's letters are, and the least accepted
    known: dict[str, int] = field(default_factory=dict, repr=False)
    known_scores: np.ndarray | None = field(default=None, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"known": {}, "known_scores": None}

    def word_scores(self, words: list[str]) -> np.ndarray:
        features, starts = letter_features(words)
        entry = np.array([self.lexicon.get(w, -1) for w in words])
        scores = np.add.reduceat(self.letters[features], starts) + np.where(entry[:, None] >= 0, self.lexicon_weights[entry], 0.0)
        common = np.add.reduceat(self.letter_chances[features], starts) / np.diff(np.append(starts, len(features)))
        return np.column_stack([scores, common])

    def forget(self) -> None:
        """Free the scores of words met so far: an idle Python worker keeps its model."""
        self.known, self.known_scores = {}, None

    def _scores(self, words: list[str]) -> np.ndarray:
        if len(self.known) > 500_000 or self.known_scores is None:
            self.known, self.known_scores = {}, np.zeros((0, len(self.languages) + 1))
        new = list(set(words).difference(self.known))
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            if len(self.known) > len(self.known_scores):
                grown = np.zeros((2 * len(self.known), len(self.languages) + 1))
                grown[:len(self.known_scores)] = self.known_scores
                self.known_scores = grown
            self.known_scores[len(self.known) - len(new):len(self.known)] = self.word_scores(new)
        return self.known_scores[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def label(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Language probabilities of every word of every text; none for a text without words."""
        return self.judge(texts)[0]

    def judge(self, texts: list[list[str]]) -> tuple[list[np.ndarray], list[bool]]:
        """``label``'s probabilities, and which texts are written like the labelled ones.

        Letters of a language never taught are rare combinations in all of
        those taught.  A short text counts as if 20 usual words followed it.
        """
        lengths = np.array([len(t) for t in texts], np.int64)
        full = lengths[lengths > 0]
        if not len(full):
            return [np.zeros((0, len(self.languages)))] * len(texts), [False] * len(texts)
        scores = self._scores([w for t in texts for w in t])
        found = posteriors(scores[:, :-1], full, self.transitions)
        usual, least = self.familiar
        common = np.array([c.sum() for c in np.split(scores[:, -1], np.cumsum(lengths)[:-1])])
        alike = (common + 20 * usual) / (lengths + 20) >= least
        return np.split(found, np.cumsum(lengths)[:-1]), list(alike & (lengths > 0))


def train(sequences: list[list[tuple[str, str]]], epochs: int = 40, rate: float = 0.1, decay: float = 1e-4) -> Tagger:
    """Fit a tagger to sequences of (word, language) by gradient ascent on their likelihood."""
    languages = sorted({lang for s in sequences for _, lang in s})
    number = {lang: i for i, lang in enumerate(languages)}
    words = [w for s in sequences for w, _ in s]
    gold = np.array([number[lang] for s in sequences for _, lang in s])
    lengths = np.array([len(s) for s in sequences])
    distinct, place, counts = np.unique(np.array(words, object), return_inverse=True, return_counts=True)
    distinct = list(distinct)
    frequent = [i for i, c in enumerate(counts) if c > 1]
    lexicon = {distinct[i]: k for k, i in enumerate(frequent)}
    features, starts = letter_features(distinct)
    owner = np.repeat(np.arange(len(distinct)), np.diff(np.append(starts, len(features))))

    n = len(languages)
    letter_counts = np.bincount(features, counts[owner], BUCKETS) + 0.1
    model = Tagger(languages, np.zeros((BUCKETS, n)), lexicon, np.zeros((max(1, len(lexicon)), n)), np.zeros((n, n)),
                   np.log(letter_counts / letter_counts.sum()))
    weights = [model.letters, model.lexicon_weights, model.transitions]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    inner = np.ones(len(words), bool)
    inner[np.cumsum(lengths) - lengths] = False
    later = np.flatnonzero(inner)
    seen = np.zeros((n, n))
    np.add.at(seen, (gold[later - 1], gold[later]), 1)
    for epoch in range(1, epochs + 1):
        scores = model.word_scores(distinct)[place, :n]
        e, forward, backward = messages(scores, lengths, model.transitions)
        miss = -_norm(forward * backward)
        miss[np.arange(len(gold)), gold] += 1
        of_word = np.stack([np.bincount(place, miss[:, k], len(distinct)) for k in range(n)], 1)
        pair = forward[later - 1][:, :, None] * np.exp(model.transitions) * (e * backward)[later][:, None, :]
        expected = (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        gradients = [np.stack([np.bincount(features, of_word[owner, k], BUCKETS) for k in range(n)], 1),
                     of_word[frequent] if frequent else np.zeros((1, n)), seen - expected]
        for w, g, (m, v) in zip(weights, gradients, moments):
            g = g / len(words) - decay * w
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w += rate * (m / (1 - 0.9**epoch)) / (np.sqrt(v / (1 - 0.99**epoch)) + 1e-8)
    common = np.add.reduceat(model.word_scores(distinct)[place, n], np.cumsum(lengths) - lengths) / lengths
    model.familiar = (float(common.mean()), float(common.mean() - SPREADS * max(common.std(), 0.05)))
    return model


def labelled_stretches(docs: DataFrame, per_language: int = 400, words: int = 60) -> list[tuple[str, list[str]]]:
    """A bounded sample for training: (language, words) of about ``per_language`` stretches each.

    Documents are picked by a hash of their id and text.  A stretch starts at
    a pseudo-random word.
    """
    labelled = docs.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = stored(labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")), "languages")
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**30)) / 2**30
    picked = labelled.join(sizes, "lang").filter(chance < per_language / F.col("n"))
    all_words = F.split(F.trim(F.regexp_replace("text", SPACE_RUN, " ")), " ", -1)
    start = F.pmod(F.xxhash64("text"), F.greatest(F.size("w") - words, F.lit(1))).cast("int") + 1
    rows = picked.select("lang", "doc_id", "text", all_words.alias("w")).select(
        "lang", F.array_join(F.slice("w", start, words), " ").alias("stretch")).orderBy("lang", "stretch").collect()
    return [(r.lang, found) for r in rows if (found := words_of(r.stretch))]


def switched_sequences(stretches: list[tuple[str, list[str]]], joined: int = 3) -> list[list[tuple[str, str]]]:
    """Stretches in a fixed random order, ``joined`` to a sequence."""
    order = np.random.default_rng(0).permutation(len(stretches))
    return [[(w, stretches[i][0]) for i in order[at:at + joined] for w in stretches[i][1]]
            for at in range(0, len(order), joined)]


def identify(docs: DataFrame, model: Tagger | None, slice_chars: int = 2_000_000) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``shares`` (each language's part of the words).

    A null text or one without a letter is ``und`` with score 0, and so is
    every text without a model.
    """
    spark = docs.sparkSession
    send_package(spark)
    shared = spark.sparkContext.broadcast(model)  # a few MB whatever the corpus
    is_text = docs.schema["doc_id"].dataType.simpleString() == "string"
    schema = pa.schema([("doc_id", pa.string() if is_text else pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()),
                        ("shares", pa.map_(pa.string(), pa.float64()))])

    def rows(ids: list, texts: list[list[str]]) -> pa.RecordBatch:
        tagger = shared.value
        labels, scores, shares = [], [], []
        for p in tagger.label(texts) if tagger else [()] * len(texts):
            share = p.mean(axis=0) if len(p) else None
            labels.append(UNKNOWN if share is None else tagger.languages[int(share.argmax())])
            scores.append(0.0 if share is None else min(1.0, float(share.max())))
            shares.append([] if share is None else list(zip(tagger.languages, share.tolist())))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((ids, labels, scores, shares), schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                text = text.as_py()
                ids.append(doc_id.as_py())
                texts.append(words_of(text))
                size += len(text or "")
                if size > slice_chars:
                    yield rows(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield rows(ids, texts)
        if shared.value:
            shared.value.forget()

    out = f"doc_id {'string' if is_text else 'long'}, lang_pred string, score double, shares map<string,double>"
    return docs.select("doc_id", "text").mapInArrow(run, out)


def keep_identified(docs: DataFrame, model: Tagger | None, least_share: float = 1 / 3) -> DataFrame:
    """The rows of ``docs`` in a language that the model was taught.

    Texts whose letters don't look like any of those languages go, and so do
    texts without a letter or with a main language below ``least_share`` of
    their words.  Without a model every text with a letter stays.
    """
    spark = docs.sparkSession
    send_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = shared.value
        for part in row_slices(batches):
            texts = [words_of(t) for t in part.column("text").to_pylist()]
            if tagger:
                stays = [bool(a and p.mean(axis=0).max() >= least_share) for p, a in zip(*tagger.judge(texts))]
            else:
                stays = [bool(t) for t in texts]
            yield part.filter(pa.array(stays, pa.bool_()))
        if tagger:
            tagger.forget()

    return docs.mapInArrow(run, docs.schema)


def fit(docs: DataFrame, per_language: int = 400) -> Tagger | None:
    """A tagger trained on a bounded sample of ``docs``; None if no row has both text and language."""
    stretches = labelled_stretches(docs, per_language)
    return train(switched_sequences(stretches)) if stretches else None


def held_out(folds: int = 5, fold: int = 0) -> Column:
    """Documents kept from training, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of them."""
    docs = read_documents(spark, root)
    return identify(docs, fit(docs.filter(~held_out()))).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
