"""Language of each text by a linear-chain conditional random field over its words."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longest word; longer runs of letters, as in languages written without spaces, count as several.
WORD_LETTERS = 20
WORD = re.compile(rf"[^\W\d_]{{1,{WORD_LETTERS}}}")
FEATURES = 1 << 16
UNKNOWN = "und"
#: Words of one chain; longer texts are labelled in stretches of this length.
STRETCH = 128
GROUP_CHARS = 1 << 20


def features(word: str) -> list[int]:
    """Hashed features of a lower-case word: the word itself, its affixes and its character trigrams."""
    framed = f"<{word}>"
    parts = [f"w{word}", f"p{word[:2]}", f"p{word[:3]}", f"s{word[-2:]}", f"s{word[-3:]}"]
    parts += [framed[i : i + 3] for i in range(len(framed) - 2)]
    return [zlib.crc32(p.encode("utf-8", "surrogatepass")) % FEATURES for p in parts]


def word_scores(words: list[str], weights: np.ndarray) -> np.ndarray:
    """Score of every label for each word (words x labels)."""
    found = [features(w) for w in words]
    starts = np.cumsum([0, *map(len, found)])[:-1]
    return np.add.reduceat(weights[np.concatenate(found)], starts, axis=0)


def marginals(scores: np.ndarray, valid: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``scores`` is chains x words x labels, ``valid`` marks the words that a chain has.
    Returns each word's label probabilities, and the expected transitions summed over all chains.
    """
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions)
    ahead, back = np.empty_like(local), np.ones_like(local)
    state = local[:, 0]
    for t in range(local.shape[1]):
        state = local[:, t] * (state @ move if t else 1)
        state = state / state.sum(axis=1, keepdims=True)
        ahead[:, t] = state
    pairs = np.zeros_like(move)
    for t in range(local.shape[1] - 2, -1, -1):
        after = local[:, t + 1] * back[:, t + 1]
        step = after @ move.T
        weight = valid[:, t + 1] / (ahead[:, t] * step).sum(axis=1)
        pairs += (ahead[:, t] * weight[:, None]).T @ after * move
        back[:, t] = np.where(valid[:, t + 1, None], step / step.sum(axis=1, keepdims=True), 1)
    both = ahead * back
    return both / both.sum(axis=2, keepdims=True) * valid[..., None], pairs


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def mixed_chains(stretches: list[list[str]], labels: np.ndarray, rng: np.random.Generator) -> tuple[list[list[str]], list[np.ndarray]]:
    """Code-switched training chains, three random stretches one after the other, and the label of each word."""
    order = np.stack([rng.permutation(len(stretches)) for _ in range(3)], axis=1)
    chains = [sum((stretches[k] for k in parts), []) for parts in order]
    return chains, [np.repeat(labels[parts], [len(stretches[k]) for k in parts]) for parts in order]


def fit(stretches: list[list[str]], langs: list[str], epochs: int = 5, batch: int = 128, rate: float = 0.05, seed: int = 7) -> LanguageModel:
    """Maximum-likelihood weights by Adam on code-switched chains of the labelled stretches."""
    names = sorted(set(langs))
    gold = np.array([names.index(x) for x in langs], int)
    model = LanguageModel(names, np.zeros((FEATURES, len(names)), np.float32), np.zeros((len(names), len(names))))
    if len(names) < 2:
        return model
    rng, eye = np.random.default_rng(seed), np.eye(len(names))
    params = [model.weights, model.transitions]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    known: dict[str, list[int]] = {w: features(w) for s in stretches for w in s}
    for _ in range(epochs):
        chains, labels = mixed_chains(stretches, gold, rng)
        for at in range(0, len(chains), batch):
            step += 1
            part, truth = chains[at : at + batch], np.concatenate(labels[at : at + batch])
            found = [known[w] for chain in part for w in chain]
            sizes, lengths = np.array([len(f) for f in found]), np.array([len(chain) for chain in part])
            ids = np.concatenate(found)
            valid = np.arange(lengths.max()) < lengths[:, None]
            scores = np.zeros((*valid.shape, len(names)))
            scores[valid] = np.add.reduceat(model.weights[ids], np.cumsum(sizes) - sizes, axis=0)
            chance, pairs = marginals(scores, valid, model.transitions)
            error = chance[valid] - eye[truth]
            slope = np.stack([np.bincount(ids, np.repeat(error[:, k], sizes), FEATURES) for k in range(len(names))], axis=1)
            inside = np.delete(np.arange(1, len(truth)), np.cumsum(lengths)[:-1] - 1)
            seen = np.zeros_like(pairs)
            np.add.at(seen, (truth[inside - 1], truth[inside]), 1)
            for k, g in enumerate((slope / len(part), (pairs - seen) / len(part))):
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                params[k] -= (rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(params[k].dtype)
    return model


def train(labelled: DataFrame, sample_rows: int = 3000, words: int = 20) -> LanguageModel:
    """Fit on a bounded sample: a stretch of up to ``words`` words from each of ``sample_rows`` random rows.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``.  Rows come in the order of a hash, and
    each stretch starts at a hashed place of its text, so every part of a text may be drawn.
    Only drawn texts are split; those without a word are passed over.
    """
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(rf"\p{{L}}{{1,{WORD_LETTERS}}}"), F.lit(0))
    spare = F.greatest(F.size("words") - words, F.lit(0)) + 1
    order = F.xxhash64("doc_id", F.lit("sample"))
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    last = usable.select(order.alias("order")).orderBy("order").limit(sample_rows).agg(F.max("order")).first()[0]
    sample = (
        usable.filter(order <= F.lit(last).cast("long"))
        .select("lang", order.alias("order"), tokens.alias("words"))
        .filter(F.size("words") > 0)
        .select("lang", "order", F.slice("words", F.pmod("order", spare).cast("int") + 1, words).alias("words"))
        .orderBy("order", "lang")
        .limit(sample_rows)
        .collect()
    )
    return fit([r["words"] for r in sample], [r["lang"] for r in sample])


class Labeller:
    """Applies a model; remembers the scores of the first ``most`` different words."""

    def __init__(self, model: LanguageModel, most: int = 500_000) -> None:
        self.model, self.most = model, most
        self.places: dict[str, int] = {}
        self.scores = np.zeros((0, len(model.labels)), np.float32)

    def _scores(self, words: list[str]) -> np.ndarray:
        new = [w for w in dict.fromkeys(words) if w not in self.places]
        if new:
            if len(self.places) + len(new) > self.most:
                self.places, self.scores = {}, self.scores[:0]
                new = list(dict.fromkeys(words))
            self.places.update(zip(new, range(len(self.scores), len(self.scores) + len(new)), strict=True))
            self.scores = np.concatenate([self.scores, word_scores(new, self.model.weights)])
        return self.scores[np.fromiter(map(self.places.__getitem__, words), int, len(words))]

    def label(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The language of most words of each text, and its share of them."""
        found = [WORD.findall(t.lower()) for t in texts]
        counts = np.array([len(f) for f in found])
        totals = np.zeros((len(texts), len(self.model.labels)))
        if counts.sum():
            scores = self._scores([w for f in found for w in f])
            text = np.repeat(np.arange(len(texts)), counts)
            place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
            chain = np.cumsum(place % STRETCH == 0) - 1
            padded = np.zeros((chain[-1] + 1, STRETCH, scores.shape[1]))
            valid = np.zeros(padded.shape[:2], bool)
            padded[chain, place % STRETCH], valid[chain, place % STRETCH] = scores, True
            chance, _ = marginals(padded, valid, self.model.transitions)
            np.add.at(totals, text[place % STRETCH == 0], chance.sum(axis=1))
        best = totals.argmax(axis=1)
        share = totals.max(axis=1) / np.maximum(counts, 1)
        letters = [n > 0 and any(map(str.isalpha, t)) for n, t in zip(counts, texts, strict=True)]
        return (
            [self.model.labels[b] if ok else UNKNOWN for b, ok in zip(best, letters, strict=True)],
            [min(1.0, float(s)) if ok else 0.0 for s, ok in zip(share, letters, strict=True)],
        )


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the documents, by a checksum of the id, that training never sees."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row; only the text is looked at.

    Null text, or text without letters, is ``und`` with score 0, and so is all text if the model has no label.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        labeller = Labeller(model)
        for batch in batches:
            group = batch["text"].str.len().cumsum() // GROUP_CHARS
            for _, part in batch.groupby(group):
                langs, scores = labeller.label(part["text"].tolist())
                yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": langs, "score": scores})

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    if not model.labels:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return texts.mapInPandas(run, "doc_id long, lang_pred string, score double")
