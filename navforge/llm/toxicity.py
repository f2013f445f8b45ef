"""Toxicity scores: boosted trees over dense text features, calibrated to probabilities.

The features are densities of a fixed list of insults and of word stems that labelled toxic texts
have much more often than others, and rates of capitals, punctuation and obfuscated words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navforge.llm.scratch import materialise
from navforge.llm.words import LOWER, SPACES, texts, words

#: Insults and slurs by which a text attacks someone, in the languages of the corpus.
INSULTS = """
idiot idiots moron morons stupid dumb dumbass fool fools imbecile cretin loser losers pathetic worthless disgusting trash
garbage scum scumbag clown clowns coward jerk creep freak pig swine vermin filth filthy parasite degenerate retard retarded
bastard bitch asshole shithead dickhead bullshit shit fuck fucking fucker cunt whore slut twat wanker prick douchebag
dummkopf arschloch trottel schlampe hurensohn abschaum wichser
connard connasse salope salaud imbécile débile ordure enculé crétin
estúpido imbécil gilipollas cabrón puta mierda pendejo escoria basura
""".split()
#: Words for the person spoken to.
YOU = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes vosotros".split()
#: Words between an insult and a word for the person spoken to.
NEAR = 5

#: A learned stem is a word's first bytes. It is in so many toxic texts at least, in number and
#: share, and so many times as often in them as in others; the strongest ones are used.
STEM, LEAST_TEXTS, LEAST_SHARE, TIMES, MOST_STEMS = 5, 3, 0.01, 5, 2000

FEATURES = ["stems", "stem_rate", "insults", "insult_rate", "hidden_insults", "insults_near_you", "capitals", "punctuation", "exclamations", "obfuscated", "length"]

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LEET = LOWER.copy()
_LEET[[*b"0134577@$"]] = [*b"oieasttas"]
_MARKS = np.zeros(256, bool)
_MARKS[[x for x in range(33, 127) if not chr(x).isalnum()]] = True
_STOPS = SPACES.copy()
_STOPS[[x for x in range(33, 127) if not chr(x).isalnum() and chr(x) not in "@$"]] = True


def _hashes(listed: list[str]) -> np.ndarray:
    (_, data, offsets), = texts(pa.array([" ".join(listed)]))
    return np.unique(words(data, offsets).hashes)


def learn_stems(texts_: DataFrame) -> np.ndarray:
    """Hashes of the stems that mark toxic texts, from rows (text, label)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for at, data, offsets in texts(batch.column(0)):
                found = words(data, offsets, ~_LETTERS, stem=STEM)
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(found.first))
                pairs = np.unique(np.stack([owner.astype(np.uint64), found.hashes]), axis=1)
                toxic = labels[at + pairs[0].astype(np.int64)]
                stems, place = np.unique(pairs[1], return_inverse=True)
                yield pa.RecordBatch.from_pydict({"stem": stems.view(np.int64), "toxic": np.bincount(place, toxic, len(stems)), "texts": np.bincount(place, minlength=len(stems)).astype(float)})

    toxic, total = texts_.agg(F.sum("label"), F.count("*")).first()
    stems = texts_.select("text", "label").mapInArrow(run, "stem long, toxic double, texts double").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    times = (F.col("toxic") / toxic) / ((F.col("texts") - F.col("toxic") + 0.5) / (total - toxic + 1))
    strong = stems.where((F.col("toxic") >= max(LEAST_TEXTS, LEAST_SHARE * toxic)) & (times >= TIMES))
    return np.array([r.stem for r in strong.orderBy((times * F.col("toxic")).desc(), "stem").limit(MOST_STEMS).collect()], np.int64).view(np.uint64)


def toxicity_features(docs: DataFrame, stems: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, *FEATURES) over whole texts; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        insults, you = _hashes(INSULTS), _hashes(YOU)
        for batch in batches:
            rows = [np.zeros((len(FEATURES), 0))]
            for _, data, offsets in texts(batch.column(1)):
                plain, leet = words(data, offsets, ~_LETTERS), words(data, offsets, _STOPS, _LEET)

                def rate(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
                    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

                hits, near = np.isin(plain.hashes, insults), np.concatenate([[0], np.cumsum(np.isin(plain.hashes, you))])
                place = np.arange(len(hits))
                close = near[np.minimum(place + NEAR + 1, len(hits))] > near[np.maximum(place - NEAR, 0)]
                learned = rate(np.isin(words(data, offsets, ~_LETTERS, stem=STEM).hashes, stems), plain.first)
                letters = _LETTERS[data]
                inner = ~letters[1:-1] & ~SPACES[data[1:-1]] & letters[:-2] & letters[2:] if len(data) > 2 else np.zeros(0, bool)
                inner = np.concatenate([[False], inner, [False]])[: len(data)]
                found, size, count = rate(hits, plain.first), np.maximum(np.diff(offsets), 1), np.maximum(np.diff(plain.first), 1)
                hidden = np.maximum(rate(np.isin(leet.hashes, insults), leet.first) - found, 0)
                rows.append(np.stack([
                    np.minimum(learned, 20), learned / count, np.minimum(found, 20), found / count, np.minimum(hidden, 20), rate(hits & close, plain.first) / np.maximum(found, 1),
                    rate((data >= 65) & (data <= 90), offsets) / size, rate(_MARKS[data], offsets) / size, rate(data == 33, offsets) / size,
                    rate(inner, offsets) / count, np.log1p(np.diff(offsets)),
                ]))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, np.concatenate(rows, axis=1))], names=["doc_id", *FEATURES])

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, " + ", ".join(f"{x} double" for x in FEATURES))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_labels: int = 20_000, seed: int = 5) -> DataFrame:
    """Rows (doc_id, score), one per row of docs: the probability that the text is toxic.

    ``labels`` (doc_id, toxic) teach the model; of more than ``most_labels`` about that many are
    used, chosen by a hash of their ids. Three quarters of them grow the trees, and an isotonic
    regression on the rest turns the trees' votes into probabilities. Null labels teach nothing;
    if there are no labels of both kinds, every score is the share of toxic ones (0 without any).
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("double").alias("label")).dropDuplicates(["doc_id"])
    kept = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) < most_labels / max(labels.count(), 1) * (1 << 30)
    known = materialise(docs.where(kept).join(labels.where(kept), "doc_id"), "labelled")
    toxic, total = known.agg(F.sum("label"), F.count("*")).first()
    if not toxic or toxic == total:
        return docs.select("doc_id", F.lit(toxic / total if total else 0.0).alias("score"))
    stems = learn_stems(known)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    features = assembler.transform(toxicity_features(docs, stems)).select("doc_id", "features")
    known = materialise(assembler.transform(toxicity_features(known, stems)).select("doc_id", "features").join(known.select("doc_id", "label"), "doc_id"), "examples")
    fold = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(4))
    kinds = {(r.calibrate, r.label): r["count"] for r in known.groupBy((fold == 0).alias("calibrate"), "label").count().collect()}
    if not (kinds.get((False, 0.0)) and kinds.get((False, 1.0))):
        fold, kinds = F.lit(1), {}  # too few to calibrate
    trees = GBTClassifier(maxIter=20, maxDepth=3, minInstancesPerNode=3, stepSize=0.2, seed=seed).fit(known.where(fold != 0))

    def votes(rows: DataFrame) -> DataFrame:
        return trees.transform(rows).withColumn("votes", vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction")

    if not (kinds.get((True, 0.0)) and kinds.get((True, 1.0))):
        return votes(features).select("doc_id", F.col("votes").alias("score"))
    steps = IsotonicRegression(featuresCol="votes", predictionCol="score").fit(votes(known.where(fold == 0)))
    return steps.transform(votes(features)).select("doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))
