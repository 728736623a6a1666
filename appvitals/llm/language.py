"""Language identification from averaged, hashed subword embeddings (after Joulin et al., EACL 2017).

A text is represented by the mean of its character n-gram embeddings and classified by a linear softmax layer. Spark
draws a bounded sample stratified equally by language. Most of the sample is used to fit the model with stochastic
gradient descent, and the rest is held out to calibrate the probabilities so that score thresholds are meaningful.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.llm.columns import text_or_empty, unique_column_name
from appvitals.llm.tasks import map_slices, prepare_tasks

UNDETERMINED = "und"

_BUCKET_BITS = 18
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_CHARS = 16_384
# Each training example consists of this many runs of consecutive subwords, sampled at random offsets in its text.
_RUNS, _RUN_LENGTH = 8, 32
# Examples are truncated to these lengths during training and calibration, so the model also handles short texts.
_EXAMPLE_LENGTHS = (8, 16, 32, 64, 128, 256)
_PREDICTION_TYPE = pa.struct(
    [("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]
)


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier over hashed subwords.

    ``votes`` is the embedding table premultiplied by the softmax weights, which gives the same logits with less work.
    Logits are scaled by ``sharpness * n / (n + half_trust)`` for a text of ``n`` subwords.
    """

    languages: tuple[str, ...]
    votes: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 0.0

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language of the full text and its probability, breaking ties by sort order."""
        logit_sum = np.zeros(len(self.languages))
        count = 0
        for buckets in _hash_subwords(text):
            logit_sum += np.ones(len(buckets), np.float32) @ self.votes.take(
                buckets, axis=0
            )
            count += len(buckets)
        if not count or not self.languages:
            return UNDETERMINED, 0.0
        probs = _softmax(logit_sum * self.sharpness / (count + self.half_trust))
        return self.languages[probs.argmax()], float(probs.max())


def fit_language_model(
    labelled: DataFrame,
    max_examples: int = 20_000,
    dimensions: int = 16,
    steps: int = 2_000,
    seed: int = 0,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a model on at most ``max_examples`` distinct labelled texts, each sampled down to 1 KiB of subwords.

    Rows with no label or no letters are ignored, and duplicates count once. The model depends only on the texts and
    labels, not on row order. Without usable training data, it predicts ``und`` for every text.
    """
    labels, examples = _sample_training_data(labelled, max_examples, text_col, lang_col)
    languages, first_indices, targets = np.unique(
        labels, return_index=True, return_inverse=True
    )
    if len(languages) < 2:
        return LanguageModel(
            tuple(languages), np.zeros((2**_BUCKET_BITS, len(languages)), np.float32)
        )
    is_holdout = np.arange(len(targets)) % 8 == 7
    is_holdout[first_indices] = False
    bucket_logits = _train_sgd(
        examples[~is_holdout],
        targets[~is_holdout],
        dimensions,
        steps,
        np.random.default_rng(seed),
    )
    return LanguageModel(
        tuple(languages),
        bucket_logits,
        *_calibrate(bucket_logits, examples[is_holdout], targets[is_holdout]),
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.6,
    text_col: str = "text",
    result_col: str = "language",
) -> DataFrame:
    """Add ``result_col`` to ``docs``: a struct of ``lang``, its probability ``score`` and a ``rejected`` flag.

    A prediction is rejected if its calibrated probability is below ``min_score``, which is typical of very short
    texts, evenly mixed languages and unseen scripts. A null text or one without letters gets ``und`` with score 0 and
    is rejected. Each row is classified independently on its full text, regardless of length. Empty input returns no
    rows, and an existing ``result_col`` column is overwritten.
    """
    prepare_tasks(docs.sparkSession)
    # The model size depends only on the number of buckets and languages: 1 MiB per language.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, rejected boolean")
    def identify(texts: pa.Array) -> pa.Array:
        predictions = (
            broadcast_model.value.predict(text.as_py().decode(errors="replace"))
            for text in texts
        )
        return pa.array(
            [
                (lang, score, not score or score < min_score)
                for lang, score in predictions
            ],
            _PREDICTION_TYPE,
        )

    return docs.withColumn(result_col, identify(text_or_empty(text_col).cast("binary")))


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.6,
    text_col: str = "text",
) -> DataFrame:
    """Filter out the rows that :func:`identify_language` rejects, leaving the others unchanged."""
    result_col = unique_column_name(docs, "language")
    return (
        identify_language(docs, model, min_score, text_col, result_col)
        .filter(~F.col(result_col)["rejected"])
        .drop(result_col)
    )


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letters to their own code point and everything else to 0 (a word boundary)."""
    code_points = np.arange(0x110000, dtype="<u4")
    return np.where(np.strings.isalpha(code_points.view("<U1")), code_points, 0)


def _hash_subwords(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all within-word n-grams, including word boundaries, chunk by chunk in text order."""
    padded = f" {text.lower()}{' ' * (_MAX_NGRAM_LENGTH - 1)}"
    for start in range(0, len(padded) - _MAX_NGRAM_LENGTH + 1, _CHUNK_CHARS):
        chunk = padded[start : start + _CHUNK_CHARS + _MAX_NGRAM_LENGTH - 1]
        code_points = _build_letter_table().take(
            np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        )
        count = len(code_points) - _MAX_NGRAM_LENGTH + 1
        is_letter = code_points > 0
        hashes = np.empty((count, _MAX_NGRAM_LENGTH), np.uint32)
        valid_mask = np.empty((count, _MAX_NGRAM_LENGTH), bool)
        prefix_hash = np.ones(count, np.uint32)
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes[:, offset] = prefix_hash = (
                prefix_hash + code_points[offset : offset + count]
            ) * _HASH_MULTIPLIER
        valid_mask[:, 0] = is_letter[:count]
        valid_mask[:, 1] = within_word = is_letter[:count] | is_letter[1 : 1 + count]
        for offset in range(2, _MAX_NGRAM_LENGTH):
            valid_mask[:, offset] = within_word = (
                within_word & is_letter[offset - 1 : offset - 1 + count]
            )
        yield hashes.ravel().compress(valid_mask.ravel()) >> np.uint32(
            32 - _BUCKET_BITS
        )


def _sample_training_data(
    labelled: DataFrame, max_examples: int, text_col: str, lang_col: str
) -> tuple[np.ndarray, np.ndarray]:
    texts = labelled.filter(F.isnotnull(lang_col)).select(
        F.col(lang_col).cast("string").alias("lang"),
        F.shiftrightunsigned(F.xxhash64(text_col), 1).alias("draw"),
        text_or_empty(text_col).cast("binary").alias("text"),
    )
    counts = dict(
        texts.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(max_examples + 1)
    )
    if len(counts) > max_examples:
        raise ValueError(f"{lang_col} has more values than max_examples")
    if not counts:
        return np.empty(0, object), np.empty((0, _RUNS * _RUN_LENGTH), np.int32)
    quota = max_examples / len(counts)
    fractions = F.create_map(
        *(
            F.lit(value)
            for lang, count in counts.items()
            for value in (lang, quota / count)
        )
    )
    sampled_texts = texts.filter(F.col("draw") / 2.0**63 < fractions[F.col("lang")])
    examples = (
        map_slices(
            sampled_texts,
            _build_examples,
            "lang string, draw bigint, buckets array<int>",
        )
        .dropna()
        .distinct()
    )
    sample = examples.orderBy(F.xxhash64("draw"), "lang").limit(max_examples).toArrow()
    buckets = sample["buckets"].combine_chunks().flatten().to_numpy()
    return np.array(sample["lang"].to_pylist(), object), buckets.reshape(
        -1, _RUNS * _RUN_LENGTH
    )


def _build_examples(batch: pa.RecordBatch) -> tuple:
    def sample_subwords(text: bytes, seed: int) -> np.ndarray | None:
        buckets = np.concatenate(list(_hash_subwords(text.decode(errors="replace"))))
        if not len(buckets):
            return None
        starts = np.random.default_rng(seed).integers(len(buckets), size=(_RUNS, 1))
        return (
            buckets.take(starts + np.arange(_RUN_LENGTH), mode="wrap")
            .ravel()
            .astype(np.int32)
        )

    return (
        batch["lang"],
        batch["draw"],
        list(
            map(sample_subwords, batch["text"].to_pylist(), batch["draw"].to_pylist())
        ),
    )


def _train_sgd(
    examples: np.ndarray,
    targets: np.ndarray,
    dimensions: int,
    steps: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Minimise cross-entropy with mini-batch SGD and learning rate decay. Unseen subwords keep a zero embedding."""
    batch_size = 32
    one_hot = np.eye(targets.max() + 1, dtype=np.float32)
    embeddings = np.zeros((2**_BUCKET_BITS, dimensions), np.float32)
    weights = rng.normal(
        scale=dimensions**-0.5, size=(dimensions, len(one_hot))
    ).astype(np.float32)
    for learning_rate in np.linspace(1.0, 0.0, steps, endpoint=False, dtype=np.float32):
        batch_indices = rng.integers(len(targets), size=batch_size)
        length = int(rng.choice(_EXAMPLE_LENGTHS))
        start = rng.integers(examples.shape[1] - length + 1)
        buckets = examples[batch_indices, start : start + length]
        mean_embeddings = embeddings[buckets].mean(axis=1)
        errors = learning_rate * (
            one_hot[targets[batch_indices]] - _softmax(mean_embeddings @ weights)
        )
        flat_indices = buckets[:, :, None] * dimensions + np.arange(dimensions)
        updates = np.broadcast_to(
            (errors @ weights.T / length)[:, None], flat_indices.shape
        )
        np.add.at(embeddings.ravel(), flat_indices.ravel(), updates.ravel())
        weights += mean_embeddings.T @ errors / batch_size
    return embeddings @ weights


def _calibrate(
    bucket_logits: np.ndarray, examples: np.ndarray, targets: np.ndarray
) -> tuple[float, float]:
    """Grid-search the logit scaling that minimises holdout log loss at all lengths, using Platt's smoothed targets."""
    if not len(targets):
        return 1.0, 0.0
    num_languages = bucket_logits.shape[1]
    smoothed_targets = (np.eye(num_languages)[targets] * len(targets) + 1) / (
        len(targets) + num_languages
    )
    logit_sums = {
        length: sum(bucket_logits[column] for column in examples.T[:length])
        for length in _EXAMPLE_LENGTHS
    }

    def log_loss(params: tuple[float, float]) -> float:
        scale, length_smoothing = params
        probs_per_length = (
            _softmax(total * scale / (length + length_smoothing))
            for length, total in logit_sums.items()
        )
        return -sum(
            (smoothed_targets * np.log(probs + 1e-30)).sum()
            for probs in probs_per_length
        )

    return min(
        product(np.geomspace(0.125, 8, 19).tolist(), (0.0, 4.0, 8.0, 16.0, 32.0, 64.0)),
        key=log_loss,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
