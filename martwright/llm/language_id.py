"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, struct

from martwright.llm.arrays import CHUNK_BYTES, Characters, iter_chunks
from martwright.llm.frames import limit_arrow_batch_size, store, valid_utf8_text

UNDETERMINED_LANGUAGE = "und"
FEATURE_BITS = 17
# Caps the broadcast model matrix at 128 MB.
MAX_LANGUAGES = 256
# One odd multiplier per n-gram length, starting with unigrams.
_NGRAM_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)
_UNSEEN = 0xFFFFFFFF


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: a log prior and a row of hashed n-gram log probabilities per language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(labelled: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train a model by counting character 1- to 4-grams per ``lang`` over each full ``text``.

    Case is ignored and all non-letters map to the same separator. Rows with a null ``lang`` or no
    letters are ignored; if no rows remain, the model has no languages.
    """
    examples = labelled.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), valid_utf8_text()
    )
    partial_counts = limit_arrow_batch_size(examples).mapInArrow(
        _count_features, "lang string, feature int, count long"
    )
    counts = store(
        partial_counts.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
    )
    doc_counts = dict(
        counts.filter("feature = 0").select("lang", "count").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(doc_counts)

    matrix = np.zeros((len(languages), 1 << FEATURE_BITS), np.float32)
    rows = (
        counts.filter("feature > 0")
        .groupBy("lang")
        .agg(collect_list(struct("feature", "count")).alias("cells"))
    )
    for language, cells in zip(*rows.toArrow().columns):
        features, feature_counts = (
            field.to_numpy() for field in cells.values.flatten()
        )
        matrix[languages.index(language.as_py()), features] = feature_counts
    # Out-of-vocabulary n-grams do not contribute to any language's score.
    in_vocabulary = matrix.any(axis=0)
    for row in matrix:
        smoothed = row[in_vocabulary].astype(np.float64) + smoothing
        row[in_vocabulary] = np.log(smoothed / smoothed.sum())
    priors = np.array([doc_counts[language] for language in languages]) / max(
        sum(doc_counts.values()), 1
    )
    return LanguageModel(languages, np.log(priors), np.asfortranarray(matrix))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row's full text, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the posterior probability, scaled so each character counts once even though it appears
    in several n-grams. The result is ``und`` with score 0 if the text is null or has no letters, or if
    the model has no languages. Ties go to the language that sorts first. Ids do not affect predictions,
    so null and duplicate ids pass through. Empty input produces empty output.
    """
    return _with_prediction(docs, col("doc_id"), model).select("doc_id", "guess.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows scoring at least ``min_score`` in one of ``languages`` (default: any known), with all columns."""
    predictions = _with_prediction(docs, struct("*").alias("fields"), model)
    is_allowed_language = col("guess.lang_pred").isin(
        model.languages if languages is None else languages
    )
    return predictions.filter(
        is_allowed_language & (col("guess.score") >= min_score)
    ).select("fields.*")


def _with_prediction(
    docs: DataFrame, passthrough_col: Column, model: LanguageModel
) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(**broadcast_model.value)
        hasher = _NgramHasher()
        for texts in batches:
            chunks = iter_chunks(
                [pa.record_batch({"text": texts})],
                CHUNK_BYTES // max(len(local_model.languages), 4),
            )
            yield pa.concat_arrays(
                [
                    _predict_languages(local_model, *hasher.features(chunk["text"]))
                    for chunk in chunks
                ]
            )

    return limit_arrow_batch_size(docs).select(
        passthrough_col, predict_language(valid_utf8_text()).alias("guess")
    )


class _NgramHasher:
    """Hashes texts into sparse n-gram features. N-grams without letters map to feature 0."""

    def __init__(self) -> None:
        self._letters = np.full(0x110000, _UNSEEN, np.uint32)

    def features(
        self, texts: pa.Array
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return per-character feature indices for each n-gram length, text offsets, and a mask of texts with letters."""
        padding = " " * (len(_NGRAM_HASH_MULTIPLIERS) - 1)
        characters = Characters.of(
            pc.binary_join_element_wise(padding, texts.cast(pa.string()), padding, "")
        )
        letters = self._fold(characters.codes)
        hashes = np.zeros(len(letters), np.uint32)
        features = []
        for offset, multiplier in enumerate(_NGRAM_HASH_MULTIPLIERS):
            hashes[: len(letters) - offset] += letters[offset:]
            hashes *= np.uint32(multiplier)
            features.append((hashes >> (32 - FEATURE_BITS)).astype(np.intp))
        starts = characters.bounds[:-1]
        return features, starts, np.maximum.reduceat(letters, starts) > 0

    def _fold(self, codes: np.ndarray) -> np.ndarray:
        """Map letters to their lowercase code points and all other characters to 0."""
        for code in np.unique(codes[self._letters.take(codes) == _UNSEEN]):
            self._letters[code] = (
                ord(chr(code).lower()[0]) if chr(code).isalpha() else 0
            )
        return self._letters.take(codes)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's counts by language and feature. Feature 0 holds the document count."""
    hasher = _NgramHasher()
    totals = defaultdict(partial(np.zeros, 1 << FEATURE_BITS, np.int64))
    for chunk in iter_chunks(batches):
        for language in pc.unique(chunk["lang"]):
            features, _, has_letter = hasher.features(
                chunk["text"].filter(pc.equal(chunk["lang"], language))
            )
            counts = totals[language.as_py()]
            counts[0] += has_letter.sum()
            counts[1:] += np.bincount(np.concatenate(features), minlength=len(counts))[
                1:
            ]
    for language, counts in totals.items():
        indices = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(indices)),
                "feature": indices,
                "count": counts[indices],
            }
        )


def _predict_languages(
    model: LanguageModel,
    features: list[np.ndarray],
    starts: np.ndarray,
    has_letter: np.ndarray,
) -> pa.Array:
    """Multiply the sparse document-feature matrix by the model matrix and pick each text's most likely language."""
    best_index = np.full(len(starts), len(model.languages))
    score = np.zeros(len(starts))
    if model.languages:
        feature_log_probs = model.log_probabilities.T
        char_log_probs = sum(
            feature_log_probs.take(indices, axis=0) for indices in features
        )
        log_likelihood = np.add.reduceat(
            char_log_probs.T.astype(np.float64, order="C"), starts, axis=1
        )
        log_joint = (log_likelihood / len(features) + model.log_priors[:, None])[
            :, has_letter
        ]
        best_index[has_letter] = log_joint.argmax(axis=0)
        score[has_letter] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
    labels = pa.array([*model.languages, UNDETERMINED_LANGUAGE])
    return pa.StructArray.from_arrays(
        [labels.take(best_index), pa.array(score)], ["lang_pred", "score"]
    )
