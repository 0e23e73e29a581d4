"""Language identification: train on a bounded sample, then label every text without a shuffle."""

import functools
import pickle

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, length, lit, row_number

from tillwatch.functions.draws import DEFAULT_SEED, DeterministicRandom
from tillwatch.llm.columns import named, valid_utf8_text
from tillwatch.llm.subword_model import (
    Example,
    SubwordModel,
    calibrate,
    subword_bag,
    train,
)
from tillwatch.llm.tasks import Batches, map_batches, map_values
from tillwatch.storage import unique_name

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.6
MAX_LANGUAGES = 500

# Hold out every fifth sampled text for calibration.
_CALIBRATION_STEP = 5
# Augment each full text with excerpts of these word counts so the model handles short texts.
_EXCERPT_WORDS = (1, 2, 3, 5, 8, 16, 32)

_MODEL_SCHEMA = pa.schema({"pickled": pa.binary()})
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "accepted": pa.bool_()}
)


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    texts_per_language: int = 600,
    chars_per_language: int = 2_000_000,
    seed: int = DEFAULT_SEED,
) -> SubwordModel:
    """Train and calibrate a model on a sample of distinct, untruncated texts per language.

    Sampling stops at ``texts_per_language`` texts, or after the text that reaches
    ``chars_per_language``. Gradient descent is sequential, so training runs in a single task.
    Rows with a null label or no letters are ignored, and duplicates count once. If no usable rows
    remain, the model has no labels. The result is independent of the input partitioning.
    """
    labelled = docs.select(
        named(label_col).cast("string").alias("lang"),
        valid_utf8_text(text_col).alias("text"),
    ).where(col("lang").isNotNull())
    sample = _sample_per_language(
        labelled, texts_per_language, chars_per_language, seed
    )
    model_rows = map_batches(
        sample.repartition(1), functools.partial(_fit, seed), _MODEL_SCHEMA
    ).collect()
    return pickle.loads(model_rows[0].pickled) if model_rows else train([], [])


def identify_language(
    docs: DataFrame,
    model: SubwordModel,
    text_col: str = "text",
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and an ``accepted`` flag.

    Each row is classified independently on its full text. If the text is null or has no letters,
    or the model has no labels, the row is labelled ``und`` with score 0 and rejected. Otherwise it
    gets the most probable language, with ties broken alphabetically, and is rejected if the score
    is below ``min_confidence``. Existing columns with the three output names are replaced.
    """
    temp_col = unique_name("prediction")
    predicted = docs.withColumn(
        temp_col, _prediction_column(docs, model, text_col, min_confidence)
    )
    fields = {name: named(temp_col)[name] for name in _PREDICTION_TYPE.names}
    return predicted.withColumns(fields).drop(temp_col)


def filter_by_language_confidence(
    docs: DataFrame,
    model: SubwordModel,
    text_col: str = "text",
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the rows that ``identify_language`` accepts, unchanged."""
    return docs.where(
        _prediction_column(docs, model, text_col, min_confidence)["accepted"]
    )


def _sample_per_language(
    labelled: DataFrame, max_texts: int, max_chars: int, seed: int
) -> DataFrame:
    """Sample the lowest-hash texts per language, shuffling only a few times the sample size."""
    counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the label column has more than {MAX_LANGUAGES} values")
    rates = [
        lit(value) for lang, count in counts for value in (lang, 3 * max_texts / count)
    ]
    sampling_rate = create_map(*rates).cast("map<string, double>")[col("lang")]
    lang_window = Window.partitionBy("lang").orderBy("draw")
    chars_before = F.sum(length("text")).over(lang_window) - length("text")
    return (
        labelled.withColumn(
            "draw", DeterministicRandom(seed, "text").uniform("language sample")
        )
        .where((col("draw") < sampling_rate) & col("text").rlike(r"\p{L}"))
        .distinct()
        .withColumns(
            {"place": row_number().over(lang_window), "chars_before": chars_before}
        )
        .where((col("place") <= max_texts) & (col("chars_before") < max_chars))
        .select("lang", "place", "text")
    )


def _fit(seed: int, batches: Batches) -> Batches:
    sample = sorted(
        tuple(row.values()) for batch in batches for row in batch.to_pylist()
    )
    labels = sorted({lang for lang, _, _ in sample})
    training_set, calibration_set = [], []
    for lang, rank, text in sample:
        bags = map(subword_bag, [text, *_sample_excerpts(text, rank)])
        examples = [Example(labels.index(lang), *bag) for bag in bags if len(bag[0])]
        (training_set if rank % _CALIBRATION_STEP else calibration_set).extend(examples)
    model = calibrate(train(training_set, labels, seed=seed), calibration_set)
    yield pa.record_batch([[pickle.dumps(model)]], schema=_MODEL_SCHEMA)


def _sample_excerpts(text: str, seed: int) -> list[str]:
    words = text.split()
    rng = np.random.default_rng(seed)
    sizes = [size for size in _EXCERPT_WORDS if size < len(words)]
    starts = [rng.integers(len(words) - size + 1) for size in sizes]
    return [
        " ".join(words[start : start + size])
        for start, size in zip(starts, sizes, strict=True)
    ]


def _prediction_column(
    docs: DataFrame, model: SubwordModel, text_col: str, min_confidence: float
) -> Column:
    # The model's size depends on its buckets and dimensions, not on the data: 8 MB by default.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict = functools.partial(_predict, broadcast_model, min_confidence)
    return map_values(
        docs.sparkSession, valid_utf8_text(text_col), predict, _PREDICTION_TYPE
    )


def _predict(shared: Broadcast, min_confidence: float, texts: pa.Array) -> pa.Array:
    model = shared.value

    def classify(text: str) -> tuple[str, float, bool]:
        if not model.labels or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        probabilities = model.probabilities(text)
        score = float(probabilities.max())
        return model.labels[probabilities.argmax()], score, score >= min_confidence

    return pa.array([classify(text.as_py()) for text in texts], _PREDICTION_TYPE)
