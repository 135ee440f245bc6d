"""Language identification using a byte-level CNN trained on the corpus's own labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.kernels import byte_cnn
from tallyhouse.llm.kernels.arrays import (
    expand_counts,
    flatten_bytes,
    build_struct_array,
)
from tallyhouse.llm.sampling import sample_per_label
from tallyhouse.llm.tasks import map_texts

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_EXCERPT_CHARACTERS = 1024
# Overlap windows just enough for the widest filter to cover every byte n-gram.
_STRIDE = byte_cnn.WINDOW_BYTES - byte_cnn.MAX_FILTER_WIDTH + 1
_WINDOW_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its class labels. Both are unset if there was no training data."""

    languages: tuple[str, ...] = ()
    network: byte_cnn.ByteCnn | None = None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its byte-weighted mean probability across windows."""
        data, offsets = flatten_bytes(texts)
        sizes = np.diff(offsets)
        # Column 0 is UNDETERMINED, which argmax selects only for texts with no scored windows.
        scores = np.zeros((len(texts), 1 + len(self.languages)))
        text_ids, window_ids = expand_counts(
            -(-sizes // _STRIDE) if self.languages else np.zeros_like(sizes)
        )
        for start in range(0, len(text_ids), _WINDOW_BATCH_SIZE):
            text_idx = text_ids[start:][:_WINDOW_BATCH_SIZE]
            window_idx = window_ids[start:][:_WINDOW_BATCH_SIZE]
            remaining_bytes = sizes[text_idx] - window_idx * _STRIDE
            windows = byte_cnn.extract_windows(
                data, offsets[text_idx] + window_idx * _STRIDE, remaining_bytes
            )
            weights = np.minimum(remaining_bytes, _STRIDE) / sizes[text_idx]
            np.add.at(
                scores[:, 1:],
                text_idx,
                self.network.probabilities(windows) * weights[:, None],
            )
        labels = pa.array([UNDETERMINED, *self.languages])
        return build_struct_array(
            lang_pred=labels.take(scores.argmax(axis=1)),
            score=scores.max(axis=1).clip(0, 1),
        )


def fit_language_model(
    docs: DataFrame,
    *,
    max_examples: int = 8000,
    filters_per_width: int = 16,
    steps_per_language: int = 150,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_examples`` documents, with an equal quota per language.

    Each document contributes one excerpt at a random offset, which bounds the sample size regardless of text length.
    Documents with no language label or no letters are skipped. ``doc_id`` is only used to seed the sampling.
    """
    text = sanitize_text()
    max_start = greatest(length(text) - _EXCERPT_CHARACTERS + 1, lit(1))
    labelled_df = docs.filter(col("lang").isNotNull() & text.rlike(_LETTER)).select(
        col("lang").cast("string").alias("label"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        substring(
            text, pmod(F.hash("doc_id"), max_start) + 1, _EXCERPT_CHARACTERS
        ).alias("excerpt"),
    )
    examples = sorted(sample_per_label(labelled_df, max_examples)[0].collect())
    if not examples:
        return LanguageModel()
    languages, class_ids = np.unique(
        [example.label for example in examples], return_inverse=True
    )
    data, offsets = flatten_bytes(pa.array([example.excerpt for example in examples]))
    network = byte_cnn.train(
        data,
        offsets,
        class_ids,
        filters_per_width,
        steps_per_language * len(languages),
        seed,
    )
    return LanguageModel(tuple(languages.tolist()), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1] for every row, including duplicates, with no shuffle.

    Scores are averaged over all windows of the text, and ties go to the language that sorts first. Texts that are
    null or contain no letters get ``und`` with score 0, as do all texts if the model is untrained.
    """
    input_text = when(
        sanitize_text().rlike(_LETTER), col("text").cast("string")
    ).otherwise("")
    prediction = map_texts(
        input_text, model.predict, "struct<lang_pred: string, score: double>"
    )
    return docs.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )
