"""Document scoring with a gated recurrent unit (GRU) language model trained on the corpus itself.

Text is split on ASCII whitespace with A-Z lowercased, and an end token is appended to every document. All training
words are counted exactly, and the most frequent form the network's vocabulary. An out-of-vocabulary (OOV) word is
predicted by its *spelling class* (its first two bytes and last byte), then by its discounted count within that
class. The discounted probability mass is reserved for unknown words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, log10, pmod, xxhash64

from leadlens.functions.arrays import item_at
from leadlens.llm import gru
from leadlens.llm.corpus import (
    collect_most_frequent,
    document_id,
    deduplicate_by_id,
    text_or_empty,
)
from leadlens.llm.words import (
    WHITESPACE_TABLE,
    CHUNK_BYTES,
    KeyedValues,
    Words,
    to_list_array,
    iter_chunks,
    mix64,
)
from leadlens.models.summation import sum_over_partitions
from leadlens.runtime import cut_lineage, map_batches
from leadlens.sources import storage

DISCOUNT = 0.75

# Bytes of text per network input stream, large enough that a long document is batched with many short ones.
_STREAM_BYTES = 32 * CHUNK_BYTES
_PARTIAL_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, score double, unlisted array<long>"


@dataclass(frozen=True)
class LanguageModelSettings:
    """Network size and training hyperparameters.

    Each epoch reads every training document once, in ``slices`` rounds. In each round, every task runs Adam on its
    own partition with ``lanes * window`` tokens per step, and the tasks' weights are then averaged. Counts for up to
    ``listed_words`` frequent words are broadcast and the rest are joined; this limit does not affect scores.
    """

    vocabulary: int = 3071
    spelling_bits: int = 10
    hidden: int = 24
    lanes: int = 256
    window: int = 16
    rate: float = 0.01
    epochs: int = 1
    slices: int = 3
    listed_words: int = 1 << 19
    seed: int = 42


@dataclass(frozen=True)
class Lexicon:
    """Word statistics broadcast to every task: counts of frequent ("listed") words and totals per spelling class.

    Symbol 0 is the end token, followed by the spelling classes and then the vocabulary words.
    """

    spelling_bits: int
    ranks: KeyedValues
    listed_counts: np.ndarray
    vocabulary: int
    class_tokens: np.ndarray
    class_words: np.ndarray
    documents: int

    @classmethod
    def of(
        cls, counts: DataFrame, n_documents: int, settings: LanguageModelSettings
    ) -> Lexicon:
        """Build a lexicon from a materialized DataFrame of ``word`` and ``count``."""
        top_words = collect_most_frequent(
            counts, "word", settings.vocabulary, settings.listed_words
        )
        words = top_words["word"].to_numpy()
        listed_counts = top_words["count"].to_numpy()
        vocab_size = min(settings.vocabulary, len(words))
        mask = (1 << settings.spelling_bits) - 1
        totals = np.zeros((2, mask + 1), np.int64)
        for class_id, *sums in (
            counts.groupBy(col("word").bitwiseAND(mask))
            .agg(F.sum("count"), count("*"))
            .collect()
        ):
            totals[:, class_id] = sums
        np.subtract.at(totals[0], words[:vocab_size] & mask, listed_counts[:vocab_size])
        np.subtract.at(totals[1], words[:vocab_size] & mask, 1)
        ranks = KeyedValues(words, np.arange(len(words), dtype=np.int32), len(words))
        return cls(
            settings.spelling_bits,
            ranks,
            np.append(listed_counts, 0),
            vocab_size,
            *totals,
            n_documents,
        )

    @property
    def symbol_counts(self) -> np.ndarray:
        return np.concatenate(
            [[self.documents], self.class_tokens, self.listed_counts[: self.vocabulary]]
        )

    @property
    def distinct_tokens(self) -> int:
        return int(self.class_words.sum()) + self.vocabulary + (self.documents > 0)

    @property
    def unknown_mass(self) -> np.ndarray:
        """The pseudocount reserved for unknown words in each spelling class."""
        return DISCOUNT * self.class_words + 1

    def stream(self, words: Words, keys: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Encode words as symbol ids, appending an end token to each document."""
        n_classes = len(self.class_tokens)
        symbols = 1 + np.where(
            ranks < self.vocabulary, ranks + n_classes, keys & (n_classes - 1)
        )
        return np.insert(
            symbols.astype(np.min_scalar_type(n_classes + self.vocabulary)),
            words.offsets[1:],
            gru.END_TOKEN,
        )

    def look_up(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """Tokenize ``texts`` and return the words, keys and ranks. An unlisted word's rank maps to a count of 0."""
        words = Words.split(texts, WHITESPACE_TABLE)
        keys = _compute_word_keys(words, self.spelling_bits)
        return words, keys, self.ranks[keys]


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with the exact counts of its training words."""

    counts: DataFrame
    lexicon: Broadcast
    weights: gru.Weights
    settings: LanguageModelSettings

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
    ) -> LanguageModel:
        """Count and train on all tokens in ``text``, including duplicate rows. Null text yields only an end token."""

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in iter_chunks(batches, _STREAM_BYTES // 2):
                tokenized = (
                    Words.split(chunk["text"], WHITESPACE_TABLE)
                    for chunk in iter_chunks([batch])
                )
                keys = np.concatenate(
                    [
                        _compute_word_keys(words, settings.spelling_bits)
                        for words in tokenized
                    ]
                )
                yield pa.record_batch(
                    list(np.unique(keys, return_counts=True)), ["word", "count"]
                )

        texts = docs.select(document_id(), text_or_empty())
        partial_counts = map_batches(
            texts.select("text"), count_words, "word long, count long"
        )
        counts = cut_lineage(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        lexicon = Lexicon.of(counts, texts.count(), settings)
        lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)
        weights = gru.initialize_weights(
            lexicon.symbol_counts, settings.hidden, settings.seed
        )
        for round_idx in range(settings.epochs * settings.slices):
            slice_df = texts.filter(
                pmod(xxhash64("doc_id"), lit(settings.slices))
                == round_idx % settings.slices
            )
            weights = _train_and_average_weights(
                weights,
                slice_df.select("text"),
                lexicon_bc,
                settings,
                settings.rate / math.sqrt(1 + round_idx),
            )
        return cls(counts, lexicon_bc, weights, settings)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save a new version to ``model_dir``. Word counts grow with the corpus, so executors write them as a table."""
        with storage.new_version(spark, model_dir) as version_dir:
            self.counts.write.parquet(f"{version_dir}/counts")
            storage.write_arrays(spark, f"{version_dir}/weights.npz", self.weights)
            metadata = {
                "documents": self.lexicon.value.documents,
                "settings": asdict(self.settings),
            }
            storage.write_json(spark, f"{version_dir}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LanguageModel:
        """Load the latest version from ``model_dir``. Raises ``FileNotFoundError`` if no model was saved there."""
        version_dir = storage.latest_version_path(spark, model_dir)
        metadata = storage.read_json(spark, f"{version_dir}/model.json")
        counts = spark.read.parquet(f"{version_dir}/counts")
        settings = LanguageModelSettings(**metadata["settings"])
        lexicon_bc = spark.sparkContext.broadcast(
            Lexicon.of(counts, metadata["documents"], settings)
        )
        return cls(
            counts,
            lexicon_bc,
            storage.read_arrays(spark, f"{version_dir}/weights.npz"),
            settings,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` per document.

        ``score`` is the model's log10 probability of the full text, including the end token. ``base_score`` is the
        same under a unigram baseline with add-one smoothing. ``n_known`` counts the tokens seen in training.

        Null or empty text yields only an end token. Rows with a null id are dropped and the rest are deduplicated by
        id, see :func:`deduplicate_by_id`. Other columns are ignored.
        """
        lexicon_bc = self.lexicon
        settings = self.settings
        lexicon = self.lexicon.value
        weights_bc = docs.sparkSession.sparkContext.broadcast(self.weights)

        def compute_partial_scores(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_chunks(batches, _STREAM_BYTES):
                streams, chunk_scores = zip(
                    *[
                        _compute_count_scores(lexicon_bc.value, chunk)
                        for chunk in iter_chunks([batch])
                    ]
                )
                scores = pa.concat_batches(chunk_scores)
                stream = np.concatenate(streams)
                log_probs = gru.compute_document_log_probabilities(
                    weights_bc.value, stream, settings.lanes, settings.window
                )
                total = pa.array(scores["score"].to_numpy() + log_probs / math.log(10))
                yield scores.set_column(
                    scores.schema.get_field_index("score"), "score", total
                )

        texts = deduplicate_by_id(docs.select(document_id(), text_or_empty()))
        partial_scores = cut_lineage(
            map_batches(texts, compute_partial_scores, _PARTIAL_SCORES_SCHEMA)
        )
        # Unlisted words were scored as unknown. Join with the full counts to correct those seen in training.
        spelling_class = (
            col("word").bitwiseAND(len(lexicon.class_tokens) - 1).cast("int")
        )
        unknown_mass = item_at(lexicon.unknown_mass.tolist(), spelling_class, "double")
        corrections = (
            partial_scores.select("doc_id", explode("unlisted").alias("word"))
            .join(self.counts, "word")
            .select(
                "doc_id",
                lit(0).alias("n_tokens"),
                lit(1).alias("n_known"),
                log10(col("count") + 1).alias("base_score"),
                log10((col("count") - DISCOUNT) / unknown_mass).alias("score"),
            )
        )
        train_tokens = int(lexicon.symbol_counts.sum())
        log_normalizer = math.log10(train_tokens + lexicon.distinct_tokens + 1)
        return (
            corrections.unionByName(partial_scores.drop("unlisted"))
            .groupBy("doc_id")
            .agg(
                F.sum("n_tokens").alias("n_tokens"),
                F.sum("n_known").alias("n_known"),
                lit(train_tokens).cast("long").alias("train_tokens"),
                (F.sum("base_score") - F.sum("n_tokens") * log_normalizer).alias(
                    "base_score"
                ),
                F.sum("score").alias("score"),
            )
        )


def _compute_word_keys(words: Words, spelling_bits: int) -> np.ndarray:
    """Return each word's hash with the low bits replaced by its spelling class."""
    spelling_hashes = mix64(
        words.beginnings(2) << np.uint64(8) | words.data[words.ends - 1]
    )
    mask = np.uint64((1 << spelling_bits) - 1)
    return (words.hashes & ~mask | spelling_hashes & mask).view(np.int64)


def _compute_count_scores(
    lexicon: Lexicon, chunk: pa.RecordBatch
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return a chunk's symbol stream and the partial document scores derived from the broadcast word counts."""
    words, keys, ranks = lexicon.look_up(chunk["text"])
    counts = lexicon.listed_counts[ranks]
    is_unlisted = counts == 0
    oov_idx = np.flatnonzero(ranks >= lexicon.vocabulary)
    class_ids = keys[oov_idx] & (len(lexicon.class_tokens) - 1)
    mass = np.where(
        is_unlisted[oov_idx],
        lexicon.unknown_mass[class_ids],
        counts[oov_idx] - DISCOUNT,
    )
    in_class_log_probs = np.log10(mass / (lexicon.class_tokens[class_ids] + 1))
    n_unlisted = np.bincount(words.rows[is_unlisted], minlength=len(chunk))
    scores = {
        "doc_id": chunk["doc_id"],
        "n_tokens": words.counts + 1,
        "n_known": words.counts - n_unlisted + (lexicon.documents > 0),
        "base_score": np.bincount(words.rows, np.log10(counts + 1), len(chunk))
        + math.log10(lexicon.documents + 1),
        "score": np.bincount(
            words.rows[oov_idx], in_class_log_probs, len(chunk)
        ).astype(np.float64),
        "unlisted": to_list_array(keys[is_unlisted], n_unlisted),
    }
    return lexicon.stream(words, keys, ranks), pa.record_batch(scores)


def _train_and_average_weights(
    weights: gru.Weights,
    texts: DataFrame,
    lexicon_bc: Broadcast,
    settings: LanguageModelSettings,
    rate: float,
) -> gru.Weights:
    """Train a copy of ``weights`` on each partition and return their average, weighted by token count."""
    weights_bc = texts.sparkSession.sparkContext.broadcast(weights)

    def train_partition(
        _: int, batches: Iterator[pa.RecordBatch]
    ) -> dict[str, np.ndarray]:
        lexicon = lexicon_bc.value
        local_weights = {
            name: values.copy() for name, values in weights_bc.value.items()
        }
        optimizer, n_tokens = _Adam(local_weights, rate), 0
        for batch in iter_chunks(batches, _STREAM_BYTES):
            # Shuffle the rows: tables are often sorted by source, which would bias the model towards the last source.
            shuffled = batch.take(
                np.random.default_rng(settings.seed).permutation(len(batch))
            )
            stream = np.concatenate(
                [
                    lexicon.stream(*lexicon.look_up(chunk["text"]))
                    for chunk in iter_chunks([shuffled])
                ]
            )
            n_tokens += len(stream)
            for gradients in gru.iter_window_gradients(
                local_weights, stream, settings.lanes, settings.window
            ):
                optimizer.step(gradients)
        sums = (
            {name: values.ravel() * n_tokens for name, values in local_weights.items()}
            if n_tokens
            else {}
        )
        return sums | {"tokens": np.array([n_tokens])}

    model_bytes = sum(values.nbytes for values in weights.values())
    sums = sum_over_partitions(
        texts, texts.rdd.getNumPartitions(), train_partition, model_bytes
    )
    weights_bc.destroy()
    if not (n_tokens := int(sums.get("tokens", [0])[0])):
        return weights
    return {
        name: (sums[name] / n_tokens).reshape(values.shape)
        for name, values in weights.items()
    }


class _Adam:
    """Adam optimizer without momentum: each task starts with fresh state and takes too few steps to benefit from it."""

    _DECAY = 0.99

    def __init__(self, weights: gru.Weights, rate: float) -> None:
        self.weights = weights
        self.rate = rate
        self.steps = 0
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, gradients: gru.Weights) -> None:
        self.steps += 1
        ema_weight = (1 - self._DECAY) / (1 - self._DECAY**self.steps)
        for name, gradient in gradients.items():
            second_moment = self.squares[name]
            buffer = np.square(gradient)
            # Add an epsilon so the second moments of unused weights do not decay into slow subnormal floats.
            buffer += 1e-12
            buffer -= second_moment
            buffer *= ema_weight
            second_moment += buffer
            np.divide(gradient, np.sqrt(second_moment, out=buffer), out=buffer)
            buffer *= self.rate
            self.weights[name] -= buffer
