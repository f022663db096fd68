"""Toxicity classification with a string-kernel SVM that is robust to obfuscated spellings.

A single toxic word makes a sentence toxic, so the SVM is trained with multiple-instance learning
(Andrews, Tsochantaridis and Hofmann, 2002): every word of a clean sentence must be classified as clean,
and the *witness* of a toxic sentence as toxic. A text's score is the maximum score of its words.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm import arrays
from tripmill.llm.chunks import Chunk, Spans, apply_chunk_udf, hash_spans
from tripmill.llm.documents import select_id_and_text, sample_labelled_documents
from tripmill.llm.fitting import sigmoid
from tripmill.llm.string_kernel import (
    KernelMachine,
    Landmarks,
    Words,
    fit_kernel_machine,
)
from tripmill.toolkit.joins import broadcast_if_measured_small
from tripmill.toolkit.scratch import Workspace, materialize

MAX_LABELLED_DOCUMENTS = 12_000
# Maximum number of words per class selected in each training round.
MAX_ROUND_WORDS = 1_200
LANDMARKS = 768

_TRAINING_ROUNDS = 4
# Maximum fraction of all witnesses that can be attributed to label noise.
_MAX_LABEL_NOISE = 0.05
# Maps a margin of 1 to a score of 0.98.
_SCORE_SLOPE = 4.0
_MAX_TRAINING_WORD_LENGTH = 24
_CACHE_BITS = 21
_SPELLED_OUT_LETTERS = 4


def label_sentences(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_LABELLED_DOCUMENTS
) -> DataFrame:
    """Return (`text`, `label`) for the sentences of up to `max_documents` documents with a `toxic` flag in `labels`.

    All sentences of a clean document are labelled clean. Sentences of a toxic document are labelled toxic
    if they contain one of its witnesses, and are dropped otherwise. Near-duplicate documents are
    deduplicated first, since the repetition would make all of their words look toxic.
    """
    with Workspace("sentences") as workspace:
        sample = workspace.materialize(
            sample_labelled_documents(docs, labels, F.col("toxic"), max_documents)
        )
        sample = sample.join(
            workspace.materialize(_deduplicate_by_minhash(sample)), "doc_id", "semi"
        )
        witnesses = workspace.materialize(
            _find_witnesses(workspace, sample.withColumnRenamed("doc_id", "id"))[0]
        )
        doc_witnesses = witnesses.groupBy(F.col("id").alias("doc_id")).agg(
            F.collect_list("word").alias("witnesses")
        )
        sentences = F.filter(
            F.split("text", r"(?<=[.!?])\s+|\n"),
            lambda sentence: (F.col("label") <= 0)
            | F.arrays_overlap(_distinct_words(sentence), "witnesses"),
        )
        labelled = sample.join(doc_witnesses, "doc_id", "left").select(
            F.explode(sentences).alias("text"), "label"
        )
        return materialize(labelled, "sentences")


def fit_toxicity(
    sentences: DataFrame,
    landmarks: int = LANDMARKS,
    max_round_words: int = MAX_ROUND_WORDS,
    cost: float = 10.0,
) -> KernelMachine:
    """Fit a model on the `text` of `sentences`, whose `label` is 1 if toxic and 0 if clean. Null rows are skipped.

    Spark computes word counts and mines hard negatives (the highest-scoring clean words) in each round. The
    model is then refitted on these and the witnesses, using the hardest examples as landmarks.
    Unless both classes are present, the model classifies everything as clean.
    """
    model = KernelMachine.constant(-1.0)
    with Workspace("toxicity") as workspace:
        labelled = sentences.select(
            F.xxhash64("text").alias("id"), "text", "label"
        ).dropna()
        witnesses, counts = _find_witnesses(workspace, labelled)
        toxic = (
            witnesses.groupBy("word")
            .count()
            .orderBy(F.desc("count"), "word")
            .limit(max_round_words)
        )
        toxic = _filter_noisy_witnesses(dict(toxic.collect()))
        clean_candidates = counts.filter(F.col("clean") > 0).select("word", "clean")
        clean, hardness = {}, F.col("clean")
        for _ in range(_TRAINING_ROUNDS if toxic else 0):
            hard_negatives = clean_candidates.withColumn("hardness", hardness).orderBy(
                F.desc("hardness"), "word"
            )
            clean |= {
                word: n
                for word, n, _ in hard_negatives.take(max_round_words + len(toxic))
                if word not in toxic
            }
            model = _refit_machine(model, toxic, clean, landmarks, cost)
            hardness = _margin(model, F.col("word"))
    return model


def score_toxicity(docs: DataFrame, model: KernelMachine) -> DataFrame:
    """Return (`doc_id`, `score`, `predicted`, `worst_word`) for each row of `docs`.

    `score` ranges from 0 to 1, and `predicted` is 1 when it is at least 0.5. Runs of space-separated letters
    are also scored as one word. A text without letters has score 0 and a null `worst_word`.
    """
    prediction = apply_chunk_udf(
        _CachedScorer(model).worst_words, "score double, word string", F.col("text")
    )
    return (
        select_id_and_text(docs)
        .select("doc_id", prediction.alias("verdict"))
        .select(
            "doc_id",
            "verdict.score",
            (F.col("verdict.score") >= 0.5).cast("int").alias("predicted"),
            F.col("verdict.word").alias("worst_word"),
        )
    )


def _distinct_words(text: Column) -> Column:
    normalised = F.regexp_replace(F.lower(text), r"[^\p{L}\s]+", "")
    return F.array_distinct(F.split(normalised, r"\s+"))


def _find_witnesses(
    workspace: Workspace, texts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the witnesses (`id`, `word`) of the toxic texts, and the `toxic` and `clean` text counts per `word`.

    A word's evidence is the log-likelihood ratio of being toxic (occurring almost only in toxic texts)
    versus being neutral. A text's witnesses are its highest-evidence word, plus any word whose
    evidence reaches the maximum expected by chance across the vocabulary.
    """
    is_toxic = F.col("label") > 0
    words = texts.select(
        "id", "label", F.explode(_distinct_words(F.col("text"))).alias("word")
    )
    words = words.filter(F.length("word").between(1, _MAX_TRAINING_WORD_LENGTH))
    counts = words.groupBy("word").agg(
        F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("clean")
    )
    counts = workspace.materialize(counts)
    vocab_size, toxic_total, clean_total = (
        counts.agg(F.count("*"), F.sum("toxic"), F.sum("clean")).fillna(0).first()
    )

    base_rate = (toxic_total + 1) / (toxic_total + clean_total + 2)
    toxic_rate = 1 - (1 - base_rate) / 5
    evidence = F.col("toxic") * math.log(toxic_rate / base_rate) + F.col(
        "clean"
    ) * math.log(1 / 5)
    scored = counts.select("word", evidence.alias("evidence")).filter(
        (F.col("evidence") > 0) & F.lit(clean_total > 0)
    )
    joined = (
        words.filter(is_toxic)
        .join(broadcast_if_measured_small(scored, F.octet_length("word")), "word")
        .distinct()
    )
    cutoff = F.least(
        F.max("evidence").over(Window.partitionBy("id")),
        F.lit(math.log(vocab_size + 1)),
    )
    return (
        joined.withColumn("enough", cutoff)
        .filter(F.col("evidence") >= F.col("enough"))
        .select("id", "word"),
        counts,
    )


def _filter_noisy_witnesses(witnesses: dict[str, int]) -> dict[str, int]:
    """Drop witnesses that occur in only one sentence, if they are rare enough to be label noise.

    A mislabelled sentence still yields a witness: a clean word that no other sentence supports. In a
    small sample many truly toxic words also occur only once, in which case all witnesses are kept.
    """
    recurring = {word: n for word, n in witnesses.items() if n > 1}
    return (
        recurring
        if len(witnesses) - len(recurring) <= _MAX_LABEL_NOISE * sum(witnesses.values())
        else witnesses
    )


def _deduplicate_by_minhash(sample: DataFrame, num_hashes: int = 4) -> DataFrame:
    """Return each `doc_id` that is the smallest in all of its per-label MinHash buckets, using 8-word shingles."""

    def compute_minhashes(chunk: Chunk) -> pa.Array:
        words = chunk.words()
        hashes = hash_spans(chunk.lowered(), words)
        text_ids = arrays.segment_ids(words.counts)
        for shift in (1, 2, 4):
            hashes = arrays.chain(
                hashes,
                hashes[
                    np.minimum(
                        np.arange(len(hashes)) + shift, words.offsets[text_ids + 1] - 1
                    )
                ],
            )
        signatures = np.full((num_hashes, len(chunk)), np.iinfo(np.int64).max)
        for seed, row in enumerate(signatures):
            np.minimum.at(row, text_ids, arrays.chain(hashes, seed).view(np.int64))
        return arrays.to_list_array(
            signatures.T.ravel(), np.full(len(chunk), num_hashes)
        )

    hashed = sample.select(
        "doc_id",
        "label",
        F.posexplode(
            apply_chunk_udf(compute_minhashes, "array<bigint>", F.col("text"))
        ),
    )
    bucket_min_ids = hashed.groupBy("label", "pos", "col").agg(
        F.min("doc_id").alias("doc_id")
    )
    return (
        bucket_min_ids.groupBy("doc_id")
        .count()
        .filter(F.col("count") == num_hashes)
        .select("doc_id")
    )


def _margin(model: KernelMachine, word: Column) -> Column:
    return apply_chunk_udf(
        lambda chunk: pa.array(model.margins(Words(chunk.strings()))), "float", word
    )


def _refit_machine(
    model: KernelMachine,
    toxic_counts: dict[str, int],
    clean_counts: dict[str, int],
    landmarks: int,
    cost: float,
) -> KernelMachine:
    """Fit a new model from per-word sentence counts, using the hardest negatives of `model` as clean landmarks."""
    clean_words = list(clean_counts)
    toxic_landmarks = list(toxic_counts)[: (landmarks + 1) // 2]
    hard_negatives = np.argsort(-model.margins(Words(clean_words)), kind="stable")[
        : landmarks - len(toxic_landmarks)
    ]
    selected_landmarks = Landmarks(
        toxic_landmarks + [clean_words[index] for index in hard_negatives]
    )
    labels = np.repeat([1.0, -1.0], [len(toxic_counts), len(clean_counts)])
    costs = cost * np.sqrt([*toxic_counts.values(), *clean_counts.values()])
    return fit_kernel_machine(
        Words([*toxic_counts, *clean_counts]), labels, costs, selected_landmarks
    )


class _CachedScorer:
    """Model wrapper with a fixed-size, per-task cache of word margins."""

    def __init__(self, model: KernelMachine):
        self._machine = model
        self._spellings = self._margins = None

    def worst_words(self, chunk: Chunk) -> pa.Array:
        words = _with_spelled_out_words(chunk)
        margins = self._margins_of(chunk, words)
        text_ids = arrays.segment_ids(words.counts)
        max_margins = np.full(len(chunk), -np.inf, np.float32)
        np.maximum.at(max_margins, text_ids, margins)
        top_indices = np.flatnonzero(
            (margins == max_margins[text_ids]) & np.isfinite(margins)
        )
        top_indices = top_indices[arrays.mark_run_starts(text_ids[top_indices])]
        top_words = np.full(len(chunk), None)
        top_words[text_ids[top_indices]] = _decode_words(chunk, words, top_indices)
        score = sigmoid(_SCORE_SLOPE * max_margins.astype(np.float64))
        return arrays.to_struct_array(
            score=score, word=pa.array(top_words, pa.string())
        )

    def _margins_of(self, chunk: Chunk, words: Spans) -> np.ndarray:
        if self._spellings is None:
            self._spellings, self._margins = np.zeros(
                1 << _CACHE_BITS, np.uint64
            ), np.zeros(1 << _CACHE_BITS, "f4")
        hashes = hash_spans(chunk.lowered(), words)
        slots = (hashes >> (64 - _CACHE_BITS)).astype(np.intp)
        margins = self._margins[slots]
        misses = np.flatnonzero(self._spellings[slots] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        margins[misses] = self._machine.margins(
            Words(_decode_words(chunk, words, misses[first_indices]))
        )[inverse]
        self._spellings[slots[misses]], self._margins[slots[misses]] = (
            hashes[misses],
            margins[misses],
        )
        return margins


def _with_spelled_out_words(chunk: Chunk) -> Spans:
    """Return the chunk's word spans, extending the first span in each long run of single letters to cover the run."""
    words = chunk.words()
    is_single_char = words.ends - words.starts == 1
    run_starts, sizes = arrays.find_runs(
        is_single_char, arrays.segment_ids(words.counts)
    )
    is_spelled_out = is_single_char[run_starts] & (sizes >= _SPELLED_OUT_LETTERS)
    words.ends[run_starts[is_spelled_out]] = words.ends[
        (run_starts + sizes - 1)[is_spelled_out]
    ]
    return words


def _decode_words(chunk: Chunk, words: Spans, indices: np.ndarray) -> list[str]:
    data = chunk.data.tobytes()
    spans = zip(words.starts[indices].tolist(), words.ends[indices].tolist())
    return [data[start:end].decode(errors="replace") for start, end in spans]
