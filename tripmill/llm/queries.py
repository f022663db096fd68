"""Text operators with production settings, run on the `documents`, `labels` and `benchmark` tables of a directory.

Large outputs such as texts and token ids are reported as SHA-256 hashes, so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm import (
    bpe,
    language_model,
    ordinal_quality,
    quality_rules,
    secret_scan,
    toxicity,
)
from tripmill.llm.chain_crf import ChainCrf
from tripmill.llm.decontamination import find_contamination
from tripmill.llm.documents import held_out
from tripmill.llm.line_dedup import dedup_lines
from tripmill.llm.repeats import MIN_PASSAGE_WORDS, remove_repeats
from tripmill.llm.simhash import near_duplicate_groups
from tripmill.tables import read_table
from tripmill.toolkit.scratch import create_scratch_folder

LABEL_FOLDS = 5
TEXT_FOLDS = 10
# Ordinal document grades, derived from the `quality` and `toxic` labels.
JUNK, TOXIC, GOOD = GRADES = range(3)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 400 bytes or more, and report each document's removal counts and remaining text hash.

    The last two columns count passages of over 50 words shared with other documents, whether removed or not.
    """
    shared_word_count = F.aggregate(
        "passages.n_words", F.lit(0).cast("long"), lambda acc, n_words: acc + n_words
    )
    return remove_repeats(
        read_table(spark, data_dir, "documents"), passage_words=MIN_PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        shared_word_count.alias("n_shared_words"),
        F.size("passages").cast("long").alias("n_shared_passages"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Tokenize each document, and hash its token ids (as little-endian 32-bit integers) and their decoded bytes."""
    vocabulary = bpe.load_vocabulary(rank_file)
    token_ids = F.col("ids")
    return bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that each document contains."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade (junk < toxic < good). Documents unlikely to be junk are kept."""
    docs = read_table(spark, data_dir, "documents")
    grade = (
        F.when(F.col("quality") == 0, JUNK)
        .when(F.col("toxic") == 1, TOXIC)
        .when(F.col("quality") == 1, GOOD)
    )
    ratings = _read_training_labels(spark, data_dir).select(
        "doc_id", grade.alias("grade")
    )
    model = ordinal_quality.fit_ordinal_model(docs, ratings, len(GRADES))
    return ordinal_quality.grade_documents(docs, model, JUNK + 1).withColumn(
        "held_out", held_out(LABEL_FOLDS)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def train_line_labeller(spark: SparkSession, data_dir: str) -> ChainCrf:
    """Train the model that labels lines as content or boilerplate on the labelled documents in `data_dir`."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.fit_line_labeller(
        quality_rules.weak_line_labels(docs, _read_training_labels(spark, data_dir))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and content ratio, and whether it passes the quality filter."""
    return quality_rules.evaluate_quality(
        read_table(spark, data_dir, "documents"), train_line_labeller(spark, data_dir)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the word that contributes most to it."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(
        toxicity.label_sentences(docs, _read_training_labels(spark, data_dir))
    )
    scores = toxicity.score_toxicity(docs, model)
    return scores.select(
        "doc_id",
        held_out(LABEL_FOLDS).alias("held_out"),
        "score",
        "predicted",
        "worst_word",
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """List each document's secrets as `kind:start:end`. Without a ledger from an earlier run, this is a full scan."""
    ledger_path = ledger_path or f"{create_scratch_folder(spark, 'secrets')}/ledger"
    findings = secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents"), ledger_path
    ).findings
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return findings.select(
        "place.doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line sequences that occur earlier in the corpus."""
    return dedup_lines(read_table(spark, data_dir, "documents")).drop("removed")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    model = language_model.train_language_model(docs.filter(~held_out(TEXT_FOLDS)))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out(TEXT_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.counts.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out(LABEL_FOLDS))
