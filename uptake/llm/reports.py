"""Per-row digests of what the corpus jobs produce, for audits and comparisons between runs.

Every function takes a session and an input folder, applies one job to its whole table and
derives the digest from the job's real output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm import (
    alignment,
    chat,
    exact_duplicates,
    fingerprints,
    language_model,
    main_text,
    mixing,
    near_duplicates,
    packing,
    quality,
    token_files,
    toxicity,
)
from uptake.llm.tables import WHITE, read, shared_path
from uptake.llm.tokens import tokenizer_file


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formatted conversations, read back: counts and SHA-256 of all turns and of the learned text."""
    parts = chat.text_part(F.coalesce("text", F.lit("")))
    formatted = chat.format_conversations(turns.withColumn("parts", parts))
    back = formatted.select(
        "conv_id",
        chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    words = F.coalesce(F.regexp_count("text", F.lit(f"[^{WHITE}]+")), F.lit(0))
    sized = read(spark, folder, "documents").select("doc_id", "source", words.alias("words"))
    mix = mixing.mix_documents(sized, F.col("row.words"))
    # A document has a row for each time it enters the mix, all with the same start. Those without
    # words share their start with others, and have one row each.
    alone = F.when(F.col("size") == 0, F.monotonically_increasing_id())
    return (
        mix.withColumn("alone", alone)
        .groupBy(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", "start", "alone")
        .agg(F.sum("words").alias("taken"))
        .drop("start", "alone")
    )


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules and the verdict on each document."""
    judged = quality.judge_documents(read(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("row.doc_id", "quality.*").drop("text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's near-duplicate group, on runs of four words, and whether it stays."""
    groups = near_duplicates.group_near_duplicates(read(spark, folder, "documents"), shingle_words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint on runs of three words, and the group that its links reach."""
    groups = fingerprints.group_by_fingerprint(read(spark, folder, "documents"), shingle_words=3)
    return groups.withColumn("fingerprint", fingerprints.hex_digits(F.col("fingerprint")))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in the corpus's token files, read back."""
    path = shared_path(spark, "token-files")
    token_files.write_token_files(read(spark, folder, "documents"), path, tokenizer_file(), end_id=2)
    back = token_files.read_token_files(spark, path)
    return back.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the ids of a byte-level and of a piece tokenizer match in each document."""
    files = tokenizer_file(), tokenizer_file(name="piece_bpe_32k.model")
    return alignment.align_tokenizers(read(spark, folder, "documents"), *files)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), tokenizer_file(), end_id=2, capacity=1024)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts, the document that stays, and the text's digest."""
    groups = exact_duplicates.group_exact_duplicates(read(spark, folder, "documents"))
    return groups.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = main_text.extract_pages(read(spark, folder, "pages"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def _fold(n: int) -> Column:
    """A document's fold of ``n``, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % F.lit(n)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one fold of five is held out from learning."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").select("doc_id", "toxic")
    held_out = _fold(5) == 0
    learned = toxicity.labelled_texts(documents.where(~held_out), labels)
    scores = toxicity.score_toxicity(documents, toxicity.fit_toxicity(learned))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document; one fold of seven is held out from learning."""
    return language_model.score_documents(read(spark, folder, "documents").select("doc_id", "text"), _fold(7) == 2)
