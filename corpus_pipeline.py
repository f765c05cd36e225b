"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, as a table with
the columns of ``documents``, and is written before the next one starts, so a
failed run can be taken up again at the last finished stage. The last stage
returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.language import fit_languages, with_language
from martlet.llm.line_dedup import remove_repeated_lines
from martlet.llm.ngram_join import drop_similar_documents
from martlet.llm.packing import pack_documents
from martlet.llm.quality import keep_good_documents, split_words
from martlet.plans.tables import read_table
from martlet.session import scratch_path


def with_length(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """Set ``n_chars`` to the length of the changed texts, with the columns of ``docs``."""
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those unlike every labelled language."""
    return with_language(docs, fit_languages(docs)).where("accepted").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out the boilerplate lines of each host; documents with little else, and short or repetitive ones, go."""
    return with_length(keep_good_documents(docs), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat earlier ones; a document that is left with fewer than 50 words goes."""
    return with_length(remove_repeated_lines(docs).where(F.size(split_words(F.col("text"))) >= 50), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_similar_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens; each piece comes with its token ids."""
    return pack_documents(docs, with_ids=True, keep_words=False)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; what each keeps lies in the shared checkpoint folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
