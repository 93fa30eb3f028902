"""The stages that turn stored documents into encoded training text.

Each stage takes the documents that the one before left and returns documents
again; the last returns their encodings. ``run`` writes what each stage returns
to the shared folder, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.language_filter import UNKNOWN, fit_language_filter, identify_languages
from streamtally.llm.private_spans import find_private_spans, redact
from streamtally.llm.queries import encoded_documents, mixed_documents
from streamtally.llm.simhash_links import drop_copies
from streamtally.session import new_run_dir

#: Texts of which the best language contains fewer trigrams are in none of the languages.
LEAST_COVERAGE = 0.25


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop texts in no known language; documents without a language get the one found."""
    found = identify_languages(docs, fit_language_filter(docs), out="_language")
    known = (F.col("_language.lang_pred") != UNKNOWN) & (F.col("_language.coverage") >= LEAST_COVERAGE)
    return found.where(known).withColumn("lang", F.coalesce("lang", "_language.lang_pred")).select(*docs.columns)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_copies(docs, words=3, distance=2)


def hide_private_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put the kind in the place of every piece of personal data."""
    return redact(docs, find_private_spans(docs)).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Mix the sources to their target weights; a document stands there as often as it is read."""
    return mixed_documents(docs).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode the documents for training."""
    return encoded_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("near copies", keep_one_of_copies),
    ("personal data", hide_private_data),
    ("source mix", mix),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the stored documents."""
    out = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
