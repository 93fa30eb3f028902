"""The jobs of this package over the stored tables, one function per job: (spark, tables folder) -> DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.batches import stored
from streamtally.llm.host_rules import apply_host_rules
from streamtally.llm.kneser_ney import score_quality
from streamtally.llm.language_filter import fit_language_filter, identify_languages
from streamtally.llm.one_permutation import fingerprint_documents
from streamtally.llm.piece_lattice import decode, encode
from streamtally.llm.private_spans import KINDS, find_private_spans, spans_as_text
from streamtally.llm.simhash_links import simhash_groups
from streamtally.llm.source_mix import mix_sources
from streamtally.llm.style_tree import extract_main_text
from streamtally.llm.vector_codes import compress_vectors
from streamtally.llm.vector_links import link_vectors


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def _held_out(doc_id: str = "doc_id") -> F.Column:
    """One document in five is kept out of training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from the four fifths that aren't held out."""
    docs = _documents(spark, tables)
    model = fit_language_filter(docs.where(~_held_out()))
    return identify_languages(docs, model).select("doc_id", _held_out().alias("held_out"), "language.*")


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return simhash_groups(_documents(spark, tables), words=3, distance=2).drop("key")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled as good, and whether it is kept."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return score_quality(_documents(spark, tables), labels.where("quality = 1").select("doc_id"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """MinHash fingerprint of every document, compared with an edited copy and with the next document."""
    return fingerprint_documents(_documents(spark, tables))


def host_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Rule counts of every document, and whether it and its source pass."""
    return apply_host_rules(_documents(spark, tables))


#: Kinds of sources by the number in their name, and target weights for the training mix.
DOMAIN = "case when source is null then null when pmod(crc32(source), 10) < 5 then 'web' when pmod(crc32(source), 10) < 8 then 'reference' else 'forum' end"
WEIGHTS = {"domain": {"web": 0.5, "reference": 0.3, "forum": 0.2}, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}}


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` mixed to the weights by domain, language and source."""
    return mix_sources(docs, {"domain": F.expr(DOMAIN), "lang": F.col("lang"), "source": F.col("source")}, WEIGHTS)


def training_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents the training mix reads in which epoch, in what order."""
    mixed = mixed_documents(_documents(spark, tables))
    return mixed.select("doc_id", "source", "lang", F.col("_epoch").alias("epoch"), F.col("_order").alias("position"), F.col("_tokens").alias("n_tokens"))


def _piece_model(spark: SparkSession) -> bytes:
    """The model file in the folder that the environment names, read once by the driver."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """The two best segmentations of every document into pieces, their scores, and the characters it decodes to."""
    return encoded_documents(_documents(spark, tables))


def encoded_documents(docs: DataFrame) -> DataFrame:
    """``docs`` encoded with the piece model, as ``document_pieces`` describes."""
    model = _piece_model(docs.sparkSession)
    decoded = decode(encode(docs, model), model)
    return decoded.withColumn("decoded_chars", F.length("decoded")).drop("decoded")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every stored web page."""
    return extract_main_text(spark.read.parquet(f"{tables}/pages.parquet"))


def private_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document holds personal data: numbers of spans of fixed form, their digest, and all spans."""
    found = find_private_spans(_documents(spark, tables))
    numbers = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *numbers, F.sha2(spans_as_text("base"), 256).alias("base_sha256"), spans_as_text("spans").alias("spans"))


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Compressed form of every embedding, its error, the error of all embeddings with its label, and a digest of the codebooks."""
    coded, books = compress_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    code = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    coded = coded.select("vec_id", "label", code.alias("code"), F.aggregate("distance", F.lit(0).cast("long"), lambda a, b: a + b).alias("error"))
    by_label = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    found = coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return found.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def vector_copies(spark: SparkSession, tables: str) -> DataFrame:
    """How many near copies every embedding has, and the group it belongs to."""
    return link_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
