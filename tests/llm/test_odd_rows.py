"""Every operator over rows with nulls, empty and very long texts, repeated rows, clashing column names, and over no rows."""

import os

import pytest
from pyspark.sql import functions as F

from streamtally.llm.host_rules import apply_host_rules
from streamtally.llm.kneser_ney import score_quality
from streamtally.llm.language_filter import fit_language_filter, identify_languages
from streamtally.llm.one_permutation import fingerprint_documents
from streamtally.llm.piece_lattice import decode, encode
from streamtally.llm.private_spans import find_private_spans, redact
from streamtally.llm.simhash_links import drop_copies, simhash_groups
from streamtally.llm.source_mix import mix_sources
from streamtally.llm.style_tree import extract_main_text
from streamtally.llm.transcripts import fit_turn_model, parse_transcripts

# Texts invented for these tests.
LONG = "the cat sat on the mat and " * 20_000
ROWS = [(1, "the cat sat on the mat", "en", "a"), (2, None, "en", "a"), (3, "", None, None), (None, "der Hund und die Katze", "de", "b"),
        (5, LONG, "en", "a"), (1, "the cat sat on the mat", "en", "a"), (6, "12 34 !!", None, "b"), (7, "x", "de", "a"), (8, "mail a@b.example now", "en", None)]
KINDS = "doc_id long, text string, lang string, source string"


@pytest.fixture(params=["odd", "empty"])
def docs(spark, request):
    rows = spark.createDataFrame(ROWS if request.param == "odd" else [], KINDS)
    return rows.withColumns({c: F.lit("own") for c in ("key", "n", "fingerprint", "spans", "host", "row", "_key", "gram", "range", "score")})


@pytest.fixture(scope="module")
def piece_model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def ids(rows):
    return sorted((r["doc_id"] for r in rows), key=str)


def test_language_of_odd_rows(docs):
    found = identify_languages(docs, fit_language_filter(docs)).collect()
    assert ids(found) == ids(docs.collect())
    by_id = {r["doc_id"]: r["language"]["lang_pred"] for r in found}
    if found:
        assert (by_id[2], by_id[3], by_id[6], by_id[1], by_id[None]) == ("und", "und", "und", "en", "de")


def test_copies_of_odd_rows(docs):
    found = simhash_groups(docs).collect()
    assert ids(found) == ids(docs.collect())
    if found:
        groups = {r["doc_id"]: r["component_id"] for r in found}
        assert groups[3] == groups[2] == 2 and groups[1] == 1
        kept = drop_copies(docs).collect()
        assert ids(kept) == sorted(set(groups) - {3}, key=str)
        assert {r["key"] for r in kept} == {"own"}


def test_private_data_of_odd_rows(docs):
    found = find_private_spans(docs)
    assert ids(found.collect()) == ids(docs.collect())
    hidden = redact(docs, found)
    assert hidden.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in hidden.collect()}
    if texts:
        assert texts[8] == "mail [EMAIL] now" and texts[2] is None and texts[3] == "" and texts[5] == LONG


def test_mix_of_odd_rows(docs):
    mixed = mix_sources(docs, {"lang": F.col("lang"), "source": F.col("source")}, {"lang": {"en": 1.0}}, epochs=2)
    assert mixed.columns[: len(docs.columns)] == docs.columns
    taken = mixed.collect()
    assert not {2, 3} & {r["doc_id"] for r in taken}
    assert bool(taken) == bool(docs.count())


def test_pieces_of_odd_rows(docs, piece_model):
    encoded = encode(docs, piece_model)
    texts = {(r["doc_id"]): r["decoded"] for r in decode(encoded, piece_model).collect()}
    assert texts == {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_pieces_are_decoded_without_python_workers(spark, piece_model, capsys):
    decode(spark.createDataFrame([(1, [5])], "doc_id long, ids array<int>"), piece_model).explain()
    assert "Python" not in capsys.readouterr().out


def test_quality_of_odd_rows(docs):
    found = score_quality(docs, docs.where("lang = 'en'").select("doc_id")).collect()
    assert ids(found) == ids(docs.collect())
    if found:
        by_id = {r["doc_id"]: r for r in found}
        assert by_id[2]["perplexity"] is None and not by_id[2]["kept"] and by_id[1]["kept"]
    assert all(r["kept"] == bool(r["perplexity"]) for r in score_quality(docs, docs.where("false").select("doc_id")).collect())


def test_fingerprints_of_odd_rows(docs):
    found = fingerprint_documents(docs).collect()
    assert ids(found) == ids(docs.collect())
    if found:
        by_id = {r["doc_id"]: r for r in found}
        assert by_id[2]["fingerprint"] == by_id[3]["fingerprint"] == "" and by_id[2]["near_next"] == 1.0


def test_host_rules_of_odd_rows(docs):
    found = apply_host_rules(docs).collect()
    assert ids(found) == ids(docs.collect())
    assert not any(r["kept"] for r in found)


def test_pages_of_odd_rows(docs):
    found = extract_main_text(docs, "doc_id", "source", "text").collect()
    assert sorted((r["page_id"] for r in found), key=str) == ids(docs.collect())
    assert all(r["n_chars"] == len(r["text"]) for r in found)


def test_transcripts_of_odd_rows(docs):
    turns = F.when(F.col("doc_id") == 1, F.array(F.struct(F.lit("user").alias("role"), F.lit(1).alias("lines"))))
    model = fit_turn_model(docs.withColumn("turns", turns))
    found = parse_transcripts(docs, model, "doc_id").collect()
    assert len(found) == docs.count()
    assert all(len(r["roles"]) == len(r["turns"]) for r in found)
