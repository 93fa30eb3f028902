"""The operators against plain versions of their rules, on rows built here."""

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from streamtally.llm.host_rules import apply_host_rules, host_rates, text_counts
from streamtally.llm.kneser_ney import _discounts, gram_scores, score_quality, three_grams
from streamtally.llm.language_filter import fit_language_filter, identify_languages
from streamtally.llm.one_permutation import fingerprints, likeness
from streamtally.llm.piece_lattice import Pieces, _combined, chances, encode
from streamtally.llm.private_spans import find_private_spans
from streamtally.llm.simhash_links import link_fingerprints, simhash
from streamtally.llm.components import connected_components
from streamtally.llm.source_mix import allocate, mix_sources
from streamtally.llm.style_tree import Page, extract_main_text, node_importance
from streamtally.llm.transcripts import fit_turn_model, parse_transcripts

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def signed(x):
    return x - (1 << 64) if x >> 63 else x


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_join_all_near_fingerprints(spark, distance):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for x in list(prints):
        for _ in range(rng.randint(0, 4)):
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                x ^= 1 << bit
            prints.add(x)
    group = {x: {x} for x in prints}
    for a, b in itertools.combinations(prints, 2):
        if (a ^ b).bit_count() <= distance and group[a] is not group[b]:
            group[a] |= group[b]
            for x in group[b]:
                group[x] = group[a]
    expected = {signed(x): min(map(signed, g)) for x, g in group.items() if len(g) > 1}
    links = link_fingerprints(spark.createDataFrame([(signed(x),) for x in prints], "fingerprint long"), distance)
    assert {r["node"]: r["root"] for r in connected_components(links).collect()} == expected


def test_neighbours_of_fingerprints_are_not_broadcast(spark):
    """There are dozens of times as many as fingerprints, so they must not pass through the driver."""
    links = link_fingerprints(spark.createDataFrame([(x,) for x in (0, 1, 3, 1 << 40)], "fingerprint long"))
    assert {frozenset(r) for r in links.collect()} >= {frozenset((0, 1)), frozenset((1, 3))}
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_simhash_is_the_majority_of_shingle_bits(spark):
    texts = ["One two three FOUR two three", "a b", "", "Ünder x y\tz\x1cq w", "w " * 700 + "a b c d"]

    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
        return signed(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))

    found = simhash(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["fingerprint"] for r in found} == {i: plain(t) for i, t in enumerate(texts)}


def test_fixed_forms_agree_with_plain_search(spark):
    # Random strings over the characters that matter; none is real.
    rng = random.Random(5)
    texts = ["".join(rng.choice("a1@.+- ()9%é2") for _ in range(rng.randint(0, 60))) for _ in range(400)]
    texts += ["card 4111 1111 1111 1111, 4111111111111112", "ip 1.2.3.4.5.6.7.8 and 999.1.1.1 010.0.0.255", "😀 +1 (555) 010-0199 a@b.c_d@e.f"]

    def plain(text):
        out = []
        for rank, (kind, form) in enumerate(FORMS.items()):
            for m in re.finditer(form, text):
                digits = re.sub("[^0-9]", "", m[0])
                luhn = sum(int(d) * 2 - 9 * (int(d) > 4) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0
                if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")), "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]:
                    out.append((m.start(), rank, m.end(), kind))
        return [(k, a, b) for a, _, b, k in sorted(out)]

    found = find_private_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: [tuple(s) for s in r["base"]] for r in found} == {i: plain(t) for i, t in enumerate(texts)}


def test_contexts_reveal_other_identifiers(spark):
    # Invented numbers and addresses in contexts where only such data stands, and numbers in no such context.
    rows = [(i, f"word{i} telephone: +1 555 010 {i:04d} thanks") for i in range(1000)] + [(5000 + i, f"mail to: joe{i}@site.example today") for i in range(40)]
    rows += [(1000, "some telephone: 555-010-7788 thanks"), (1001, "about 555-010-7788 things"), (1002, "some telephone: 555-010-7789, thanks"),
             (1003, "telephone: (555) 010 7790; thanks"), (1004, "mail to: jane.doe(at)site.example today"), (1005, "about 555-010-9999 things")]
    # Numbers found beside "telephone:" also stand after "ring"; another stands only there.
    rows += [(2000 + i, f"some telephone: 555-011-{i:04d} thanks") for i in range(80)] + [(3000 + i, f"ring 555-011-{i:04d} tonight") for i in range(80)]
    rows += [(4000, "ring 555-012-0000 tonight")]
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in find_private_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1000] == found[1002] == [("phone", 16, 28)]
    assert found[1001] == [("phone", 6, 18)]
    assert found[1003] == [("phone", 11, 25)]
    assert found[1004] == [("email", 9, 33)]
    assert found[1005] == []
    assert found[4000] == [("phone", 5, 17)]


def test_n_best_agrees_with_all_segmentations():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        pieces = Pieces(f.read())

    def everything(word):
        if not word:
            yield 0.0
        for j in range(1, len(word) + 1):
            own = pieces.known[word[:j]][1] if word[:j] in pieces.known else pieces.byte_score * len(word[0].encode()) if j == 1 else None
            if own is not None:
                yield from (own + rest for rest in everything(word[j:]))

    words = [" hello", " lattice", "①x", " naïve", "   ", " aaaa", "é"]
    found = pieces.n_best(words, 5)
    for word in words:
        ids, scores = found[word]
        assert list(scores) == pytest.approx(sorted(everything(word), reverse=True)[:5])
        listed = [np.frombuffer(x, dtype=np.int32).tolist() for x in ids]
        assert len(listed) == len(scores) == len(set(ids))
        assert all(b"".join(pieces.text[i] for i in x).decode() == word for x in listed)
        if word.isascii():
            by_id = dict(pieces.known.values())
            assert [sum(by_id[i] for i in x) for x in listed] == pytest.approx(list(scores))
    lists = [scores for _, scores in pieces.n_best(words[:3], 4).values()]
    sums = sorted(map(sum, itertools.product(*lists)), reverse=True)[:4]
    found = _combined(lists, 4)
    assert [x for x, _ in found] == pytest.approx(sums)
    assert [sum(x[dict(others).get(i, 0)] for i, x in enumerate(lists)) for _, others in found] == pytest.approx(sums)


def test_common_words_are_cut_as_the_library_cuts_them():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    text = "the people of this town have always known that their small station was built before the railway came and nobody could explain why"
    found = Pieces(model).n_best([" " + x for x in text.split()], 1)
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert [np.frombuffer(found[" " + x][0][0], dtype=np.int32).tolist() for x in text.split()] == own.encode(text.split())
    assert chances({"a": -1.5, "ab": -2.0}) == {"a": -1.5, "ab": -2.0}


def test_all_segmentations_are_returned(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    found = encode(spark.createDataFrame([(1, "hello lattice, hello ①")], "doc_id long, text string"), model, n=4).first()
    listed = [found["ids"], *found["other_ids"]]
    assert len(listed) == len(found["scores"]) == len(set(map(tuple, listed))) == 4
    assert {b"".join(Pieces(model).text[i] for i in x).decode() for x in listed} == {" hello lattice, hello ①"}


def test_gram_probabilities_follow_the_formula(spark):
    text = " ".join("abracadabra_abracadabra_cadabra_abba")
    before, word, _ = three_grams([text])
    grams = Counter((b >> 32 & 0xFFFFFFFF, b & 0xFFFFFFFF, w) for b, w in zip(before.tolist(), word.tolist()))
    trusted = spark.createDataFrame([(b, w, n) for (b, w), n in Counter(zip(before.tolist(), word.tolist())).items()], "before long, word int, n long")
    found = {(r["before"] >> 32 & 0xFFFFFFFF, r["before"] & 0xFFFFFFFF, r["word"]): r["score"] for r in gram_scores(trusted.select("before", "word"), trusted).collect()}
    counts = [grams]
    for _ in range(2):
        counts.append(Counter(g[1:] for g in counts[-1]))
    off = [_discounts(spark.createDataFrame([(n,) for n in c.values()], "n long")) for c in counts]

    def chance(gram, level):
        if level == 3:
            return 1 / (1 << 20)
        own = counts[level]
        same = [n for g, n in own.items() if g[:-1] == gram[:-1]]
        less = lambda n: off[level][min(n, 3) - 1]
        return (max(0, own[gram] - less(own[gram])) + sum(map(less, same)) * chance(gram[1:], level + 1)) / sum(same)

    assert found == pytest.approx({g: math.log(chance(g, 0)) for g in grams})


def test_words_of_a_text():
    words = lambda text: three_grams([text])[1].tolist()
    assert len(words("Naïve cafés, 12 times!!\n")) == 6
    assert words("a 12 b") == words("a\t34  b") != words("a 123 b")
    assert words("ab") != words("ba") and len(words("語語")) == 2
    before, word, n_words = three_grams(["", "a b c", " ", "a b"])
    assert n_words.tolist() == [0, 3, 0, 2] and before[:2].tolist() == before[3:].tolist() and before[0] == 0


def test_shuffled_and_repeated_words_are_rejected(spark):
    # Invented texts: after each word stands one of three others.
    rng = random.Random(8)
    names = ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(300)]
    follow = {w: rng.sample(names, 3) for w in names}

    def text():
        words = [rng.choice(names)]
        while len(words) < 200:
            words.append(rng.choice(follow[words[-1]]))
        return words

    rows = [(i, " ".join(text())) for i in range(300)]
    rows += [(1000 + i, " ".join(text())) for i in range(20)]
    rows += [(2000 + i, " ".join(rng.sample(x := text(), len(x)))) for i in range(20)]
    rows += [(3000 + i, " ".join([names[i]] * 1000)) for i in range(20)]
    rows += [(4000 + i, " ".join(text()[:10] * 100)) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit("en"))
    kept = Counter(r["doc_id"] // 1000 for r in score_quality(docs, docs.where("doc_id < 300").select("doc_id")).where("kept").collect())
    assert kept[1] >= 19 and kept[2] == kept[3] == kept[4] == 0


def test_likeness_estimates_common_shingles():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(4000)]
    for common in (0, 1000, 2500, 4000):
        other = words[:common] + ["".join(rng.choices("ijklmnop", k=6)) for _ in range(4000 - common)]
        a, b = ({tuple(x[i:i + 5]) for i in range(len(x) - 4)} for x in (words, other))
        prints = fingerprints([" ".join(words), " ".join(other)], 5)
        assert likeness(prints[:1], prints[1:])[0] == pytest.approx(len(a & b) / len(a | b), abs=0.08)


def test_word_counts():
    assert text_counts("a b c\na b c\n \n \n#x") == (7, 8, 1, 1, 7 - 1, 3)
    assert text_counts("") == (0, 0, 0, 0, 0, 0)


def test_small_hosts_lean_towards_all(spark):
    rows = [("good", i % 10 == 0) for i in range(500)] + [("bad", i % 10 != 0) for i in range(500)] + [("tiny", True)]
    rates = {r["host"]: r["fail_rate"] for r in host_rates(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert rates["good"] < 0.15 and rates["bad"] > 0.85 and 0.5 < rates["tiny"] < 0.9


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("x", "a", 10), ("x", "b", 1000), ("y", "c", 1000)], "top string, leaf string, supply long")
    quotas = {r["leaf"]: r["quota"] for r in allocate(leaves, ["top", "leaf"], {"top": {"x": 1.0, "y": 1.0}}, 200, 1).collect()}
    assert quotas == pytest.approx({"a": 10, "b": 90, "c": 100})
    quotas = {r["leaf"]: r["quota"] for r in allocate(leaves.where("leaf != 'b'"), ["top", "leaf"], {}, 200, 2).collect()}
    assert quotas == pytest.approx({"a": 20, "c": 180})


def test_prefixes_meet_the_quotas(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("one two three four").alias("text"), F.when(F.col("id") < 100, "small").otherwise("large").alias("source"))
    mixed = mix_sources(docs, {"source": F.col("source")}, {"source": {"small": 0.1, "large": 0.9}}, budget=10_000, seed=3)
    tokens = {r["source"]: r["t"] for r in mixed.groupBy("source").agg(F.sum("_tokens").alias("t")).collect()}
    assert tokens == {"small": 1000, "large": 9000}
    epochs = mixed.where("source = 'small'").groupBy("_epoch").count().orderBy("_epoch").collect()
    assert [r["count"] for r in epochs] == [100, 100, 50]


def test_site_furniture_is_cut(spark):
    # Pages invented for this test. Nothing but its repetition tells that the last block is no content.
    page = """<html><head><title>t</title></head><body class="has-sidebar"><header><a href="/">Site</a></header><nav><ul><li>Home<li>News</ul></nav>
        <div class="cookie-notice">We use cookies {i}</div><main><article><header><h1>Title {i}</h1></header><p>First &amp; <b>bold</b>
        text {i}<p>Second<br>line {i}</article><form>Name <input></form></main><aside>Other {i}</aside>
        <section id="comments"><article class="comment"><p>Reply {i}</p></article></section><div class="x"><span>Read more on our site</span></div></body></html>"""
    rows = [(i, f"https://www.site.example/{i}", page.replace("{i}", str(i))) for i in range(60)]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i}\nFirst & bold text {i}\nSecond line {i}" for i in range(60)}


def test_copies_of_a_page_leave_its_article(spark):
    # Pages invented for this test: one host stores a single page again and again, another has unique pages as well.
    page = "<html><body><main><article><h2>Summary</h2><p>Text {i}</p></article></main></body></html>"
    rows = [(i, "https://one.example/", page.replace("{i}", "one")) for i in range(60)]
    rows += [(100 + i, "https://two.example/", page.replace("{i}", "same" if i < 300 else str(i))) for i in range(320)]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "Summary\nText one" and found[100].endswith("Text same") and found[419].endswith("Text 319")


@pytest.mark.parametrize("pages", [20, 60, 200])
def test_articles_stay_whole_on_hosts_of_any_size(spark, pages):
    # Pages invented for this test. The fixed note has a name that only hints at what it is, so its repetition decides.
    page = """<div id="site-header">Site {i}</div><article><div class="entry-header"><h1>Title {i}</h1></div><h2>Summary</h2><p class="share-price">Price {i}</p>
        <div class="share-hint">Tell your friends</div><div class="post-comments">Reply {i}</div><div class="share-buttons">Send {i}</div></article><p>Made with care</p>"""
    rows = [(i, "https://site.example/", page.replace("{i}", str(i))) for i in range(pages)]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    fixed = ("\nTell your friends", "\nMade with care") if pages == 20 else ("", "")
    assert found == {i: f"Title {i}\nSummary\nPrice {i}{fixed[0]}{fixed[1]}" for i in range(pages)}


def test_importance_agrees_with_plain_entropy(spark):
    # Pages invented for this test: some texts and layouts repeat, and some pages are stored twice.
    rng = random.Random(5)
    bodies = [f"<div><p>{rng.choice('abc')}</p>{'<ul><li>x</li></ul>' * rng.randrange(2)}</div><section>{rng.randrange(40)}</section>" for _ in range(80)]
    rows = [(f"h{i % 2}", x) for i, x in enumerate(bodies)] + [("h0", bodies[0])] * 3
    seen = {}
    for host, body in set(rows):
        for node, kind, value in Page(body).signs():
            seen.setdefault((host, node), {}).setdefault(kind, Counter())[value] += 1
    plain = {}
    for node, kinds in seen.items():
        shares = []
        for values in kinds.values():
            n = sum(values.values())
            shares.append(-sum(v / n * math.log(v / n) for v in values.values()) / math.log(min(n, 100)) if n > 1 else 1)
        n = max(sum(v.values()) for v in kinds.values())
        plain[node] = (max(shares) * n + 10) / (n + 10)
    found = {(r["host"], r["node"]): r["importance"] for r in node_importance(spark.createDataFrame(rows, "host string, html string")).collect()}
    assert found == pytest.approx(plain)


def test_embedded_elements_end():
    text = lambda source: Page(source).main_text(set())
    assert text('<article><p>one <svg class="i"/> two</p><p>three</p></article>') == "one two\nthree"
    assert text('<article><p>one <svg class="a/b"><path d="x"/><svg>no</svg>no</svg> two</p><p>three</p></article>') == "one two\nthree"
    assert text("<article><p>one <svg> lost</p><p>three <button><div>no</div></button></p></article>") == "one\nthree"
    assert text("<p>a <math/> b <math>no</math> c</p>") == "a b c"


def test_roles_without_markers_are_recovered(spark):
    # Chat turns invented for this test.
    turn = lambda i: [("user", f"User: what about number {i}?"), ("assistant", f"Bot: number {i} is fine.\nIt is even good."), ("user", "User: thanks"), ("assistant", "Bot: you are welcome.")]
    rows = [(i, "\n".join(t for _, t in turn(i)), [(r, t.count("\n") + 1) for r, t in turn(i)]) for i in range(50)]
    known = spark.createDataFrame(rows, "conv_id long, text string, turns array<struct<role string, lines int>>")
    model = fit_turn_model(known)
    found = parse_transcripts(known, model).where("conv_id = 7").first()
    assert found["roles"] == ["user", "assistant"] * 2
    assert found["turns"][1] == "number 7 is fine.\nIt is even good."
    assert found["chat"].startswith("<|user|>\nwhat about number 7?\n<|end|>\n<|assistant|>\n")


def test_any_number_of_speaker_names(spark):
    # Chat turns invented for this test: every speaker has an own name, some of them long, and answers hold labels that open no turn.
    name = lambda i: f"Speaker{i}" + "x" * (i % 40)
    rows = [(i, f"{name(i)}: what about {i}?\nBot: number {i} is fine.\nHint{i}: it is even good.", [("user", 1), ("assistant", 2)]) for i in range(1500)]
    known = spark.createDataFrame(rows, "conv_id long, text string, turns array<struct<role string, lines int>>")
    model = fit_turn_model(known.where("conv_id % 5 != 0"), most_markers=10)
    found = parse_transcripts(known, model).where("conv_id % 5 = 0").collect()
    assert len(found) == 300 and len(model.markers) == 10
    assert all(r["turns"] == [f"what about {r['conv_id']}?", f"number {r['conv_id']} is fine.\nHint{r['conv_id']}: it is even good."] for r in found)


def test_language_filter_grows_with_the_trigrams(spark):
    # Invented languages: one writes with thousands of signs and would fill a small filter.
    rng = random.Random(8)
    signs = [chr(0x4E00 + i) for i in range(3000)]
    rows = [("".join(rng.choice(signs) for _ in range(400)), "signs") for _ in range(60)]
    rows += [(" ".join(rng.choice(["kala", "meri", "tuuli", "saari"]) for _ in range(60)), "few") for _ in range(20)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = fit_language_filter(docs, slots=1 << 12)
    assert max(model.false_positives) < 0.06
    found = identify_languages(docs, model).where("language.lang_pred != lang").count()
    assert found == 0


@pytest.mark.parametrize("words", [3, 20])
def test_hosts_fail_by_their_share_of_repeated_lines(spark, words):
    # Invented texts of 50 lines, of which 40 % repeat a notice on one host and 20 % on the other.
    def text(host, n, repeated):
        lines = [" ".join(f"{host}{n}w{i}x{j}" for j in range(words)) for i in range(50 - repeated)]
        return "\n".join(lines + [lines[0]] * repeated)

    rows = [(n, text(host, n, repeated), host) for host, repeated in (("much", 20), ("little", 10)) for n in range(40)]
    found = apply_host_rules(spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("doc_id", F.xxhash64("text")))
    kept = {(r.n_dup_lines, r.base_failed, r.kept) for r in found.collect()}
    assert kept == {(20, False, False), (10, False, True)}
