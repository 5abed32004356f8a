"""Token counts, languages, contamination, personal data, URLs and fingerprints on small made-up rows."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from platewise.llm import contamination, fingerprints, language, token_counts, urls

ODD_TEXTS = [None, "", " ", "a", "  two  spaces ", "line\nbreaks\n\n here", "日本語 ☃ é", "½ x² _ 'll", "word " * 3000, "<|endoftext|> a", "▁x ▁"]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_unigram_tokenizer(spark):
    from tokenizers import Tokenizer, models, pre_tokenizers

    file = tokenizer_file("piece_bpe_32k.model")
    model = Tokenizer(models.Unigram(token_counts.load_vocabulary(file), 0, True))
    model.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always")
    rows = [(i, t, "extra") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", None), (1, "again", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, N_TOKENS string")
    got = token_counts.count_tokens(df, file).collect()
    assert len(got) == len(rows)
    assert all(r.n_tokens == len(model.encode(r.text or "", add_special_tokens=False).ids) for r in got)
    assert token_counts.count_tokens(df.limit(0), file).count() == 0


def test_phrases_equal_greedy_longest_matches():
    known = {"a": b"the cat sat on the mat", "b": b"ein hund und eine katze"}
    model = language.Model.fit(known)
    for text in (b"the hund sat und on", b"xx yy", b"t", b"mat mat mat zz ein"):
        for column, sample in enumerate(known.values()):
            at = phrases = 0
            while at < len(text):
                size = 1
                while at + size < len(text) and text[at : at + size + 1] in sample:
                    size += 1
                at, phrases = at + size, phrases + 1
            assert model.phrases([text])[0, column] == phrases


def test_language_of_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    from platewise.llm.jobs import document_languages

    found = document_languages(spark, mid_dir).join(docs.select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert len(found) > 100
    assert sum(r.lang == r.lang_pred for r in found) > 0.95 * len(found)


def test_language_of_odd_rows(spark):
    rows = [(i, t, "en") for i, t in enumerate(ODD_TEXTS)] + [(50, "123 !!", None), (51, "the of and", "en")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(df, df.doc_id >= 0, "doc_id", "text", "lang")
    got = {r.doc_id: r.lang_pred for r in language.identify(df, model).collect()}
    assert got[0] == got[1] == got[2] == got[50] == "und" and got[51] == "en"
    nothing = language.fit(df.limit(0), df.doc_id >= 0, "doc_id", "text", "lang")
    assert {r.lang_pred for r in language.identify(df, nothing).collect()} == {"und"}


def test_contamination_equals_brute_force(spark):
    item = " ".join(f"w{i}" for i in range(40))
    broken = " ".join(f"w{i}" if i not in (10, 25) else "zz" for i in range(40))  # 26 of 36 shingles
    nearly = " ".join(f"w{i}" if i != 20 else "zz" for i in range(40))  # 31 of 36 shingles
    docs = [(1, f"before {item.upper()}, after"), (2, broken), (3, "x " * 9000 + nearly), (4, None), (5, ""), (6, "w0 w1"), (None, item)]
    items = [(7, item), (8, None), (9, "w0 w1"), (9, item), (None, "one two three four five six")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")

    def runs(text, width):
        words = re.findall(r"\w+", (text or "").lower())
        return {tuple(words[k : k + width]) for k in range(len(words) - width + 1)}

    want = []
    for d in docs.collect():
        for i in items.collect():
            width = min(5, len(re.findall(r"\w+", i.text or "")))
            inside = runs(i.text, width) if width else set()
            if inside and len(inside & runs(d.text, width)) >= 0.8 * len(inside):
                want.append((d.doc_id, i.item_id))
    for block_chars in (10, 10**6):
        found = contamination.find_contamination(docs, items, block_chars=block_chars).collect()
        assert sorted(map(str, [(r.doc_id, r.item_id) for r in found])) == sorted(map(str, want))
    assert {d for d, _ in want} == {1, 2, 3, 6, None}
    assert contamination.find_contamination(docs, items.limit(0)).count() == 0


# Invented addresses and numbers, none of them real.
PERSONAL = (
    "Mail ann.lee+x@mail.example.com or @none or a@b, call +1 (555) 010-9999. Host 10.0.0.255 not 10.0.0.256, "
    "1.2.3.4.5; card 4111-1111-1111-1111 or 4111 1111 1111 1112 é ann@x.org@y.org +44 20 7946 0000 0000 00"
)


def test_suffix_rates_come_from_all_urls(spark):
    rows = [(i, f"http://a{i}.{'bad' if i % 2 else 'good'}.net/{i}") for i in range(400)]
    df = urls.split_url(spark.createDataFrame(rows, "page_id long, url string"))
    ruled = urls.lexical_features(df.withColumn("ruled", F.when(F.col("host").contains("bad"), "block").otherwise("allow")))
    model = urls.fit(ruled, max_examples=20, trees=1, depth=1)
    rates = {r.suffix2: r.suffix2_rate for r in model.suffixes["suffix2"].collect()}
    assert rates == {"bad.net": pytest.approx(202.5 / 205), "good.net": pytest.approx(2.5 / 205)}


def test_short_items_are_found_inside_long_texts(spark):
    docs = [(1, "we all know that deep learning works well in practice"), (2, "deep water learning"), (3, "Deep, learning!"), (3, "Deep, learning!"), (4, None)]
    items = [(1, "deep learning"), (2, "works"), (3, ""), (4, None), (5, "all know that deep learning works")]
    found = contamination.find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (1, 2), (1, 5), (3, 1), (3, 1)]


def test_url_rules_and_trees(spark):
    rules = [urls.Rule("allow", "org"), urls.Rule("block", "example.org", "/es/"), urls.Rule("block", "com", "/de/"), urls.Rule("allow", "com", "/fr/")]
    cases = [
        ("https://A.Example.ORG/es/1?x=1", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en", "example.org", "/en", "org/", "allow"), ("http://x.com/de/#a", "x.com", "/de/", "com/de/", "block"),
        ("http://x.com/fr/", "x.com", "/fr/", "com/fr/", "allow"), ("http://notorg/", "notorg", "/", None, None),
        ("http://x.org", "x.org", "", None, None), ("no scheme", "", "", None, None), (None, "", "", None, None), ("", "", "", None, None),
    ]
    rows = [(i, c[0], "clash") for i, c in enumerate(cases)]
    df = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = {r.page_id: r for r in urls.judge_urls(df, rules).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(cases):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")
    assert urls.judge_urls(df.limit(0), rules).count() == 0


@pytest.mark.parametrize("bucket_rows", [2, 5000])
def test_fingerprints_of_edits(spark, bucket_rows, monkeypatch):
    texts = {3: None, 5: "", 8: "Ab cd ef gh ij kl", 9: "ab, cd ef gh ij kl", 20: "日本 " * 40, 21: "x", 40: "one two three four five six seven eight " * 9}
    monkeypatch.setattr(fingerprints.with_next, "__defaults__", (bucket_rows,))
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in fingerprints.fingerprint_edits(df).collect()}
    ids = sorted(texts)
    assert sorted(got) == ids
    for key, after in zip(ids, ids[1:] + ids[:1]):
        text, other = texts[key] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert got[key].n_chars == len(text)
        assert got[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[key].near_edited <= 1 and 0 <= got[key].near_next <= 1
    assert got[8].fingerprint == got[9].fingerprint and got[8].near_next == 1
    assert fingerprints.fingerprint_edits(df.limit(0)).count() == 0
    null_ids = spark.createDataFrame([(None, "a b"), (None, "c"), (1, "d")], "doc_id long, text string")
    assert fingerprints.fingerprint_edits(null_ids).count() == 3
