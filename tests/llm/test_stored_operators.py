"""Archives, token files, packing, near duplicates and the pipeline on small made-up rows."""

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import zstandard

from platewise.llm import near_duplicates, packing, token_files, warc
from platewise.llm.components import connected_components
from platewise.llm.text import word_memo

TEXTS = {
    1: None, 2: "", 3: "short text", 4: "double  space \n and end ", 5: "long words here, " * 900, 6: "<|endoftext|> é ½", 7: "short text",
    -4: "negative id",
}


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library_ids(text, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/x y", "same"), (5, None, "same"), (3, "http://b", "same"), (4, "http://c", None), (6, "http://c", ""), (7, "u\r\nv", "é" * 5000), (None, "http://d", "lone")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = str(tmp_path / "bundles")
    index = warc.write_bundles(df, folder, frame_bytes=2000)
    got = {r.record_id: r for r in warc.read_bundles(index, folder).collect()}
    assert len(got) == len(pages)
    for key, _, html in pages:
        data = (html or "").encode()
        keeper = {"same": 5, "": 6, None: 6}.get(html)
        want = None if keeper in (None, key) else keeper
        assert got[key].refers_to == want and got[key].record_type == ("revisit" if want else "response")
        assert got[key].payload == (None if want else data) and got[key].payload_bytes == len(data)
        assert got[key].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    some = warc.read_bundles(index.where("record_id = 7"), folder, payloads=False).collect()
    assert [r.payload_bytes for r in some] == [10_000]
    whole = b"".join(
        zstandard.ZstdDecompressor().stream_reader(p.read_bytes(), read_across_frames=True).read() for p in sorted((tmp_path / "bundles").glob("*.zst"))
    )
    assert whole.count(b"WARC/1.1\r\n") == len(pages)  # plain decompressors read the bundles too


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([0, 1, 1, 2, 4, 8, 16, 32, 64, 128])
    free = token_files.code_lengths(counts, 12)
    assert free.tolist() == [0, 8, 8, 7, 6, 5, 4, 3, 2, 1]
    tight = token_files.code_lengths(counts, 4)
    assert tight.max() == 4 and (2.0 ** -tight[tight > 0].astype(float)).sum() <= 1
    assert token_files.code_lengths(np.array([0, 7])).tolist() == [0, 1]


@pytest.mark.parametrize("file_documents", [2, 100])
def test_token_files_round_trip(spark, tmp_path, file_documents):
    df = spark.createDataFrame([*TEXTS.items(), (None, "no id")], "doc_id long, text string")
    folder = str(tmp_path / "files")
    files = token_files.write_token_files(df, folder, tokenizer_file(), file_documents=file_documents)
    got = {r.doc_id: r for r in token_files.read_token_files(files, folder, keep_ids=True).collect()}
    start = 0
    for key, text in [(None, "no id"), *sorted(TEXTS.items())]:
        ids = library_ids(text, 0)
        assert (got[key].start, got[key].n_tokens, got[key].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        assert bytes(got[key].ids) == ids.tobytes()
        start += len(ids)
    empty = str(tmp_path / "none")
    assert token_files.read_token_files(token_files.write_token_files(df.limit(0), empty, tokenizer_file()), empty).count() == 0


def test_a_process_keeps_one_encoder_for_all_tasks(spark):
    from platewise.llm.text import map_columns
    from platewise.llm.tokens import encoder

    file = tokenizer_file()
    encoder(file)  # the caller's own encoder must not travel along

    def start():
        known = encoder(file).known
        return lambda ids: {"process": [os.getpid()], "encoder": [id(known)], "known": [len(known)]}

    seen = map_columns(spark.range(0, 64, 1, 64), start, "process long, encoder long, known long").collect()
    assert len(seen) == 64 and len({(r.process, r.encoder) for r in seen}) == len({r.process for r in seen})


@pytest.mark.parametrize("group_items, slack", [(3, 1.2), (1000, 1.02)])  # groups of three show several rounds, not good packing
def test_packing_is_whole_and_tight(spark, group_items, slack):
    draw = random.Random(1)
    rows = [*TEXTS.items(), *((100 + i, "some words " * draw.randint(0, 700)) for i in range(150)), (3, "short text")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = packing.pack_documents(df, tokenizer_file(), keep_ids=True, group_items=group_items).collect()
    by_document, sequences = {}, {}
    for r in got:
        by_document.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    ids = library_ids(TEXTS[5], 2)
    pieces = sorted(by_document[5], key=lambda r: r.piece)
    assert b"".join(bytes(r.ids) for r in pieces) == ids.tobytes()
    assert [r.length for r in pieces] == [len(ids) % 1024 or 1024] + [1024] * (len(pieces) - 1)
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= slack * sum(r.length for r in got) / 1024 + 1
    assert packing.pack_documents(df.limit(0), tokenizer_file()).count() == 0


def test_signatures_estimate_weighted_overlap():
    draw, memo = np.random.default_rng(5), word_memo()
    for share in (0.3, 0.8):
        agree, exact = [], []
        for _ in range(60):
            hashes = np.unique(draw.integers(0, 2**63, 300).astype(np.uint64))
            a, b = draw.integers(1, 20, len(hashes)), draw.integers(1, 20, len(hashes))
            b = np.where(draw.random(len(hashes)) < share, a, b)
            agree.append((near_duplicates.signature(hashes, a) == near_duplicates.signature(hashes, b)).mean())
            exact.append(near_duplicates.overlap((hashes, a), (hashes, b)))
        assert abs(np.mean(agree) - np.mean(exact)) < 0.03
    one = near_duplicates.bag("only three words", memo)
    assert len(near_duplicates.signature(*one)) == near_duplicates.REGISTERS


def classes_by_brute_force(rows):
    memo, group = word_memo(), {k: k for k, _ in rows if k is not None}
    bags = {k: near_duplicates.bag(t, memo) for k, t in rows if k is not None}
    for a in sorted(group):
        for b in sorted(group):
            if a < b and group[a] != group[b] and near_duplicates.overlap(bags[a], bags[b]) >= 0.8:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(2)
    rows, key = [(1, None), (2, None), (3, ""), (4, "..."), (5, "a b"), (6, "A, b!"), (None, "a b")], 10
    for _ in range(12):
        words = [f"v{draw.randint(0, 4000)}" for _ in range(draw.randint(40, 300))]
        for copy in range(draw.randint(1, 6)):
            changed = list(words)
            for _ in range(draw.randint(0, 1) * copy * len(words) // 150):
                changed[draw.randrange(len(words))] = "zz"
            rows.append((key, " ".join(changed)))
            key += 1
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.cluster_id for r in near_duplicates.find_near_duplicates(df).collect()}
    assert got == classes_by_brute_force(rows)
    assert near_duplicates.find_near_duplicates(df.limit(0)).count() == 0


def test_small_families_under_a_common_passage_stay_together(spark):
    draw = random.Random(5)
    prose = lambda n: [f"v{draw.randint(0, 10**6)}" for _ in range(n)]
    passage, rows = prose(250), []
    for family in range(150):
        words = passage + prose(50)
        edited = [*words[:-28], *prose(28)]
        rows += [(2 * family, " ".join(words)), (2 * family + 1, " ".join(edited))]
    got = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = classes_by_brute_force(rows)
    assert {r.doc_id: r.cluster_id for r in got} == want and len(set(want.values())) == 150


def test_a_class_with_several_centres_is_one_class(spark):
    words = [f"v{i}" for i in range(1000)]
    rows = [(i, " ".join(words[15 * i : 15 * i + 200])) for i in range(50)]  # each is close to the next one only
    got = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.cluster_id for r in got} == classes_by_brute_force(rows) == dict.fromkeys(range(50), 0)


def test_parities_rule_out_no_close_pair():
    draw = np.random.default_rng(6)
    for n in (5, 300, 9000):
        found = np.unique(draw.integers(0, 2**63, n).astype(np.uint64))
        a, b = (near_duplicates.elements(found, draw.integers(1, 4, len(found))) for _ in range(2))
        differ = np.bitwise_count((near_duplicates.parities(a) ^ near_duplicates.parities(b)).view(np.uint64)).sum()
        assert 0 < differ <= len(np.setxor1d(a, b))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 150), (150, 200)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 140)} | {150: 150, 200: 150}
    assert {r.node: r.component for r in got} == want and len(got) == len(want)


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    draw = random.Random(4)
    prose = lambda n: " ".join("".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 8))) for _ in range(n))
    item, clean = prose(40), [prose(80) for _ in range(6)]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(clean)]
    rows += [(10, clean[0], "en", "s", 1), (11, f"{prose(30)} {item} {prose(9)}", "en", "s", 1), (12, "123 ...", "en", "s", 7), (13, None, None, None, None)]
    rows += [(14, f"write to bo@mail.example.com {prose(50)}", None, "s", 1)]  # an invented address
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert sorted(kept) == [0, 1, 2, 3, 4, 5, 14] and [kept[i] for i in range(6)] == clean
    assert kept[14].startswith("write to <EMAIL> ")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(kept)


def test_documents_without_any_language_label_are_kept(spark):
    import corpus_pipeline

    rows = [(1, "plain words", None), (2, "été", None), (3, "123 ...", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == rows[:2]
