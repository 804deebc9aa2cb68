"""Corpus operators on small rows, against plain versions of what they compute.

All texts and credentials here are made up for the tests.
"""

import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from larder.llm import (
    byte_pairs,
    components,
    fingerprints,
    near_duplicates,
    packing,
    passages,
    quality,
    secret_spans,
    shards,
    site_lines,
    token_counts,
)
from larder.llm.pieces import PieceMemo, load_tokenizer, piece_encoder, read_text

SCHEMA = "doc_id long, text string, source string, length int"
VOCABULARIES = os.environ["TOKENIZER_DIR"]


def words(seed, n):
    r = random.Random(seed)
    return [f"w{r.randrange(10**6)}" for _ in range(n)]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 12}", 7) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, repeated and long texts, a null id and clashing column names."""
    rows = [(1, None, None, 1), (2, "", "a", 1), (3, " \n\t", "a", 1), (4, "one", None, 1), (4, "one", None, 1)]
    rows += [(None, "a b c d e f g", "b", 1), (6, "a b c d e f g", "b", 1), (7, " ".join(words(0, 30_000)), "c", None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize(
    "operator",
    [
        secret_spans.with_secret_spans,
        secret_spans.redact,
        quality.with_ledger,
        site_lines.remove_common_lines,
        near_duplicates.group_near_duplicates,
        passages.remove_shared_passages,
        shards.deal_by_bytes,
        lambda d: byte_pairs.with_token_ids(d, f"{VOCABULARIES}/byte_bpe_multi_50k.tiktoken"),
        fingerprints.with_next_text,
    ],
)
def test_odd_and_missing_rows(odd, operator):
    assert operator(odd).count() == odd.count()
    assert operator(odd.limit(0)).count() == 0


def test_secrets_equal_regular_expressions():
    keyword = "|".join("".join(f"[{c.upper()}{c}]" for c in k) for k in ("password", "passwd", "secret", "token"))
    assign = re.compile(rf"(?:{keyword}|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)")
    parts = ["password", "Token", "api_key", "=", ":", " ", '"', "AKIA", "ABCDEF0123", "abc123def", "é", "\n", "abcdefghijkl"]
    r = random.Random(1)
    for _ in range(5000):
        text = "".join(r.choices(parts, k=r.randint(1, 14)))
        expected = [("assign", *m.span()) for m in assign.finditer(text) if len(m[1]) >= 12]
        expected += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        expected += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert sorted(secret_spans.find_spans(text)) == sorted(expected), text


def test_nothing_of_a_private_key_is_left(spark):
    r = random.Random(8)  # the keys are random characters made up for the test
    lines = ["".join(r.choices("ABCxyz019+/", k=64)) for _ in range(4)] + ["Ab3/x=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    sealed = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123456789ABCDEF\n"
    keys = ["\n".join([begin, *lines, end]), "\n".join([begin, *lines]), "\\n".join([begin, *lines, end])]
    keys += ["\r\n".join([begin, *lines, end]), "\n".join([begin, sealed, *lines, end]), begin]
    rows = secret_spans.redact(frame(spark, [f"one {k} , two {k}" for k in keys])).collect()
    assert {r.text for r in rows} == {"one [secret] , two [secret]"}


def test_repeated_words_are_counted_once():
    r = random.Random(2)
    for _ in range(500):
        text = [r.choice("abc") for _ in range(r.randint(0, 30))]
        runs = [tuple(text[i : i + 5]) for i in range(len(text) - 4)]
        covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
        assert quality.measure(" ".join(text))[5] == len(covered)


def test_ablation_equals_applying_smaller_policies(spark):
    ledger = quality.with_ledger(frame(spark, ["x", "# " * 40, " ".join(words(1, 50)), "a b " * 40, None]))
    found = {(r.policy, r.left_out): (r.n_documents, r.n_kept) for r in quality.policy_ablation(ledger).collect()}
    bits = [r.failed_rules for r in ledger.collect()]
    for version, rules in quality.POLICIES.items():
        for left_out in (None, *rules):
            mask = quality.policy_mask(tuple(x for x in rules if x != left_out))
            assert found[version, left_out] == (5, sum(not b & mask for b in bits))


def test_lines_of_many_sites_go_and_copied_texts_stay(spark):
    own = [" ".join(words(i, 40)) for i in range(24)]
    copied = " ".join(words(99, 40))
    cleaned = site_lines.remove_common_lines(frame(spark, [f"{t}\nAll rights reserved." for t in own] + [copied] * 12))
    assert [r.text for r in cleaned.orderBy("doc_id").collect()] == own + [copied] * 12


def test_common_lines_go_from_short_texts_too(spark):
    menu = [" ".join(words(200 + i, 12)) for i in range(4)]
    own = [" ".join(words(i, 3)) for i in range(12)]
    texts = ["\n".join([menu[0], t, *menu[1:]]) for t in own] + ["\n".join(menu)]
    rows = site_lines.remove_common_lines(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r.text, r.n_removed_lines) for r in rows] == [(t, 4) for t in [*own, ""]]


def test_near_duplicates_equal_all_pairs(spark):
    r, texts = random.Random(3), []
    for i in range(12):
        base = words(i, r.choice([3, 5, 9, 60, 300]))
        for _ in range(6):
            copy = [w if r.random() > r.choice([0, 0.01, 0.03, 0.05]) else "new" + w for w in base]
            texts.append(" ".join(copy[r.randint(0, len(base) // 5) :]))
    sets = []
    for t in texts:
        w = t.lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.group_near_duplicates(frame(spark, texts)).orderBy("doc_id").collect()
    assert [x.component_id for x in found] == group
    assert [x.n_shingles for x in found] == [len(s) for s in sets]
    assert near_duplicates.keep_one_of_each_group(frame(spark, texts)).count() == len(set(group))


def test_large_groups_of_near_copies_need_few_comparisons(spark, monkeypatch):
    r, base, compared = random.Random(9), words(0, 150), []
    copies = [" ".join("new" + w if r.random() < 0.02 else w for w in base) for _ in range(400)]
    links = near_duplicates._links

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return links(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_links", counted)
    found = near_duplicates.group_near_duplicates(frame(spark, copies)).groupBy("component_id").count().collect()
    assert max(x["count"] for x in found) > 350
    assert compared[-1] < 400 * 10  # of 79,800 pairs


def test_looking_up_all_segments_finds_the_same_groups(spark):
    r, texts = random.Random(10), []
    for i in range(20):
        base = words(i, 200)
        texts += [" ".join("new" + w if r.random() < 0.02 else w for w in base) for _ in range(4)]
    sampled, whole = (
        {(x.doc_id, x.component_id) for x in near_duplicates.group_near_duplicates(frame(spark, texts), miss=m).collect()}
        for m in (near_duplicates.MISS, 0)
    )
    assert sampled == whole


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = components.connected_components(links).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_packing_keeps_every_piece_and_fills_sequences(spark):
    r = random.Random(4)
    lengths = [r.randint(1, 900) for _ in range(3000)]
    packed = packing.pack_lengths(lengths, 4096)
    assert sorted(i for members in packed for i in members) == list(range(3000))
    assert all(sum(lengths[i] for i in members) <= 4096 for members in packed)
    assert len(packed) <= -(-sum(lengths) // 4096) + 1
    docs = frame(spark, [" ".join(words(i, 400)) for i in range(9)] + [None])
    rows = packing.pack_documents(docs, f"{VOCABULARIES}/word_bpe_49k.json").orderBy("sequence_id", "offset").collect()
    end = {}
    for r in rows:
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert {r.doc_id for r in rows} == set(range(10)) and max(end.values()) <= 4096


def test_fingerprints_tell_the_share_of_common_paragraphs(spark):
    r = random.Random(5)
    pairs = [([r.randrange(40 * k) for _ in range(20 * k)], [r.randrange(40 * k) for _ in range(20 * k)]) for k in range(1, 9)]
    texts = [tuple("\n".join(f"line {x}" for x in side) for side in pair) for pair in pairs]
    a, b = (fingerprints.paragraphs(F.col(c)) for c in "ab")
    cells = F.lit(fingerprints.CELLS)
    like = fingerprints.likeness(a, b, fingerprints.table(a, cells), fingerprints.table(b, cells))
    found = [x[0] for x in spark.createDataFrame(texts, "a string, b string").coalesce(1).select(like).collect()]
    assert found == pytest.approx([len({*x} & {*y}) / len({*x} | {*y}) for x, y in pairs])


def test_next_text_goes_round_by_descending_id(spark):
    docs = spark.range(0, 3000, 3).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    found = {r.doc_id: r.next_text for r in fingerprints.with_next_text(docs).collect()}
    assert found == {i: str(i - 3 if i else 2997) for i in range(0, 3000, 3)}


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    texts = ["the same text " * 20] * 300 + [" ".join(words(i, 1 + i % 60)) for i in range(600)]
    rows = shards.deal_by_bytes(frame(spark, texts)).collect()
    sizes, slots = {}, {}
    for r in rows:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id].encode()))
    assert sorted(sizes) == list(range(16)) and max(sizes.values()) - min(sizes.values()) <= 2 * 500
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_token_counts_come_from_the_cache_the_second_time(spark, tmp_path):
    path, cache = f"{VOCABULARIES}/byte_bpe_50k.json", str(tmp_path / "cache")
    texts = ["a  b", "it's <|endoftext|> here", None, "", "a  b", "x\n\n y"]
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(path).encode
    expected = [len(encode(t or "", add_special_tokens=False).ids) for t in texts]
    for extra in ([], ["new words"]):
        counted = token_counts.with_token_counts(frame(spark, texts + extra), path, cache).orderBy("doc_id").collect()
        assert [r.n_tokens for r in counted][: len(texts)] == expected
        assert spark.read.parquet(cache).count() == 4 + len(extra)


def test_byte_pairs_in_parts_equal_one_call_and_decode_back():
    ranks, r = read_text(f"{VOCABULARIES}/byte_bpe_multi_50k.tiktoken"), random.Random(6)
    for _ in range(3000):
        text = "".join(r.choices(["a", " ", "  ", "\n", "\t", "\x1c", "\xa0", "'s", "1", ".", "é", "日本"], k=r.randint(0, 14)))
        ids = byte_pairs.encode(ranks, text, 3)
        assert ids == byte_pairs.load_encoding(ranks).encode_ordinary(text)
        assert byte_pairs.decode(ranks, ids) == text.encode()


def test_shared_passages_stay_in_the_first_document_only(spark):
    shared = " ".join(words(7, 80))
    own = [" ".join(words(100 + i, 60)) for i in range(6)]
    texts = [f"{own[0]} {shared} {own[1]}", f"{own[2]}, {shared} {own[3]}", own[4], own[5]]
    rows = passages.remove_shared_passages(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows][::2] == texts[::2] and rows[3].text == texts[3]
    assert own[2] in rows[1].text and own[3] in rows[1].text and rows[1].n_removed_chars > len(shared) / 2
    assert [len(r.passages) for r in rows] == [1, 1, 0, 0]


def test_phrases_of_several_documents_are_no_passage(spark):
    phrases = [" ".join(words(i, 6)) for i in range(41)]
    pairs = [f"{' '.join(words(100 + i, 9))}, {a} {b}" for i, (a, b) in enumerate(zip(phrases, phrases[1:]))]
    rows = passages.remove_shared_passages(frame(spark, [*pairs, " ".join(phrases)])).collect()
    assert [r.doc_id for r in rows if r.passages or r.n_removed_chars] == []


def test_what_differs_between_shared_passages_stays(spark):
    form = [" ".join(words(i, 40)) for i in range(40)]
    names = [[f"<{x}>" for x in words(50, 40)], [f"[{x}]" for x in words(51, 40)]]
    texts = ["".join(a + b for a, b in zip(form, own)) for own in names]
    rows = passages.remove_shared_passages(frame(spark, texts)).orderBy("doc_id").collect()
    assert rows[0].text == texts[0] and rows[1].n_removed_chars > len(texts[1]) / 2
    assert [x for x in names[1] if x not in rows[1].text] == []


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
def test_short_pieces_are_encoded_as_by_the_library(name):
    definition = read_text(f"{VOCABULARIES}/{name}.json")
    made_up = ["Don't", " don't", "it's,", "Été", " naïve***", "<|endoftext|>", "a<|endoftext|>b", "x1²", "µm", "ΑΣ.", "é", "12,5", "\t", ""]
    expected = [e.ids for e in load_tokenizer(definition).encode_batch(made_up, add_special_tokens=False)]
    assert piece_encoder(definition)(made_up) == expected


def test_memo_forgets_pieces_but_never_changes_a_value():
    asked = []
    memo = PieceMemo(lambda new: [asked.append(p) or len(p) for p in new], limit=4)
    for pieces in (["a", "bb"], ["a", "ccc", "ccc"], ["dddd", "a", "eeeee"], ["bb", "a"]):
        assert memo(pieces) == list(map(len, pieces))
    assert asked.count("a") == 1 and asked.count("bb") == 2


def test_very_long_white_space_encodes():
    ranks = read_text(f"{VOCABULARIES}/byte_bpe_multi_50k.tiktoken")
    whole = byte_pairs.load_encoding(ranks).encode_ordinary
    for blank in (" ", "\n", " \n", "\u00a0\t", "\u3000"):
        for text in ("{}", "a{}", "{}b", "a.{}b c", "a{}!", "a{}1{}", "a{} b"):
            text = text.replace("{}", blank * 60_000)
            assert byte_pairs.encode(ranks, text) == whole(text)
    text = "one" + " " * 2_000_000 + "two"
    ids = byte_pairs.encode(ranks, text)
    assert byte_pairs.decode(ranks, ids).decode() == text
