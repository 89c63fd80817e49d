"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from starledger.llm import minhash, token_files
from starledger.llm.exact_dedup import find_exact_duplicates
from starledger.llm.language_id import identify_languages
from starledger.llm.minhash import find_near_duplicates
from starledger.llm.mixing import mix_sources
from starledger.llm.queries import URL_RULES, default_tokenizer
from starledger.llm.substring_dedup import cut_repeated_passages
from starledger.llm.suffix_dedup import cut_repeats
from starledger.llm.token_files import Encoder, pack, tokenize_documents, unpack
from starledger.llm.url_filter import Rule, RuleTrie, judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, copies int"
WORDS = [a + b for a in ("ba", "co", "di", "fu", "ge", "ha", "ño", "zé") for b in ("", "l", "rn", "st", "mi")]


def rows(texts, first=0):
    """Rows of documents, with further columns whose names operators use inside."""
    return [(i, t, "en", f"s{i % 3}", len(t or ""), -i, 7) for i, t in enumerate(texts, first)]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Prose with copies, near copies, shared passages, odd and very repetitive texts."""
    rng = random.Random(5)
    passage, base = prose(rng, 90), prose(rng, 150)
    out = [None, "", " \t\n", "one", "ONE", "é", "x" * 3000, "ab " * 700, "a  b\x0bc\r\nd", passage, passage]
    out += [prose(rng, rng.randint(1, 200)) for _ in range(60)]
    for _ in range(40):
        out.append(prose(rng, rng.randint(0, 60)) + " " + passage + "\n" + prose(rng, rng.randint(0, 60)))
        changed = base.split()
        for _ in range(rng.randint(0, 9)):
            changed[rng.randrange(len(changed))] = rng.choice(WORDS)
        out.append(" ".join(changed))
    out += [out[20], out[20], out[20].upper(), prose(rng, 30_000)]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(rows(texts), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, texts, empty):
    groups = collections.defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for i in g}
    assert {tuple(r) for r in find_exact_duplicates(docs).collect()} == want
    assert find_exact_duplicates(empty).count() == 0


def test_exact_duplicates_of_rows_without_id(spark):
    odd = spark.createDataFrame([(None, "a"), (None, "a"), (3, "b"), (3, "b"), (None, None)],
                                "doc_id long, text string")
    got = sorted(map(str, (tuple(r)[:4] for r in find_exact_duplicates(odd).collect())))
    assert got == sorted(map(str, [(None, None, 2, True)] * 2 + [(3, 3, 2, True)] * 2
                             + [(None, None, 1, True)]))


@pytest.mark.parametrize("length", [20, 101])
def test_repeated_strings(docs, texts, length, empty):
    raw = [(t or "").encode() for t in texts]
    seen = collections.Counter(b[k:k + length] for b in raw for k in range(len(b) - length + 1))
    want = {}
    for i, b in enumerate(raw):
        gone = bytearray(len(b))
        for k in range(len(b) - length + 1):
            if seen[b[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        if any(gone):
            want[i] = (sum(gone), len(re.findall(b"\1+", bytes(gone))),
                       bytes(x for x, g in zip(b, gone) if not g))
    got = {r[0]: (r[1], r[2], bytes(r[3])) for r in cut_repeats(docs, length).collect()}
    assert got == want
    assert cut_repeats(empty, length).count() == 0


@pytest.mark.parametrize("length", [8, 50])
def test_repeated_passages(docs, texts, length, empty):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first: dict = {}
    for i, w in enumerate(words):
        for k in range(len(w) - length + 1):
            first.setdefault(tuple(w[k:k + length]), i)
    want = {}
    for i, w in enumerate(words):
        gone = [False] * len(w)
        for k in range(len(w) - length + 1):
            if first[tuple(w[k:k + length])] < i:
                gone[k:k + length] = [True] * length
        if any(gone):
            want[i] = (sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    got = {r[0]: (r[1], r[2]) for r in cut_repeated_passages(docs, length).collect()}
    assert got == want
    assert cut_repeated_passages(empty, length).count() == 0


def near_groups(texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    part = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and part[i] != part[j]:
                old, new = max(part[i], part[j]), min(part[i], part[j])
                part = [new if p == old else p for p in part]
    return {(i, len(s), p, p == i) for i, (s, p) in enumerate(zip(sets, part))}


@pytest.mark.parametrize("members", [1024, 8])
def test_near_duplicates(docs, texts, members, monkeypatch, empty):
    monkeypatch.setattr(minhash, "BLOCK_MEMBERS", members)
    monkeypatch.setattr(minhash, "VISITORS", 3)
    assert {tuple(r) for r in find_near_duplicates(docs).collect()} == near_groups(texts)
    assert find_near_duplicates(empty).count() == 0


def test_language_identification(spark, sf_dir, empty):
    table = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = "crc32(cast(doc_id as string)) % 3 = 1"
    found = identify_languages(table.where(held_out), table.where(f"not {held_out}")).select("doc_id", "lang_pred")
    right = found.join(table, "doc_id").where("lang = lang_pred").count()
    assert right >= 0.97 * found.count()
    assert identify_languages(empty, table).count() == 0


def test_language_of_a_table_full_of_copies(spark):
    """Made-up sentences; one English text fills nearly all rows of its language."""
    english = ["the cat sat on the mat and looked at the dog", "she went to the market with her brother",
               "there is nothing in the house that we want", "they have been waiting for the train all day"]
    french = ["le chat est sur la table et regarde le chien", "elle va au marché avec son frère",
              "il n'y a rien dans la maison que nous voulons", "ils attendent le train depuis ce matin"]
    table = ([(f"{x} {i}", "en") for i in range(10) for x in english] + [("copied words of the page", "en")] * 4000
             + [(f"{x} {i}", "fr") for i in range(10) for x in french])
    learned = spark.createDataFrame(table, "text string, lang string")
    asked = spark.createDataFrame([("we looked at the train in the house", "en"), ("le train est dans la maison", "fr"),
                                   ("her dog went with the brother", "en")], "text string, real string")
    assert all(r["real"] == r["lang_pred"] for r in identify_languages(asked, learned).collect())


def test_language_of_odd_texts(docs, texts, empty):
    got = {r["doc_id"]: r for r in identify_languages(docs, docs).collect()}
    assert len(got) == len(texts) and all(0 <= r["score"] <= 1 for r in got.values())
    assert [got[i]["lang_pred"] for i in (0, 1, 2, 3)] == ["und", "und", "und", "en"]
    assert {r["lang_pred"] for r in identify_languages(docs, empty).collect()} == {"und"}


def test_mixture_is_repeatable_and_near_its_weights(spark, empty):
    docs = spark.createDataFrame(rows(["x"] * 6000), SCHEMA)
    weights = {"s0": 0.6, "s1": 0.4}
    first, again = (sorted(map(tuple, mix_sources(docs.repartition(n), weights, size=2.0)
                               .select("doc_id", "copy_no").collect())) for n in (3, 7))
    assert first == again
    shares = collections.Counter(i % 3 for i, _ in first)
    assert shares[2] == 0
    assert abs(shares[0] - 7200) < 5 * 7200 ** 0.5 and abs(shares[1] - 4800) < 5 * 4800 ** 0.5
    copies = collections.Counter(collections.Counter(i for i, _ in first if i % 3 == 0).values())
    share = np.exp(-3.6) * 3.6 ** 3 / 6
    assert abs(copies[3] / 2000 - share) < 5 * (share / 2000) ** 0.5
    assert mix_sources(empty).count() == 0


def test_mixture_keeps_a_null_source_and_all_columns(spark):
    docs = spark.createDataFrame([(i, None, "v") for i in range(500)], "doc_id long, source string, _x string")
    mixed = mix_sources(docs, copy_col=None)
    assert mixed.columns == docs.columns and 350 < mixed.count() < 650


def test_mixture_repeats_a_small_source_thousands_of_times(spark):
    docs = spark.createDataFrame([(i, "rare" if i < 40 else "big") for i in range(2000)], "doc_id long, source string")
    mixed = mix_sources(docs, {"rare": 0.5, "big": 0.5}, size=60.0).where("source = 'rare'")
    got = mixed.groupBy("doc_id").agg({"copy_no": "max", "*": "count"}).collect()
    counts = np.array([r["count(1)"] for r in got])
    assert len(got) == 40 and all(r["max(copy_no)"] == r["count(1)"] for r in got)
    assert abs(counts.mean() - 1500) < 5 * (1500 / 40) ** 0.5
    assert 0.3 < counts.var() / 1500 < 2.2


@pytest.mark.parametrize("width", [1, 7, 8, 13, 16, 17, 32])
def test_packing_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001, dtype=np.uint64).astype(np.uint32)
    packed = pack(ids, width)
    assert len(packed) == -(-1001 * width // 8)
    assert (unpack(packed, width, 1001) == ids).all()
    assert (unpack(packed, width, 100, 333) == ids[333:433]).all()


def test_token_files_hold_what_the_tokenizer_gives(docs, texts, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    start = 0
    for row in sorted(tokenize_documents(docs, default_tokenizer()).collect()):
        ids = tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [0]
        assert tuple(row) == (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert tokenize_documents(empty, default_tokenizer()).count() == 0


def test_a_text_that_names_a_special_token(spark):
    from tokenizers import Tokenizer

    text = "made up<|endoftext|> words <|endoftext|>end"
    got = tokenize_documents(spark.createDataFrame(rows([text]), SCHEMA), default_tokenizer()).first()
    ids = Tokenizer.from_file(default_tokenizer()).encode(text, add_special_tokens=False).ids + [0]
    assert got["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())


class CountingTokenizer:
    """Passes texts on to a tokenizer and counts them."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


@pytest.mark.parametrize("kept", [0, 50, 600_000])
@pytest.mark.parametrize("lengths_fit", [True, False])
def test_new_words_are_encoded_together(texts, monkeypatch, kept, lengths_fit):
    monkeypatch.setattr(token_files, "CACHED_PIECES", kept)
    encoder = Encoder(default_tokenizer())
    tokenizer = encoder._tokenizer
    encoder._tokenizer = counting = CountingTokenizer(tokenizer)
    if not lengths_fit:
        encoder._token_bytes[:] = 1
    many = [f"{i} new{i} wörd{i}, ñ{i}  _{i}\n ({i}) don't{i} " for i in range(400)]
    for some in (many, [t or "" for t in texts], many[:9]):
        expected = [x.ids for x in tokenizer.encode_batch(some, add_special_tokens=False)]
        counting.texts = 0
        assert [x.tolist() for x in encoder.encode(some)] == expected
        if lengths_fit:
            assert counting.texts <= len(some) + 10  # the first words of texts, and the others together


def test_known_words_beside_new_marks_are_not_encoded_again(monkeypatch):
    encoder = Encoder(default_tokenizer())
    words = [f"word{i}" for i in range(300)]
    encoder.encode(["x " + " ".join(words)])
    encoder._tokenizer = counting = CountingTokenizer(encoder._tokenizer)
    sent = []
    monkeypatch.setattr(encoder, "_encode", lambda texts, encode=encoder._encode: sent.extend(texts) or encode(texts))
    ids = encoder.encode(["x " + ", ".join(words) + " "])[0].tolist()
    assert ids == counting.tokenizer.encode("x " + ", ".join(words) + " ", add_special_tokens=False).ids
    assert sum(map(len, sent)) < 20


def test_odd_texts_get_the_ids_of_the_tokenizer():
    """The texts are made up for this test from random pieces: white space, marks and special tokens."""
    encoder, rng = Encoder(default_tokenizer()), np.random.default_rng(5)
    pieces = ["a", "Wörd", "é", "7", "²", "\u0661", "中文", "“", "’s", "'s", "'ll", "_", ".", ",", "...", "-",
              "<", "[", "|>", "<|endoftext|>", " ", " ", " ", "  ", "\n", "\n", "\r\n", "\t", "\x0b", "\x0c",
              "\x00", "\x1c", "\x85", "\xa0", "\u1680", "\u2003", "\u2028", "\u3000", "\ufeff", "e\u0301",
              "\u0e01", "\u1e00", "😀", "\U0001e900"]
    for size in (1, 2, 3, 5, 12, 40):
        some = ["".join(rng.choice(pieces, rng.integers(0, size + 1))) for _ in range(3000)]
        expected = encoder._tokenizer.encode_batch(some, add_special_tokens=False)
        assert [x.tolist() for x in encoder.encode(some)] == [x.ids for x in expected]
    assert [x.tolist() for x in encoder.encode(["", ""])] == [[], []]


@pytest.mark.parametrize("name", ["word_bpe_49k.json"])
def test_token_files_of_another_tokenizer(spark, name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = spark.createDataFrame(rows(["Two  words here", "x y"]), SCHEMA)
    got = tokenize_documents(docs, path).orderBy("doc_id").collect()
    sizes = [len(Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids) + 1
             for t in ("Two  words here", "x y")]
    assert [r["n_tokens"] for r in got] == sizes


def test_url_rules(spark, empty):
    cases = {
        None: ("", "", None), "no scheme/en/": ("", "", None),
        "http://A.Example.NET/en/1?q=/de/": ("a.example.net", "/en/1", "example.net/en/"),
        "http://example.net/de/1": ("example.net", "/de/1", "net/"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/"),
        "https://example.com/de": ("example.com", "/de", None),
        "https://example.com/de/": ("example.com", "/de/", "example.com/de/"),
        "x://u.org/fr/a://b": ("u.org", "/fr/a://b", "org/fr/"), "http://net": ("net", "", None),
        "http://net#/": ("net", "", None), "://org/fr/": ("org", "/fr/", "org/fr/"),
    }
    pages = spark.createDataFrame([(i, u, "old", "old") for i, u in enumerate(cases)],
                                  "page_id long, url string, host string, rule string")
    got = {r["url"]: (r["host"], r["path"], r["rule"]) for r in judge_urls(pages, URL_RULES).collect()}
    assert got == cases


def test_longest_url_rule_by_brute_force():
    rng = random.Random(3)
    hosts, paths = ["a", "b.a", "c.b.a", "b", "a.b"], ["/", "/x", "/x/", "/x/y", "/xy/", ""]
    rules = [Rule(rng.choice(["allow", "block"]), h, p) for h in hosts for p in paths if rng.random() < 0.6]
    trie = RuleTrie(rules)
    for host in [*hosts, "d.c.b.a", "ba", "x.b"]:
        for path in [*paths, "/x/yz", "/xyz", "/q/x/"]:
            fits = [r for r in rules if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
            assert trie.find(host, path) == max(
                fits, default=None, key=lambda r: (len(r.name), len(r.host), r.verdict == "block"))
