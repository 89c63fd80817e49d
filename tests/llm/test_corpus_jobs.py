"""The corpus pipeline and the jobs over a folder of tables, on texts made up for the tests."""

import hashlib
import random

import pytest

import corpus_pipeline
from starledger.llm import queries

WORDS = {"en": "the of and house water people three which many with from letter found city where light".split(),
         "fr": "le les des maison eau peuple trois dont plusieurs avec depuis lettre trouvé ville où lumière".split()}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "ly" if lang == "en" else "ment"])
                    for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with near copies, benchmark items, odd texts, and rows without ids or with repeated ones."""
    rng = random.Random(11)
    item = prose(rng, "en", 40)
    clean = [(i, prose(rng, lang, 120), lang, f"s{i % 3}", 1) for i, lang in enumerate(["en", "fr"] * 60)]
    copy = clean[0][1].split()
    copy[7] = "changed"
    rows = clean + [
        (500, " ".join(copy), "en", "s1", 1), (501, prose(rng, "en", 50) + " " + item, "en", "s1", 1),
        (502, None, "en", "s1", 1), (503, "", None, "s1", 1), (504, "12 + 34", None, "s1", 1),
        (None, prose(rng, "en", 90), "en", None, None), (None, prose(rng, "en", 90), "en", None, None), clean[3]]
    out = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(
        f"{out}/benchmark.parquet")
    return out, rows


def test_each_stage_takes_out_what_it_should(spark, folder):
    path, rows = folder
    docs = queries.table(spark, path, "documents")
    known = corpus_pipeline.keep_known_languages(spark, docs, path)
    assert known.columns == docs.columns
    assert {502, 503, 504}.isdisjoint(r["doc_id"] for r in known.collect()) and known.count() >= len(rows) - 6
    once = corpus_pipeline.drop_near_duplicates(spark, docs, path)
    ids = [r["doc_id"] for r in once.collect()]
    assert once.columns == docs.columns and len(ids) == len(rows) - 2
    assert len({0, 500} & set(ids)) == 1 and ids.count(3) == 1 and ids.count(None) == 2
    clean = corpus_pipeline.drop_benchmark_items(spark, docs, path)
    assert clean.columns == docs.columns and clean.count() == len(rows) - 1
    assert clean.where("doc_id = 501").count() == 0


def test_the_pipeline_ends_in_token_files(spark, folder):
    path, rows = folder
    index = corpus_pipeline.run(spark, path).collect()
    assert 0.5 * len(rows) < len(index) < 2 * len(rows)
    assert {500, 501, 502, 503, 504} & {r["doc_id"] for r in index} <= {500}
    starts = sorted((r["start"], r["n_tokens"]) for r in index)
    assert all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:]))


def removed_by_definition(texts, length, earlier):
    """Whether each byte (or word) of a text is in a window that also starts elsewhere (or earlier)."""
    places = {}
    for i, text in enumerate(texts):
        for at in range(len(text) - length + 1):
            places.setdefault(tuple(text[at:at + length]), []).append(i)
    kept = []
    for i, text in enumerate(texts):
        gone = [False] * len(text)
        for at in range(len(text) - length + 1):
            found = places[tuple(text[at:at + length])]
            if (found[0] < i) if earlier else len(found) > 1:
                gone[at:at + length] = [True] * length
        kept.append([x for x, out in zip(text, gone) if not out])
    return kept


def test_repeat_removal_of_documents_delivered_twice(spark, tmp_path):
    rng = random.Random(2)
    passage = prose(rng, "en", 80)
    texts = [prose(rng, "en", rng.randint(0, 80)) + " " + passage * (i % 3 == 0) for i in range(30)] + [None]
    rows = [(i, t, "en", "s", 1) for i, t in enumerate(texts)]
    for name, table in (("once", rows), ("twice", rows + rows)):
        spark.createDataFrame(table, SCHEMA).write.parquet(f"{tmp_path}/{name}/documents.parquet")
    once = {r["doc_id"]: r for r in queries.repeated_strings(spark, f"{tmp_path}/once").collect()}
    want = removed_by_definition([(t or "").encode() for t in texts], 400, earlier=False)
    assert [once[i]["kept_sha256"] for i in range(31)] == [hashlib.sha256(bytes(x)).hexdigest() for x in want]
    words = removed_by_definition([(t or "").split() for t in texts], 50, earlier=True)
    once = {r["doc_id"]: r for r in queries.repeated_passages(spark, f"{tmp_path}/once").collect()}
    assert [once[i]["kept_sha256"] for i in range(31)] == [
        hashlib.sha256(" ".join(x).encode()).hexdigest() for x in words]
    twice = queries.repeated_strings(spark, f"{tmp_path}/twice").collect()
    assert len(twice) == 62 and all(r["n_removed"] == r["n_bytes"] for r in twice if r["n_bytes"] >= 400)
    twice = queries.repeated_passages(spark, f"{tmp_path}/twice").collect()
    assert len(twice) == 62 and all(r["kept_sha256"] == once[r["doc_id"]]["kept_sha256"] for r in twice)
