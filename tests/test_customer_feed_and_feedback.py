"""The stored customer history under late, repeated and interrupted batches; complaint
terms by brute force.  All changes and comments are made up for the tests."""

from __future__ import annotations

import collections
import datetime as dt
import random
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import pytest

from starledger.operators.scd import customer_history
from starledger.plans.feedback import feature_complaint_terms
from starledger.sources.schemas import RAW_SCHEMAS
from starledger.streaming import customer_feed as feed


def change(update_id, customer, name, day, tier="Gold"):
    return (update_id, customer, name, "B2C", None, None, "DE", "EU", "Ulm", None, tier,
            None if day is None else dt.datetime(2024, 1, day))


@pytest.fixture
def store(spark, tmp_path):
    customers = [(*change(0, i, f"n{i}", None)[1:11], start, start)
                 for i, start in ((1, dt.datetime(2024, 1, 2)), (2, None), (3, dt.datetime(2024, 1, 1)))]
    current = spark.createDataFrame(customers, RAW_SCHEMAS["dim_customer"])
    feed.start_history(current, str(tmp_path / "store"))
    return current, str(tmp_path / "store")


def updates(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["customer_updates"])


def assert_is_full_rebuild(spark, current, location, changes):
    got = feed.stored_history(spark, location)
    want = customer_history(current, updates(spark, changes))
    assert sorted(map(repr, got.select(want.columns).collect())) == sorted(map(repr, want.collect()))


def test_history_equals_a_full_rebuild_after_every_batch(spark, store):
    current, location = store
    rng = random.Random(8)
    changes = [change(i, rng.randint(1, 6), rng.choice("ab"), rng.randint(1, 9), rng.choice(["Gold", None]))
               for i in range(60)]
    for batch in range(4):
        # a fifth of each batch was delivered before
        feed.apply_changes(spark, location, updates(spark, changes[batch * 15:(batch + 1) * 15] + changes[:3]), batch)
        assert_is_full_rebuild(spark, current, location, changes[:(batch + 1) * 15])


def test_a_late_change_brings_an_earlier_one_to_count(spark, store):
    current, location = store
    feed.apply_changes(spark, location, updates(spark, [change(1, 3, "n3", 9)]), 0)
    assert feed.changed_histories(spark, location).count() == 0
    feed.apply_changes(spark, location, updates(spark, [change(2, 3, "new", 5)]), 1)
    assert [tuple(r) for r in feed.changed_histories(spark, location).collect()] == [
        (1, 3, 1, 3, dt.datetime(2024, 1, 9))]


def test_batches_applied_again_or_after_a_stop(spark, store, monkeypatch):
    current, location = store
    first, second = [change(1, 1, "x", 5), change(2, 7, "y", 5)], [change(3, 1, "z", 4)]
    feed.apply_changes(spark, location, updates(spark, first), 0)
    feed.apply_changes(spark, location, updates(spark, first), 0)
    feed.apply_changes(spark, location, updates(spark, first), 1)
    assert {r["batch"] for r in feed.changed_histories(spark, location).collect()} == {0}

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(feed, "with_versions", stop)
        feed.apply_changes(spark, location, updates(spark, second), 2)
    assert_is_full_rebuild(spark, current, location, first)
    feed.apply_changes(spark, location, updates(spark, second), 2)
    assert_is_full_rebuild(spark, current, location, first + second)


WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0     　"
COMMENTS = ["Crash　crash, (CRASH)", "slow\xa0slow und träge!", "ét̃é ... --- 😀", "बहुत धीमा है", "x" * 3000,
            "it's​bad", "good tool\x85", "“träge”", "", "  ", "12% слабо", None, "crash good"]


def words_by_definition(comment):
    for c in WHITE_SPACE:
        comment = comment.replace(c, " ")
    out = set()
    for piece in comment.lower().split(" "):
        kept = [i for i, c in enumerate(piece) if unicodedata.category(c)[0] in "LNM"]
        word = piece[kept[0]:kept[-1] + 1] if kept else ""
        if any(unicodedata.category(c)[0] in "LN" for c in word):
            out.add(word)
    return out


def percent(part, whole):
    return (Decimal(100 * part) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_complaint_terms(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([1, 2, 3, None]), rng.randint(1, 5), rng.choice(COMMENTS)) for i in range(400)]
    rows += [(1000, 9, 1, "only low comments"), (1001, 8, 5, "only others")]
    got = feature_complaint_terms(spark.createDataFrame(rows, "feedback_id long, feature_id int, rating int, "
                                                        "comment string")).collect()
    want = []
    for feature in (1, 2, 3):
        own = [(r[2] <= 2, words_by_definition(r[3])) for r in rows if r[1] == feature and r[3] is not None]
        low = collections.Counter(w for is_low, words in own if is_low for w in words)
        other = collections.Counter(w for is_low, words in own if not is_low for w in words)
        n_low = sum(is_low for is_low, _ in own)
        n_other = len(own) - n_low
        lead = {w: low[w] * n_other - other[w] * n_low for w in low}
        best = sorted((w for w in lead if lead[w] > 0), key=lambda w: (-lead[w], w))[:10]
        want += [(feature, rank, w, low[w], percent(low[w], n_low), percent(other[w], n_other))
                 for rank, w in enumerate(best, 1)]
    assert len(want) > 10 and sorted(map(tuple, got)) == want
