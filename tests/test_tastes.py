"""Liked pairs, recommendations, rating effects and predictions against plain versions."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from helpers import fixture_ratings
from reelstat.operators import core, effects, privacy
from reelstat.plans import queries
from reelstat.sources.tables import load_tables


def current(ratings):
    best = {}
    for r in ratings:
        if None not in (r.movie_id, r.rating, r.ts):
            best[r.user_id, r.movie_id] = max(best.get((r.user_id, r.movie_id), (r.ts, r.rating)), (r.ts, r.rating))
    return best


def plain_pairs(best, least_users):
    liked = defaultdict(set)
    for (user, movie), (_, rating) in best.items():
        if rating >= 3.5:
            liked[user].add(movie)
    fans = Counter(m for own in liked.values() for m in own)
    both = Counter(p for own in liked.values() for p in combinations(sorted(own), 2))
    return liked, {(a, b, n, fans[a], fans[b], n / (fans[a] + fans[b] - n)) for (a, b), n in both.items() if n >= least_users}


def test_rounds_read_the_packed_cells(spark, sf0001, monkeypatch):
    rounds, stored = [], effects.stored
    monkeypatch.setattr(effects, "stored", lambda rows, name: (name == "effect-round" and rounds.append(rows)) or stored(rows, name))
    effects.rating_effects(load_tables(spark, sf0001)["ratings"])
    assert len(rounds) > 2
    assert not any("effect-cells" in path for rows in rounds[1:] for path in rows.inputFiles())


def test_unfinished_effects_raise(spark, sf0001):
    with pytest.raises(RuntimeError, match="not settled"):
        effects.rating_effects(load_tables(spark, sf0001)["ratings"], max_rounds=1)


def test_held_out_ratings_have_no_influence(spark, sf0001):
    rows = load_tables(spark, sf0001)["ratings"].collect()
    last = {(r.user_id, r.movie_id) for r in effects.hold_out_last(spark.createDataFrame(rows))[1].collect()}
    # Other values for the held-out pairs, older rows of them included.
    changed = [r if (r.user_id, r.movie_id) not in last or r.rating is None else (*r[:2], 6.0 - r.rating, *r[3:]) for r in rows]
    before, after = ({r.user_id: (r.movie_id, r.predicted, r.baseline) for r in effects.predict_last(fixture_ratings(spark, x)).collect()} for x in (rows, changed))
    for user, (movie, predicted, baseline) in after.items():
        assert before[user] == (movie, pytest.approx(predicted, abs=1e-7), pytest.approx(baseline, abs=1e-9))


def test_core_ratings(spark, sf0001):
    ratings = load_tables(spark, sf0001)["ratings"]
    want = current(ratings.collect())
    while True:
        users, movies = (Counter(pair[k] for pair in want) for k in (0, 1))
        kept = {(u, m): x for (u, m), x in want.items() if users[u] >= 10 and movies[m] >= 10}
        if len(kept) == len(want):
            break
        want = kept
    got = core.core_ratings(ratings)
    assert want and {(r.user_id, r.movie_id): (r.ts, r.rating) for r in got.collect()} == want
    assert core.core_ratings(got).count() == len(want)


def test_sittings_cover_all_ratings(spark, sf0001, scratch_dir):
    report = queries.rating_session_report(spark, sf0001, scratch_dir).orderBy("position").collect()
    sat = spark.read.parquet(f"{scratch_dir}/sittings").collect()
    assert report[0].n_ratings == len(sat)
    assert [r.n_ratings for r in report] == [sum(s.n_ratings >= r.position for s in sat) for r in report]


def test_privacy_risk(spark):
    month = 31 * 86_400  # seconds; a later multiple lies in another month
    held = {1: "ab", 2: "bc", 3: "ac", 4: "abd", 5: "e", 6: "e", 7: "ef", 8: "ef", 9: "ce", 10: ""}
    rows = [(user, ord(c), 4.0, month) for user, own in held.items() for c in own]
    rows += [(1, ord("a"), 4.0, month + 60), (10, None, 4.0, month), (10, 97, None, month), (10, 97, 4.0, None)]
    log = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")
    got = {r.user_id: (r.n_facts, r.n_unique, r.facts_needed) for r in privacy.privacy_risk(log).collect()}
    # Users 1 and 4 both hold a and b; 2, 3 and 9 each hold a pair of their own.
    assert got == {1: (2, 0, None), 2: (2, 0, 2), 3: (2, 0, 2), 4: (3, 1, 1), 5: (1, 0, None), 6: (1, 0, None), 7: (2, 0, None), 8: (2, 0, None), 9: (2, 0, 2)}
    assert privacy.privacy_risk(log.limit(0)).count() == 0


def test_privacy_report_tables(spark, sf0001, scratch_dir):
    users = queries.privacy_risk_report(spark, sf0001, scratch_dir)
    counts = {r.facts_needed: r.n_users for r in spark.read.parquet(f"{scratch_dir}/users_by_facts_needed").collect()}
    assert counts == {r.facts_needed: r["count"] for r in users.groupBy("facts_needed").count().collect()}
