"""Ratings against brute-force computations over the same rated games."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from seasonlab.plans import ratings
from seasonlab.sources.tables import League


@pytest.fixture(scope="module")
def games(spark, sf_odd):
    results = League.read(spark, sf_odd).results
    rows = ratings.rated_games(results).collect()
    return results, sorted(rows, key=lambda r: (r.year, r.game_id))


def _win(code):
    return code in (1, 4)


def test_elo_matches_a_plain_loop(spark, games):
    results, rows = games
    want, count = {}, defaultdict(int)
    rating = defaultdict(lambda: 1500.0)
    year = None
    for g in rows:
        if g.year != year:
            year, rating = g.year, defaultdict(lambda: 1500.0)
        ra, rb = rating[g.a_team], rating[g.b_team]
        ea = 1 / (1 + 10 ** ((rb - ra) / 400))
        sa = 1.0 if _win(g.a_code) else 0.0 if _win(g.b_code) else 0.5
        rating[g.a_team], rating[g.b_team] = ra + 20 * (sa - ea), rb + 20 * ((1 - sa) - (1 - ea))
        for t in (g.a_team, g.b_team):
            count[(t, g.year)] += 1
            want[(t, g.year)] = rating[t]
    got = {(r.team_id, r.year): r for r in ratings.elo_ratings(results).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k].rating == pytest.approx(v, abs=1e-9) and got[k].games == count[k]
    per_year = defaultdict(list)
    for (t, y), r in got.items():
        per_year[y].append(r.rating)
    for y, vals in per_year.items():
        assert sum(vals) == pytest.approx(1500 * len(vals), abs=1e-6)


def test_elo_pregame_accuracy_matches_a_plain_loop(spark, games):
    results, rows = games
    per_year = defaultdict(lambda: [0, 0, 0, 0.0])
    rating, year = defaultdict(lambda: 1500.0), None
    for g in rows:
        if g.year != year:
            year, rating = g.year, defaultdict(lambda: 1500.0)
        ra, rb = rating[g.a_team], rating[g.b_team]
        ea = 1 / (1 + 10 ** ((rb - ra) / 400))
        sa = 1.0 if _win(g.a_code) else 0.0 if _win(g.b_code) else 0.5
        acc = per_year[g.year]
        acc[0] += 1
        if ra != rb and sa != 0.5:
            acc[1] += 1
            acc[2] += (sa == 1.0) if ra > rb else (sa == 0.0)
            acc[3] += ea if ra > rb else 1 - ea
        rating[g.a_team], rating[g.b_team] = ra + 20 * (sa - ea), rb + 20 * ((1 - sa) - (1 - ea))
    got = {r.year: r for r in ratings.elo_pregame_accuracy(results).collect()}
    assert set(got) == set(per_year)
    for y, (n, fav, won, expected) in per_year.items():
        r = got[y]
        assert (r.games, r.favourite_games, r.favourite_wins) == (n, fav, won)
        if fav:
            assert r.favourite_win_share == pytest.approx(won / fav)
            assert r.expected_share == pytest.approx(expected / fav)
            assert 0.5 < r.expected_share < 1.0
        else:
            assert r.favourite_win_share is None and r.expected_share is None


def _decided(rows):
    return [g for g in rows if _win(g.a_code) + _win(g.b_code) == 1]


def test_colley_solves_the_system(spark, games):
    results, rows = games
    got = {(r.team_id, r.year): r for r in ratings.colley_ratings(results).collect()}
    by_year = defaultdict(list)
    for g in _decided(rows):
        by_year[g.year].append(g)
    assert by_year
    for year, gs in by_year.items():
        teams = sorted({t for g in gs for t in (g.a_team, g.b_team)})
        pos = {t: i for i, t in enumerate(teams)}
        a = np.diag(np.full(len(teams), 2.0))
        b = np.ones(len(teams))
        for g in gs:
            i, j = pos[g.a_team], pos[g.b_team]
            a[i, i] += 1
            a[j, j] += 1
            a[i, j] -= 1
            a[j, i] -= 1
            win, lose = (i, j) if _win(g.a_code) else (j, i)
            b[win] += 0.5
            b[lose] -= 0.5
        want = np.linalg.solve(a, b)
        vals = [got[(t, year)].rating for t in teams]
        assert np.allclose(vals, want, atol=1e-8)
        assert np.mean(vals) == pytest.approx(0.5, abs=1e-8)


def test_win_graph_rank_is_the_stationary_vector(spark, games):
    results, rows = games
    got = {(r.team_id, r.year): r.score for r in ratings.win_graph_rank(results).collect()}
    by_year = defaultdict(list)
    for g in _decided(rows):
        by_year[g.year].append(g)
    for year, gs in by_year.items():
        teams = sorted({t for g in gs for t in (g.a_team, g.b_team)})
        pos = {t: i for i, t in enumerate(teams)}
        n = len(teams)
        m = np.zeros((n, n))
        for g in gs:
            winner, loser = (g.a_team, g.b_team) if _win(g.a_code) else (g.b_team, g.a_team)
            m[pos[loser], pos[winner]] += 1
        out = m.sum(axis=1)
        p = np.where(out[:, None] > 0, m / np.maximum(out[:, None], 1), 1.0 / n)
        google = 0.85 * p + 0.15 / n
        s = np.full(n, 1 / n)
        for _ in range(5000):
            s = s @ google
        vals = np.array([got[(t, year)] for t in teams])
        assert vals.sum() == pytest.approx(1.0) and (vals > 0).all()
        assert np.allclose(vals, s, rtol=1e-4)


def test_rounds_find_stored_pairs_where_they_lie(spark):
    pairs = spark.createDataFrame([(2020 + i % 2, i % 7, i % 5, 2) for i in range(40)], "year int, team long, other long, games long")
    stored = ratings._by_team(pairs)
    assert sorted(stored.collect()) == sorted(pairs.collect())
    plan = stored.groupBy("year", "team").sum("games")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("InMemoryTableScan")[0]
    stored.unpersist()
