"""Coordinated accounts, compared with brute force on small rows."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from cinemetrics import schemas
from cinemetrics.operators import coordination
from cinemetrics.operators.coordination import coordinated_raters


def groups_by_brute_force(rows, seconds, least_movies, least_share):
    rated = {}
    for user, movie, _, at in rows:
        rated.setdefault(user, {})
        if movie is not None and at is not None:
            rated[user].setdefault(movie, []).append(at)
    group, links = {u: {u} for u in rated}, dict.fromkeys(rated, 0)
    for a, b in combinations(rated, 2):
        met = sum(any(abs(s - t) <= seconds for s in rated[a][m] for t in rated[b][m])
                  for m in rated[a].keys() & rated[b].keys())
        if met >= least_movies and met >= least_share * min(len(rated[a]), len(rated[b])):
            links[a], links[b] = links[a] + 1, links[b] + 1
            joined = group[a] | group[b]
            for user in joined:
                group[user] = joined
    return sorted((u, min(group[u]), len(group[u]), links[u]) for u in rated)


@pytest.mark.parametrize("seed, least_movies, least_share", [(1, 5, 0.5), (2, 1, 0.0), (3, 3, 1.0)])
def test_groups_against_brute_force(spark, seed, least_movies, least_share):
    pick = random.Random(seed)
    rows = []
    for leader in range(12):
        # Made-up accounts: each follows a share of what its leader rated, some a little too late.
        plan = [(pick.randrange(30), pick.randrange(-40, 400)) for _ in range(pick.randint(3, 14))]
        for follower in range(pick.randint(1, 4)):
            rows += [(10 * leader + follower, movie, None, at + pick.choice([0, 0, 5, 10, 11, 25]))
                     for movie, at in plan if pick.random() < 0.8]
    # One account rated everything, often; odd rows never count.
    rows += [(999, movie, 3.0, at) for movie in range(30) for at in range(0, 400, 60)]
    rows += [*rows[:20], (500, None, 4.0, 5), (501, 3, 4.0, None)]
    expected = groups_by_brute_force(rows, 10, least_movies, least_share)
    got = coordinated_raters(spark.createDataFrame(rows, schemas.RATINGS), 10, least_movies, least_share)
    assert sorted(map(tuple, got.collect())) == expected
    assert any(size > 1 for _, _, size, _ in expected) and any(size == 1 for _, _, size, _ in expected)


def test_meetings_across_stretches_of_time(spark, monkeypatch):
    monkeypatch.setattr(coordination, "SLOTS", 1)
    test_groups_against_brute_force(spark, 4, 2, 0.3)


def test_ratings_without_company_are_not_written(spark, monkeypatch):
    written = []
    write = coordination.write_table
    monkeypatch.setattr(coordination, "write_table", lambda *args: written.append(write(*args)) or written[-1])
    # Made-up accounts that rate the same movies, each in an hour of its own.
    rows = [(user, movie, 4.0, 20_000 * user + movie) for user in range(20) for movie in range(10)]
    assert coordinated_raters(spark.createDataFrame(rows, schemas.RATINGS)).where("group_size = 1").count() == 20
    assert written and sum(table.count() for table in written) == 0


def test_no_ratings_give_no_groups(spark):
    assert coordinated_raters(spark.createDataFrame([], schemas.RATINGS)).count() == 0
