"""Readers for headered CSV exports of the rating log and the catalogue."""

from __future__ import annotations

import os

from helpers import FIXTURE_MOVIES, FIXTURE_RATINGS
from reelstat.sources.tables import read_movies_csv, read_ratings_csv


def test_ratings_csv_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "ratings.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Columns in another order than usual, plus a made-up malformed line.
        f.write("rating,timestamp,userId,movieId\n")
        for u, m, r, t in FIXTURE_RATINGS:
            f.write(f"{r},{t},{u},{m}\n")
        f.write("four,12x,5, 10 \n")
    got = read_ratings_csv(spark, path).collect()
    assert len(got) == len(FIXTURE_RATINGS) + 1
    typed = sorted((r["user_id"], r["movie_id"], r["rating"], r["ts"]) for r in got[:-1])
    assert typed == sorted(FIXTURE_RATINGS)
    bad = got[-1]
    assert (bad["user_id"], bad["movie_id"], bad["rating"], bad["ts"]) == (5, 10, None, None)


def test_movies_csv_keeps_quoted_titles(spark, scratch_dir):
    path = os.path.join(scratch_dir, "movies.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("movieId,title,genres\n")
        for m, title, genres in FIXTURE_MOVIES:
            f.write(f'{m},"{title}",{genres}\n')
    got = sorted((r["movie_id"], r["title"], r["genres"]) for r in read_movies_csv(spark, path).collect())
    assert got == sorted(FIXTURE_MOVIES)
