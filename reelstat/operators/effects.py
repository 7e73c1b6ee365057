"""How good movies are and how lenient users are, told apart by one least-squares fit.

A rating is read as ``mean + movie effect + user effect``. The penalised
normal equations link every movie with every user who rated it. Users are
eliminated, and the equations that remain, one per movie, are solved by
conjugate gradients: a round sends the movies' values to their users and the
users' sums back, in one pass over blocks of users (see
:mod:`reelstat.operators.blocks`). Only a few scalars per round reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.shipping import ship_package
from reelstat.operators.blocks import Cells, products, user_blocks
from reelstat.operators.profiles import latest_ratings
from reelstat.session import stored


@dataclass
class Effects:
    """The fit: mean rating, ``movies`` (``movie_id, effect, n, total``) and ``users`` (``user_id, effect``)."""

    mean: float
    movies: DataFrame
    users: DataFrame


def rating_effects(ratings: DataFrame, penalty: float = 5.0, tolerance: float = 1e-8, max_rounds: int = 500) -> Effects | None:
    """Fit effects that minimise the squared errors plus ``penalty`` times all squared effects.

    Every row of ``ratings`` (``user_id, movie_id, rating``) without a null
    counts. Rounds end when the residual has shrunk to ``tolerance`` of the first
    one; the fit raises if ``max_rounds`` don't suffice. No rows: None.
    """
    rows = ratings.select("user_id", "movie_id", "rating").dropna()
    cells = stored(rows.groupBy("user_id", "movie_id").agg(F.count("*").alias("n"), F.sum("rating").alias("total")), "effect-cells")
    n_rows, total = cells.agg(F.sum("n"), F.sum("total")).first()
    if not n_rows:
        return None
    mean = total / n_rows
    surplus = (F.col("total") - F.col("n") * mean).alias("surplus")
    users = cells.groupBy("user_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    users = stored(users.select("user_id", (F.col("n") + penalty).alias("weight"), surplus), "effect-users")
    movies = stored(cells.groupBy("movie_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total")), "effect-movies")

    def there_and_back(cells: Cells, p: np.ndarray) -> np.ndarray:
        """Sum over each movie's rows of what their users' rows add up to, divided by the users' weights."""
        sums = np.bincount(cells.user, cells.e * p[cells.row, 0]) / (np.bincount(cells.user, cells.e) + penalty)
        return cells.per_movie(sums[:, None])

    ship_package()
    blocks = user_blocks(cells.select("movie_id", "user_id", F.col("n").cast("double").alias("e")))
    known = cells.join(users.select("user_id", (F.col("surplus") / F.col("weight")).alias("v")), "user_id").groupBy("movie_id").agg(F.sum(F.col("n") * F.col("v")).alias("sum"))
    start = movies.select("movie_id", (F.col("n") + penalty).alias("weight"), surplus).join(known, "movie_id")
    r = F.col("surplus") - F.col("sum")
    state = stored(start.select("movie_id", "weight", F.lit(0.0).alias("x"), r.alias("r"), (r / F.col("weight")).alias("p")), "effect-round")
    size = first = state.agg(F.sum(F.col("r") * F.col("r") / F.col("weight"))).first()[0]
    rounds = 0
    while size > tolerance**2 * first and size > 0:
        if rounds == max_rounds:
            raise RuntimeError(f"rating effects have not settled after {max_rounds} rounds: residual {math.sqrt(size / first):.1e}")
        back = products(blocks, state.select("movie_id", F.array("p").alias("p")), "p", there_and_back)
        q = F.col("weight") * F.col("p") - F.get("dots", F.lit(0))
        state = stored(state.join(back, "movie_id").select("movie_id", "weight", "x", "r", "p", q.alias("q")), "effect-round")
        # All sums are taken anew in each round, so that rounding errors don't build up.
        rr, rp, pq, rq, qq = state.agg(*[F.sum(F.expr(e)) for e in ("r * r / weight", "r * p", "p * q", "r * q / weight", "q * q / weight")]).first()
        step = rp / pq
        size = max(0.0, rr - 2 * step * rq + step * step * qq)
        r = F.col("r") - step * F.col("q")
        state = state.select("movie_id", "weight", (F.col("x") + step * F.col("p")).alias("x"), r.alias("r"), (r / F.col("weight") + size / rr * F.col("p")).alias("p"))
        rounds += 1
    state = stored(state.select("movie_id", F.col("x").alias("effect")), "movie-effects")
    sums = users.join(cells.join(state, "movie_id").groupBy("user_id").agg(F.sum(F.col("n") * F.col("effect")).alias("sum")), "user_id")
    return Effects(mean, state.join(movies, "movie_id"), sums.select("user_id", ((F.col("surplus") - F.col("sum")) / F.col("weight")).alias("effect")))


def adjusted_ratings(ratings: DataFrame, penalty: float = 5.0) -> DataFrame:
    """``movie_id, adjusted_rating, avg_rating, n_ratings``: what a movie would get from average users, beside its plain mean."""
    fit = rating_effects(ratings, penalty)
    if fit is None:
        return ratings.limit(0).select("movie_id", F.col("rating").alias("adjusted_rating"), F.col("rating").alias("avg_rating"), F.lit(0).cast("long").alias("n_ratings"))
    return fit.movies.select("movie_id", (F.lit(fit.mean) + F.col("effect")).alias("adjusted_rating"), (F.col("total") / F.col("n")).alias("avg_rating"), F.col("n").alias("n_ratings"))


def hold_out_last(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current ratings without each user's last one, and these last ones, of users with two or more.

    The last rating has the greatest time, then the greater movie id. Older
    rows about the same user and movie are in neither table.
    """
    current = stored(latest_ratings(ratings).drop("n_rows"), "current")
    last = current.groupBy("user_id").agg(F.max(F.struct("ts", "movie_id", "rating")).alias("last"), F.count("*").alias("n")).where("n > 1")
    held = stored(last.select("user_id", "last.movie_id", "last.rating"), "held-out")
    return current.join(held, ["user_id", "movie_id"], "left_anti").select("user_id", "movie_id", "rating"), held


def predict_last(ratings: DataFrame, penalty: float = 5.0) -> DataFrame:
    """``user_id, movie_id, rating, predicted, baseline`` for the held-out ratings of :func:`hold_out_last`.

    The prediction adds the movie's and the user's effect to the mean and stays
    within the ratings seen in training. Movies without training ratings have
    no effect. The baseline is the movie's mean training rating, or that of all.
    """
    known, held = hold_out_last(ratings)
    known = stored(known, "training")
    fit = rating_effects(known, penalty)
    if fit is None:
        return held.select("*", F.col("rating").alias("predicted"), F.col("rating").alias("baseline")).limit(0)
    low, high = known.agg(F.min("rating"), F.max("rating")).first()
    movies = fit.movies.select("movie_id", F.col("effect").alias("a"), (F.col("total") / F.col("n")).alias("mean"))
    rows = held.join(movies, "movie_id", "left").join(fit.users.select("user_id", F.col("effect").alias("b")), "user_id", "left")
    guess = F.lit(fit.mean) + F.coalesce("a", F.lit(0.0)) + F.coalesce("b", F.lit(0.0))
    return rows.select(
        "user_id", "movie_id", "rating", F.least(F.greatest(guess, F.lit(low)), F.lit(high)).alias("predicted"), F.coalesce("mean", F.lit(fit.mean)).alias("baseline")
    )
