"""Rating analytics on Spark.

Composable DataFrame-in, DataFrame-out operators over a movie-rating log:
popularity and rating distributions, top-rated movies, correlation of
dispersion with popularity, yearly trends, early-rating cohorts, user
activity segments, kernel density, spline resampling, movie clustering,
principal-component projection and nearest neighbours, upload ingestion and
streaming maintenance of the same tables.
"""

__version__ = "0.1.0"
