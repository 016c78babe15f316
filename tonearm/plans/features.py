"""Training data and feature engineering jobs for hit prediction."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.hits.drift import feature_drift
from tonearm.hits.evaluation import classification_report, majority_baseline
from tonearm.hits.examples import (
    CATEGORICAL_FEATURES,
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    TRAINING_COLUMNS,
    build_track_catalogue,
    class_balance,
    labelled_examples,
    labelled_version_pairs,
    streams_per_track,
    with_total_streams,
    with_track_features,
)
from tonearm.hits.experiment import split_examples
from tonearm.hits.model import SEED
from tonearm.hits.preparation import FeaturePreprocessor
from tonearm.operators.sampling import capped_sample
from tonearm.plans.replay import Replay
from tonearm.plans.sql import (
    CURRENT_ARTISTS,
    CURRENT_PLAYS,
    CURRENT_TRACKS,
    history_rows,
)
from tonearm.star import ARTISTS, TRACKS, FeedStar


def track_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per track ID, including unknown tracks. Corrected plays count once."""
    return streams_per_track(FeedStar.in_folder(spark, data_dir))


TRACK_POPULARITY_SQL = f"""
SELECT track_id, count(*) AS total_streams FROM {CURRENT_PLAYS} GROUP BY track_id
"""

_LABELLED_TRACKS_SQL = f"""
SELECT *, (total_streams > median(total_streams) OVER ())::INT AS is_hit
FROM (
    SELECT track_id, coalesce(duration_sec, 0) AS duration_sec, release_date, genre,
        country AS artist_country, coalesce(total_streams, 0) AS total_streams,
        year(release_date)::INT AS release_year
    FROM {{tracks}} t JOIN {{artists}} a USING (artist_id)
    LEFT JOIN ({TRACK_POPULARITY_SQL}) USING (track_id)
)
"""


def hit_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metadata, play count and an above-median hit label per track with a known artist."""
    return labelled_examples(FeedStar.in_folder(spark, data_dir)).select(
        *TRAINING_COLUMNS
    )


HIT_TRAINING_TABLE_SQL = _LABELLED_TRACKS_SQL.format(
    tracks=CURRENT_TRACKS, artists=CURRENT_ARTISTS
)


def hit_features_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table by joining every track version to every version of its artist."""
    return labelled_version_pairs(FeedStar.in_folder(spark, data_dir)).select(
        *TRAINING_COLUMNS
    )


HIT_FEATURES_ALL_VERSIONS_SQL = _LABELLED_TRACKS_SQL.format(
    tracks=history_rows(TRACKS), artists=history_rows(ARTISTS)
)


def hit_label_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label hits using an approximate median, whose memory use is independent of catalogue size."""
    examples_df = labelled_examples(
        FeedStar.in_folder(spark, data_dir), approximate=True
    )
    return examples_df.select("track_id", "total_streams", "threshold", LABEL)


def hit_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the play count threshold for hits and the number of tracks in each class."""
    return class_balance(labelled_examples(FeedStar.in_folder(spark, data_dir)))


HIT_CLASS_BALANCE_SQL = f"""
WITH examples AS ({HIT_TRAINING_TABLE_SQL})
SELECT is_hit, count(*) AS tracks, count(*) / (SELECT count(*) FROM examples) AS share,
    (SELECT median(total_streams) FROM examples) AS threshold,
    row_number() OVER (ORDER BY count(*) DESC, is_hit)::INT AS rank_no
FROM examples GROUP BY is_hit
"""


def hit_capped_sample(
    spark: SparkSession, data_dir: str, size: int = 100_000
) -> DataFrame:
    """Return a deterministic, unbiased sample of up to ``size`` examples for local exploration."""
    star = FeedStar.in_folder(spark, data_dir)
    sample_df = capped_sample(build_track_catalogue(star), "track_id", size, SEED)
    return with_total_streams(sample_df, star).select(
        "track_id", *FEATURES, "total_streams"
    )


def hit_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign examples to a deterministic 80/20 train/test split, stratified by label."""
    examples_df = split_examples(FeedStar.in_folder(spark, data_dir))
    return examples_df.select("track_id", LABEL, "split_name")


def _kept(replay: Replay, preprocessor: FeaturePreprocessor) -> FeaturePreprocessor:
    """Save ``preprocessor`` to the lake and reload it as a downstream job would."""
    model_dir = replay.lake.models("preparation")
    preprocessor.save(model_dir)
    return FeaturePreprocessor.load(model_dir)


def hit_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise duration and release year to zero mean and unit variance."""
    replay = Replay(spark, data_dir)
    examples_df = build_track_catalogue(replay.feeds)
    preprocessor = _kept(
        replay, FeaturePreprocessor.fit(examples_df, numeric=NUMERIC_FEATURES)
    )
    return examples_df.select(
        "track_id",
        *NUMERIC_FEATURES,
        preprocessor.scaled("duration_sec").alias("duration_scaled"),
        preprocessor.scaled("release_year").alias("year_scaled"),
    )


_SCALED_SQL = (
    "({0} - avg({0}) OVER ()) / coalesce(nullif(stddev_pop({0}) OVER (), 0), 1)"
)
HIT_SCALED_FEATURES_SQL = f"""
SELECT track_id, duration_sec, release_year,
    {_SCALED_SQL.format("duration_sec")} AS duration_scaled,
    {_SCALED_SQL.format("release_year")} AS year_scaled
FROM ({HIT_TRAINING_TABLE_SQL})
"""


def hit_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode candidate genres and countries; values not in the catalogue are all zeros."""
    replay = Replay(spark, data_dir)
    fitted = FeaturePreprocessor.fit(
        build_track_catalogue(replay.feeds), categorical=CATEGORICAL_FEATURES
    )
    preprocessor = _kept(replay, fitted)
    return preprocessor.indexed(replay.table("candidate_tracks")).select(
        "track_id",
        preprocessor.one_hot("genre").alias("genre_vector"),
        preprocessor.one_hot("artist_country").alias("country_vector"),
    )


_CATEGORIES_SQL = "(SELECT coalesce(list({0} ORDER BY {0} NULLS LAST), []) FROM (SELECT DISTINCT {0} FROM known))"
HIT_ONE_HOT_SQL = f"""
WITH known AS ({HIT_TRAINING_TABLE_SQL})
SELECT track_id,
    [(value IS NOT DISTINCT FROM genre)::INT FOR value IN genres] AS genre_vector,
    [(value IS NOT DISTINCT FROM artist_country)::INT FOR value IN countries] AS country_vector
FROM (
    SELECT *, {_CATEGORIES_SQL.format("genre")} AS genres,
        {_CATEGORIES_SQL.format("artist_country")} AS countries
    FROM candidate_tracks
)
"""


def hit_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the training catalogue and the candidate tracks."""
    catalogue_df = build_track_catalogue(FeedStar.in_folder(spark, data_dir))
    candidates_df = with_track_features(
        spark.read.parquet(f"{data_dir}/candidate_tracks.parquet")
    )
    return feature_drift(catalogue_df, candidates_df)


HIT_FEATURE_DRIFT_SQL = " UNION ALL ".join(
    f"""(
    WITH bins AS (
        SELECT count(*) FILTER (NOT is_new) AS k, count(*) FILTER (is_new) AS n
        FROM (
            SELECT {bin_expr} AS bin, false AS is_new FROM ({HIT_TRAINING_TABLE_SQL})
            UNION ALL SELECT {bin_expr}, true FROM candidate_tracks
        )
        GROUP BY bin
    )
    SELECT '{feature}' AS feature, sum(k)::BIGINT AS known_tracks, sum(n)::BIGINT AS new_tracks,
        sum(if(k = 0, n, 0))::BIGINT AS unseen_tracks, sum((q - p) * ln(q / p)) AS stability_index
    FROM (
        SELECT *, (k + 0.5) / sum(k + 0.5) OVER () AS p, (n + 0.5) / sum(n + 0.5) OVER () AS q
        FROM bins
    )
    HAVING count(*) > 0
    )"""
    for feature, bin_expr in (
        ("duration_sec", "floor(coalesce(duration_sec, 0) / 30)"),
        ("release_year", "floor(year(release_date) / 5)"),
        ("genre", "genre"),
        ("artist_country", "artist_country"),
    )
)


def hit_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline hit classifier that predicts the majority class of each genre."""
    predictions_df = majority_baseline(
        labelled_examples(FeedStar.in_folder(spark, data_dir)), "genre"
    )
    return classification_report(predictions_df, LABEL, "prediction", weight="examples")


HIT_CLASSIFICATION_REPORT_SQL = f"""
WITH guesses AS (
    SELECT is_hit, (avg(is_hit) OVER (PARTITION BY genre) > 0.5)::INT AS guess
    FROM ({HIT_TRAINING_TABLE_SQL})
),
classes AS (
    SELECT class,
        (SELECT coalesce(avg((is_hit = guess)::INT), 0) FROM guesses WHERE guess = class) AS p,
        (SELECT coalesce(avg((is_hit = guess)::INT), 0) FROM guesses WHERE is_hit = class) AS r,
        (SELECT count(*) FROM guesses WHERE is_hit = class) AS n
    FROM (SELECT is_hit AS class FROM guesses UNION SELECT guess FROM guesses)
),
scores AS (SELECT *, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f FROM classes)
SELECT *, (SELECT avg((is_hit = guess)::INT) FROM guesses) AS accuracy
FROM (
    SELECT class::VARCHAR AS report_row, p AS "precision", r AS recall, f AS f1, n AS support
    FROM scores
    UNION ALL
    SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM scores
    UNION ALL
    SELECT 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
        sum(n)::BIGINT
    FROM scores
)
WHERE support IS NOT NULL
"""
