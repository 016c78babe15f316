"""Score new and updated tracks with a saved hit model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.hits.examples import artist_features, with_track_features
from tonearm.hits.model import SCORE_COLUMNS, HitModel
from tonearm.lake import Lake
from tonearm.operators.joins import FactJoiner
from tonearm.operators.versions import all_not_null, latest
from tonearm.session import materialize
from tonearm.sources.files import Location
from tonearm.star import TRACKS, Star
from tonearm.streaming.gold import GoldJob, GoldSpec, ScdType

_TRACK_SCORES_SPEC = GoldSpec(
    "track_scores",
    (TRACKS.key,),
    TRACKS.sequence,
    ScdType.LATEST_ONLY,
    staging=TRACKS.name,
)


class TrackScoringJob(GoldJob):
    """Maintains the latest row and score for each track.

    A row with an unknown artist is stored with null scores. It acts as a tombstone, clearing the
    track's previous score and preventing a late-arriving older row from restoring it.
    """

    def __init__(self, lake: Lake, star: Star, model_folder: Location):
        super().__init__(lake, _TRACK_SCORES_SPEC)
        self._star = star
        self._model = HitModel.load(model_folder)

    def scores(self) -> DataFrame:
        """Return the current score for each track, excluding tracks with null scores."""
        return (
            self.table.read()
            .filter(all_not_null(*SCORE_COLUMNS))
            .select(TRACKS.key, TRACKS.sequence, *SCORE_COLUMNS)
        )

    def prepare(self, changes: DataFrame) -> DataFrame:
        tracks = latest(changes, [TRACKS.key], TRACKS.sequence).withColumn(
            "row", F.struct("*")
        )
        artists = artist_features(self._star).withColumn("known", F.lit(True))
        joined_df = FactJoiner.of(tracks).lookup(artists, "artist_id").rows
        scored_df = self._model.score(with_track_features(materialize(joined_df)))
        return scored_df.select(
            "row.*",
            *(F.when(scored_df.known, scored_df[c]).alias(c) for c in SCORE_COLUMNS)
        )
