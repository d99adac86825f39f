"""Score the message stream with a saved forest model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aerocohort.functions.geo import COORDINATE_COLUMNS
from aerocohort.models.place_forests import PROFILE_COLUMNS, SpatialForests
from aerocohort.operators.cleaning import preprocess
from aerocohort.operators.feed import get_valid_messages
from aerocohort.operators.joins import LookupTable
from aerocohort.operators.windows import SET_COLUMN
from aerocohort.settings import DEFAULTS, FilterSettings
from aerocohort.sources.stored import BatchTable
from aerocohort.streaming.base import StreamingTable, Sinks, deduplicate_stream

SCORED_SCHEMA = "message_id bigint, x double, y double, value double, place_level double, prediction double"


class ModelScoring(StreamingTable):
    """Scores each cleaned message from its location and station profile, using one set's forest.

    Nothing is fitted on the stream: encodings, axes and location features come from the model.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: SpatialForests,
        filters: FilterSettings = DEFAULTS.filters,
        set_number: int = 0,
    ) -> None:
        super().__init__(spark, folder)
        self.model = model
        self.filters = filters
        self.set_number = set_number
        self.places = LookupTable.store(model.known_places(set_number))
        self.scored = BatchTable(spark, f"{folder}/scored")

    def changes(self, messages: DataFrame) -> DataFrame:
        clean_df = preprocess(get_valid_messages(messages), self.filters)
        return deduplicate_stream(
            clean_df.select("message_id", "value", *PROFILE_COLUMNS), "message_id"
        )

    def sinks(self) -> Sinks:
        return {self.scored: self._score}

    def read(self) -> DataFrame:
        return self.scored.read()

    def _score(self, batch: DataFrame) -> DataFrame:
        features = self.places.narrowed_to(batch, COORDINATE_COLUMNS).attach(
            batch, COORDINATE_COLUMNS
        )
        scored = self.model.predict(
            features.withColumn(SET_COLUMN, lit(self.set_number))
        )
        return scored.select(
            "message_id", *COORDINATE_COLUMNS, "value", "place_level", "prediction"
        )
