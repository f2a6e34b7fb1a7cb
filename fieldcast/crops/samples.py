"""Sample preparation and train/test splits (stratified and temporal) for the yield classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from fieldcast.crops.revisions import OBSERVATION_KEY, REVISION_PRECEDENCE
from fieldcast.crops.yields import (
    CROP_KEY,
    ModellingRules,
    wide_crops,
    filter_known_yields,
)
from fieldcast.operators.ranking import get_top_k_per_group
from fieldcast.operators.splits import SEED, stratified_split
from fieldcast.sources.storage import stage


def _prepare_samples(wide: DataFrame, rules: ModellingRules) -> DataFrame:
    return (
        rules.apply(wide)
        .where(col("log_area").isNotNull())
        .drop("area_harvested", "yield_kg_ha", "production")
    )


def build_samples_and_rules(records: DataFrame) -> tuple[DataFrame, ModellingRules]:
    """Return the samples described in `build_yield_samples` and the fitted rules used to prepare them."""
    yields = stage(filter_known_yields(wide_crops(records)))
    rules = ModellingRules.fit(yields)
    return _prepare_samples(yields, rules), rules


def build_yield_samples(records: DataFrame) -> DataFrame:
    """Return modelling rows with a known harvested area, dropping columns that would leak the label."""
    return build_samples_and_rules(records)[0]


def build_release_samples(release: DataFrame, rules: ModellingRules) -> DataFrame:
    """Build samples from the latest revision per key in a release; rows without a yield get a null class."""
    latest_first = [desc(name) for name in REVISION_PRECEDENCE]
    latest = get_top_k_per_group(
        release.dropna(subset=list(OBSERVATION_KEY)), OBSERVATION_KEY, latest_first, 1
    )
    return _prepare_samples(
        wide_crops(latest.withColumnRenamed("revision_id", "row_id")), rules
    )


def with_random_split(samples: DataFrame, seed: int = SEED) -> DataFrame:
    """Hold out 20% of each class for testing and assign the rest to five cross-validation folds."""
    return stratified_split(samples, "yield_class", CROP_KEY, seed=seed)


def with_latest_year_holdout(samples: DataFrame) -> DataFrame:
    """Add an `is_train` flag that is true for every year except the latest."""
    latest_year = samples.agg(F.max("year")).first()[0]
    return samples.withColumn("is_train", col("year") < lit(latest_year))
