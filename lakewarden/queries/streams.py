"""Run the streaming jobs over several deliveries, restarting each job between deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions.structures import empty_string_array
from lakewarden.operators.dimension.as_of import Timeline
from lakewarden.operators.quality.orphans import distinct_keys
from lakewarden.queries.dataset import Dataset
from lakewarden.queries.replay import Replay
from lakewarden.sources.scratch import materialize
from lakewarden.streaming import masters, trips
from lakewarden.taxi.trips import DAY, ENRICHED_COLUMNS, RAW_COLUMNS
from lakewarden.taxi.zones import LOOKUP_COLUMNS, ZONE_DIMENSION


def stream_curate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route streamed trips to the curated and quarantine tables and return the union of both."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lake()
    replay = Replay.by_delivery_date(dataset["trips"])
    replay.stream(lambda source: trips.curate_trips(source, dataset["zones"], lake))

    def with_destination(destination: str, df: DataFrame) -> DataFrame:
        destination_col = F.lit(destination).alias("destination")
        return df.select(destination_col, *ENRICHED_COLUMNS, "failed_rules")

    curated_df = with_destination(
        "curated", lake.curated.read().withColumn("failed_rules", empty_string_array())
    )
    return curated_df.union(with_destination("quarantine", lake.quarantine.read()))


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass rate of streamed raw trips per pickup hour and vendor, including late data."""
    dataset = Dataset(spark, data_dir)
    sink = dataset.new_table()
    replay = Replay.by_delivery_date(dataset["trips"])
    replay.stream(lambda source: trips.monitor_pass_rates(source, sink))
    return sink.read()


def stream_orphan_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed trip counts and first/last pickups for zone IDs with no current version."""
    dataset = Dataset(spark, data_dir)
    sink = dataset.new_table()
    replay = Replay.by_delivery_date(dataset["trips"])
    current_ids_df = materialize(
        distinct_keys(dataset["zone_dim"].filter("is_current"), ZONE_DIMENSION.key)
    )
    replay.stream(lambda source: trips.monitor_orphans(source, current_ids_df, sink))
    return sink.read()


def stream_as_of_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals of streamed trips by the pickup zone's borough as of pickup time."""
    dataset = Dataset(spark, data_dir)
    sink = dataset.new_table()
    replay = Replay.by_delivery_date(dataset["trips"])
    timeline = Timeline(dataset["zone_dim"], ZONE_DIMENSION, ["borough"])
    replay.stream(lambda source: trips.maintain_borough_totals(source, timeline, sink))
    return sink.read()


def stream_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated valid trips, regardless of how late the duplicates arrive."""
    dataset = Dataset(spark, data_dir)
    sink = dataset.new_table(partition_by=DAY)
    replay = Replay.by_delivery_date(dataset["trips"])
    replay.stream(lambda source: trips.deduplicate_trips(source, sink))
    return sink.read().select(*RAW_COLUMNS).drop("delivery_date")


def stream_golden_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert zone records streamed in arbitrary order and return the resulting golden records."""
    dataset = Dataset(spark, data_dir)
    master_table = dataset.new_lake().master
    replay = Replay.in_any_order(dataset["zones"])
    replay.stream(lambda source: masters.maintain_golden_zones(source, master_table))
    return master_table.read().select("match_key", *LOOKUP_COLUMNS, "source_rows")


def stream_scd2_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and apply each pending run as its files arrive and return the SCD2 dimension."""
    dataset = Dataset(spark, data_dir)
    store = dataset.new_store("dimension", "headers", "changes")
    replay = Replay.by_run(dataset["zone_staging"])
    replay.stream(lambda source: masters.maintain_dimension(source, store))
    return store.dimension.read().drop(
        "created_at", "created_by", "approved_at", "approved_by", "change_reason"
    )
