"""Entry points for validating and parsing late-arriving files from a directory of raw tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import FEED_LINES, TRANSACTION_DATA
from tillhouse.sources import deliveries
from tillhouse.sources.files import ManagedFolder
from tillhouse.sources.scratch import get_checkpoint_dir
from tillhouse.sources.tables import read_raw

log = logging.getLogger(__name__)


def read_feed(
    spark: SparkSession, data_dir: str, rejects_dir: str | None = None
) -> DataFrame:
    """Parse late-arriving sales lines into the raw schema and quarantine malformed ones.

    Malformed lines go to a new folder under ``rejects_dir`` (default: the checkpoint directory).
    """
    delivery = deliveries.parse_delivery(
        read_raw(spark, data_dir, FEED_LINES), TRANSACTION_DATA
    )
    rejects_folder = ManagedFolder(
        spark, rejects_dir or get_checkpoint_dir(spark), "malformed-lines"
    )
    delivery.malformed.write.parquet(rejects_folder.path, mode="append")
    log.info("malformed sales lines are in %s", rejects_folder.path)
    return delivery.records


def validate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header, byte-order mark, line endings and malformed lines per delivered file."""
    return deliveries.validate_feed_files(read_raw(spark, data_dir, FEED_LINES))
