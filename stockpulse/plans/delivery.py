"""Jobs on the delivery of request bodies to the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators import delivery, outbox
from stockpulse.plans import publish, storage
from stockpulse.sources import landed


def outbox_delivery_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whether each body was accepted; the others are published as table ``replay_outbox``."""
    bodies = landed.read_table(spark, root, "outbox_bodies")
    log = storage.materialize(
        delivery.delivery_log(bodies, landed.read_table(spark, root, "push_responses")), "delivery-log")
    storage.replace_table(spark, delivery.bodies_to_replay(bodies, log), "replay_outbox",
                          out or storage.tables_dir(spark, root))
    return log


def dashboard_state(spark: SparkSession, root: str) -> DataFrame:
    """What the dashboard shows after all pushes, partly failed runs included."""
    return delivery.dashboard_state(landed.read_table(spark, root, "outbox_bodies"),
                                    landed.read_table(spark, root, "push_responses"))


def delta_outbox(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The points whose newest value the dashboard doesn't show, and an outbox with only their records.

    Every run makes all history again, of which most points are shown already.
    """
    newest = delivery.newest_points(landed.read_table(spark, root, "outbox_bodies"))
    outdated = storage.materialize(delivery.outdated_points(newest, dashboard_state(spark, root)), "outdated-points")
    publish.write_outbox(spark, outbox.outbox_batches(delivery.records_to_send(outdated)),
                         folder or f"{storage.tables_dir(spark, root)}/delta_outbox")
    return outdated.drop("record")
