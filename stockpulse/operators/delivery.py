"""What became of the request bodies: acceptance, bodies to send again, the dashboard's state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.functions import columns as C

ACCEPTED = "status_code < 400"


def delivery_log(bodies: DataFrame, responses: DataFrame) -> DataFrame:
    """Per body, whether any attempt was accepted, the number of attempts and the last status.

    An attempt without an answer is not accepted, and a later failure doesn't undo
    an acceptance.  The bodies' texts are not read.
    """
    sent = responses.groupBy("body_id").agg(
        F.coalesce(F.bool_or(F.expr(ACCEPTED)), F.lit(False)).alias("accepted"),
        F.countDistinct("attempt").alias("n_attempts"),
        F.max(F.struct("attempt", "status_code")).getField("status_code").alias("last_status_code"))
    return (bodies.select("body_id", "run_id", "body_no").distinct().join(sent, "body_id", "left")
            .select("body_id", "run_id", "body_no", F.coalesce("accepted", F.lit(False)).alias("accepted"),
                    F.coalesce("n_attempts", F.lit(0)).cast("long").alias("n_attempts"), "last_status_code"))


def bodies_to_replay(bodies: DataFrame, log: DataFrame) -> DataFrame:
    """The bodies that were not accepted, unchanged, each once."""
    failed = bodies.join(log.where("not accepted").select("body_id"), "body_id", "left_semi")
    return failed.select("body_id", "run_id", "body_no", "created_at", "body").distinct()


POINT_KEY = ["metric_key", "date", "dimension_name", "dimension_value"]


def _points(bodies: DataFrame) -> DataFrame:
    """One row per record of the bodies: what names its point, its ``value``, its text and its place ``pos``.

    A record is an object with a number under a key that starts with ``$``, a
    ``date`` and at most one dimension.  Points are told apart by all of these but
    the number.  Bodies are read as variants, so numbers keep all their digits.
    """
    own = [c for c in bodies.columns if c != "body"]
    records = bodies.select(*own, F.posexplode(
        F.variant_get(F.parse_json("body"), "$.data", "array<map<string,variant>>")).alias("pos", "record"))
    keys = F.map_keys("record")
    metric = F.get(F.filter(keys, lambda k: k.startswith("$")), F.lit(0))
    dimension = F.get(F.filter(keys, lambda k: ~k.startswith("$") & (k != "date")), F.lit(0))
    named = records.select(*own, "pos", "record", metric.alias("metric_key"), dimension.alias("dimension_name"))
    return named.select(
        *own, "pos", "metric_key", C.day_of(F.col("record")["date"].cast("string")).alias("date"), "dimension_name",
        F.col("record")[F.col("dimension_name")].cast("string").alias("dimension_value"),
        F.col("record")[F.col("metric_key")].cast("decimal(38,6)").alias("value"), F.to_json("record").alias("record"))


def dashboard_state(bodies: DataFrame, responses: DataFrame) -> DataFrame:
    """The latest accepted value of every metric point.

    The body accepted last wins, then the higher ``body_id``, then the later record.
    """
    accepted = responses.where(ACCEPTED).groupBy("body_id").agg(F.max("sent_at").alias("accepted_at"))
    held = bodies.select("body_id", "body").distinct().join(accepted, "body_id")
    last = F.max(F.struct("accepted_at", "body_id", "pos", "value")).alias("last")
    return _points(held).groupBy(*POINT_KEY).agg(last).select(
        *POINT_KEY, "last.value", "last.body_id", "last.accepted_at")


def newest_points(bodies: DataFrame) -> DataFrame:
    """The points of the run whose body was made last, with the text of each point's last record."""
    newest = bodies.agg(F.max(F.struct("created_at", "run_id")).alias("last")).select("last.run_id")
    own = bodies.join(newest, "run_id", "left_semi").select("body_no", "body").distinct()
    last = F.max(F.struct("body_no", "pos", "value", "record")).alias("last")
    return _points(own).groupBy(*POINT_KEY).agg(last).select(*POINT_KEY, "last.value", "last.record")


def outdated_points(newest: DataFrame, shown: DataFrame) -> DataFrame:
    """Points that the dashboard shows with another value than the newest run has, or on one side only.

    ``record`` is the text to send; points missing from the run have none, as a push
    can't remove them.
    """
    none = F.lit(None)
    sides = newest.select(*POINT_KEY, F.struct("value", "record").alias("made"), none.cast("struct<value:decimal(38,6)>").alias("held"))
    sides = sides.unionByName(shown.select(
        *POINT_KEY, none.cast("struct<value:decimal(38,6),record:string>").alias("made"), F.struct("value").alias("held")))
    both = sides.groupBy(*POINT_KEY).agg(F.max("made").alias("made"), F.max("held").alias("held"))
    same = F.col("made").isNotNull() & F.col("held").isNotNull() & F.col("made.value").eqNullSafe(F.col("held.value"))
    return both.where(~same).select(*POINT_KEY, "made.value", F.col("held.value").alias("shown_value"), "made.record")


def records_to_send(outdated: DataFrame) -> DataFrame:
    """The records of outdated points in the layout that request bodies are packed from."""
    day = F.coalesce("date", F.lit("1970-01-01").cast("date"))
    series = F.concat_ws("_", F.lit("delta"), F.ltrim("metric_key", F.lit("$")), "dimension_name")
    return outdated.where("record is not null").select(
        series.alias("series_id"), F.year(day).alias("year"), day.alias("date"), "dimension_value", "record",
        F.octet_length("record").cast("long").alias("n_bytes"))
