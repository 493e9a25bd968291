"""One summary mail per collaborator and day, instead of one mail per event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.instants import utc_date
from pulseboard.functions.recipients import valid_address
from pulseboard.operators import notify as N
from pulseboard.plans.notifications import RECIPIENTS_CTE, listed
from pulseboard.session import new_run_dir
from pulseboard.sources.files import path_exists
from pulseboard.sources.sinks import append_table

SUBJECT = "Daily event digest"
TEXT = "New events on accounts you collaborate on: "
DIGESTS = "day date, recipient string, events bigint, accounts bigint, sender string, subject string, body string"
LOG = f"message_id string, {DIGESTS}, status string, error string"


def daily_digests(records: DataFrame, sender: str = N.DEFAULT_SENDER, subject: str = SUBJECT, text: str = TEXT) -> DataFrame:
    """A digest per day of record time and valid address, from distinct records with ``key, timestamp, recipients``.

    Addresses are compared in lower case, and a record counts once for each.  Counting per account first
    spreads an address that is on every list over many tasks."""
    addresses = F.array_distinct(F.transform(F.filter("recipients", valid_address), F.lower))
    named = records.select(utc_date(F.col("timestamp")).alias("day"), "key", F.explode(addresses).alias("recipient"))
    per_account = named.groupBy("day", "recipient", "key").agg(F.count(F.lit(1)).alias("events"))
    counts = per_account.groupBy("day", "recipient").agg(F.sum("events").alias("events"), F.count("key").alias("accounts"))
    return counts.select(F.concat_ws("/", "day", "recipient").alias("message_id"), *counts.columns, F.lit(sender).alias("sender"),
                         F.lit(subject).alias("subject"), F.concat(F.lit(text), F.col("events").cast("string")).alias("body"))


def send_unlogged(digests: DataFrame, log: str, transport_factory=None) -> None:
    """Send the digests whose day and recipient are not in the log yet, and log each outcome, failures included.

    Sending happens in the one write of the log.  If that write fails, its digests count as not
    sent; their ``message_id`` stays the same, so a transport can refuse what it has had before."""
    spark = digests.sparkSession
    if path_exists(spark, log):
        sent = spark.read.schema(LOG).parquet(log).select("day", "recipient")
        digests = digests.join(sent, ["day", "recipient"], "left_anti").select(*digests.columns)
    append_table(N.deliver(digests, transport_factory), log, ["day"])


def notification_digests(spark: SparkSession, data_dir: str, transport_factory=None, log: str | None = None, sender: str = N.DEFAULT_SENDER,
                         subject: str = SUBJECT, text: str = TEXT) -> DataFrame:
    """Send each collaborator one digest per day and return the digests in ``log`` (default: a new folder).

    A digest already logged is not sent again, also if its day has had more events since."""
    log = log or f"{new_run_dir(spark, 'notification_digests')}/log"
    send_unlogged(daily_digests(listed(spark, data_dir, ["key", "timestamp"]), sender, subject, text), log, transport_factory)
    return spark.read.schema(LOG).parquet(log).select("day", "recipient", "events", "accounts", "sender", "subject", "body")


# The same result in SQL, for DuckDB over the same tables.
NOTIFICATION_DIGESTS_SQL = "WITH " + RECIPIENTS_CTE + """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, lower(recipient) AS recipient, count(DISTINCT ("partition", "offset")) AS events,
       count(DISTINCT key) AS accounts, 'notifications@forge.example' AS sender, 'Daily event digest' AS subject,
       'New events on accounts you collaborate on: ' || count(DISTINCT ("partition", "offset")) AS body
FROM messages WHERE deliverable GROUP BY 1, 2
"""
