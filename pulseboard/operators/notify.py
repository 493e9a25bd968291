"""Notifications: one message per collaborator listed in an event record.

Recipients come from the record's value text (see ``functions.recipients``).
Messages are named ``<partition>-<offset>-<position>`` so a retried batch
produces the same ids.  Delivery goes through a transport: the default outbox
accepts every valid address and needs no Python; any other transport (SMTP, a
queue, a test double) is opened once per task and handed each message in turn.
A failure is recorded for that one message and never stops the others.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.envelope import value_text
from pulseboard.functions.recipients import recipients_json, recipients_text, valid_address
from pulseboard.operators.parsing import settle

DEFAULT_SENDER = "notifications@forge.example"
DEFAULT_SUBJECT = "Event notification"
DEFAULT_BODY = "A new event occurred on an account you collaborate on."

INVALID_ADDRESS = "invalid_address"
SENT = "sent"
FAILED = "failed"

# Ship this module's code with the delivery tasks, so Python workers need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DELIVERY_LOG_SCHEMA = ("message_id string, partition int, offset bigint, position int, sender string, "
                       "recipient string, subject string, body string, status string, error string")


def with_recipients(records: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns and ``recipients`` (JSON mode; null when no list is found).
    The list leaves through a generator, so later filters on it cannot copy the
    extraction below themselves (see ``parsing.settle``)."""
    return settle(records, keep, [recipients_json(value_text("value")).alias("recipients")])


def with_text_recipients(records: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns, ``recipients`` and ``rejected`` of the plain-text cut,
    for records where the cut applies."""
    cut = settle(records, keep, [recipients_text(value_text("value")).alias("_cut")])
    return cut.where(F.col("_cut").isNotNull()).select(*keep, "_cut.recipients", "_cut.rejected")


def fan_out(listed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per list element: ``keep`` columns, ``position`` (0-based) and
    ``recipient`` (as listed: nulls, repeats, spaces and case kept)."""
    return listed.select(*keep, F.posexplode("recipients").alias("position", "recipient"))


def message_id() -> F.Column:
    return F.concat_ws("-", F.col("partition").cast("string"), F.col("offset").cast("string"),
                       F.col("position").cast("string"))


def compose(fanned: DataFrame, sender: str = DEFAULT_SENDER, subject: str = DEFAULT_SUBJECT,
            body: str = DEFAULT_BODY, extra: list[str] | None = None) -> DataFrame:
    """Message rows with constant sender, subject and body; no address check.
    ``extra`` columns of the input are carried along."""
    return fanned.select(message_id().alias("message_id"), "partition", "offset", "position",
                         F.lit(sender).alias("sender"), "recipient",
                         F.lit(subject).alias("subject"), F.lit(body).alias("body"), *(extra or []))


def _send_partition(transport_factory: Callable[[], object]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        try:
            for pdf in batches:
                status, error = [], []
                for row in pdf.itertuples(index=False):
                    if not row.deliverable:
                        status.append(FAILED)
                        error.append(INVALID_ADDRESS)
                        continue
                    try:
                        transport.send({"message_id": row.message_id, "sender": row.sender,
                                        "recipient": row.recipient, "subject": row.subject, "body": row.body})
                        status.append(SENT)
                        error.append(None)
                    except Exception as exc:  # a failed send fails only this message
                        status.append(FAILED)
                        error.append(f"{type(exc).__name__}: {exc}")
                out = pdf.drop(columns=["deliverable"])
                out["status"] = status
                out["error"] = error
                yield out
        finally:
            close = getattr(transport, "close", None)
            if close:
                close()
    return run


def deliver(messages: DataFrame, transport_factory: Callable[[], object] | None = None) -> DataFrame:
    """Delivery log rows: the message columns plus ``status`` (``sent`` or
    ``failed``) and ``error`` (``invalid_address`` or the transport's error).

    Without a transport, messages go to the outbox, which accepts every valid
    address: the outcome is a column expression and rows never leave the JVM.
    """
    valid = valid_address(F.col("recipient"))
    if transport_factory is None:
        return messages.select(
            *messages.columns,
            F.when(valid, F.lit(SENT)).otherwise(F.lit(FAILED)).alias("status"),
            F.when(valid, F.lit(None).cast("string")).otherwise(F.lit(INVALID_ADDRESS)).alias("error"))
    staged = messages.select(*messages.columns, valid.alias("deliverable"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in messages.schema.fields)
    return staged.mapInPandas(_send_partition(transport_factory), f"{schema}, status string, error string")
