"""Notification jobs against the plain-Python recipient model."""

import brute
import pyarrow.parquet as pq

from pulseboard.operators import notify as N


def fanned(data_dir):
    out = []
    for r in brute.distinct(pq.read_table(f"{data_dir}/topic_records.parquet").to_pylist()):
        lst = brute.recipients_json(r["value"])
        for i, addr in enumerate(lst or []):
            out.append((r, i, addr))
    return out


class FlakyTransport:
    """A test double that refuses one made-up address and records the rest."""
    sent = []

    def send(self, message):
        if message["recipient"] == "b@fail.example":
            raise ConnectionError("refused")
        FlakyTransport.sent.append(message["recipient"])


def test_failed_send_leaves_others_delivered(spark):
    rows = [("1-1-0", 1, 1, 0, "s@x.example", "a@ok.example", "subj", "body"),
            ("1-1-1", 1, 1, 1, "s@x.example", "b@fail.example", "subj", "body"),
            ("1-1-2", 1, 1, 2, "s@x.example", "c@ok.example", "subj", "body"),
            ("1-1-3", 1, 1, 3, "s@x.example", "not-an-address", "subj", "body")]
    msgs = spark.createDataFrame(rows, "message_id string, partition int, offset bigint, position int, "
                                       "sender string, recipient string, subject string, body string").coalesce(1)
    log = {r.message_id: (r.status, r.error) for r in N.deliver(msgs, FlakyTransport).collect()}
    assert log["1-1-0"] == ("sent", None) and log["1-1-2"] == ("sent", None)
    assert log["1-1-1"][0] == "failed" and "refused" in log["1-1-1"][1]
    assert log["1-1-3"] == ("failed", "invalid_address")
