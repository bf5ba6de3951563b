"""The card rules one row at a time in plain Python, to check the parallel plans against."""

import json
import math
import re
import statistics
from collections import defaultdict, deque
from datetime import UTC, datetime

import pyarrow.parquet as pq

FIELDS = ["card_id", "member_id", "amount", "postcode", "pos_id", "transaction_dt"]


def read_table_rows(data_dir, name):
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return sorted(rows, key=lambda row: next(iter(row.values())))


def seconds(text):
    if not re.fullmatch(r"\d\d-\d\d-\d{4} \d\d:\d\d:[0-5]\d", text or "", re.ASCII):
        return None
    try:
        return int(
            datetime.strptime(text, "%d-%m-%Y %H:%M:%S").replace(tzinfo=UTC).timestamp()
        )
    except ValueError:
        return None


def parse_payload(payload):
    """The six fields of a payload, or the reason to reject it."""

    def refuse(constant):
        raise ValueError(constant)

    try:
        message = json.loads(
            payload, parse_int=str, parse_float=str, parse_constant=refuse
        )
    except (TypeError, ValueError):
        return "bad_json"
    if not isinstance(message, dict):
        return "bad_json"
    if set(message) - set(FIELDS):
        return "unknown_key"
    if any(not isinstance(message.get(name), str | bool) for name in FIELDS):
        return "bad_field"
    text = {k: json.dumps(v) if isinstance(v, bool) else v for k, v in message.items()}
    decimal = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text["amount"], re.ASCII
    )
    if not decimal or math.isinf(float(text["amount"])):
        return "bad_amount"
    if seconds(text["transaction_dt"]) is None:
        return "bad_date"
    typed = {
        "amount": float(text["amount"]),
        "transaction_dt": seconds(text["transaction_dt"]),
    }
    return text | typed


def limit(amounts):
    amounts = [amount for amount in amounts if amount is not None]
    return (
        statistics.mean(amounts) + 3 * statistics.pstdev(amounts) if amounts else None
    )


def exceeds_limit(amount, ucl):
    return ucl is not None and amount - ucl > 1e-6


class ReferenceCardStore:
    """The card tables of a folder as dictionaries."""

    def __init__(self, data_dir):
        self.history = defaultdict(dict)
        for row in read_table_rows(data_dir, "card_transactions"):
            time = seconds(row["transaction_dt"])
            if row["card_id"] is not None and time is not None:
                amount = row["amount"] if math.isfinite(row["amount"] or 0) else None
                self.store(row | {"amount": amount, "transaction_dt": time})
        scores = {
            row["member_id"]: row["score"]
            for row in read_table_rows(data_dir, "member_score")
        }
        self.scores = {
            r["card_id"]: scores.get(r["member_id"])
            for r in read_table_rows(data_dir, "card_member")
        }
        self.places = {
            row["postcode"]: (math.radians(row["lat"]), math.radians(row["lon"]))
            for row in read_table_rows(data_dir, "postcode_geo")
            if None not in (row["postcode"], row["lat"], row["lon"])
            and abs(row["lat"]) <= 90
            and abs(row["lon"]) <= 180
        }
        parsed = [
            (row, parse_payload(row["payload"]))
            for row in read_table_rows(data_dir, "pos_messages")
        ]
        self.messages = [
            row | fields for row, fields in parsed if isinstance(fields, dict)
        ]

    def store(self, row):
        self.history[row["card_id"]][row["transaction_dt"]] = row

    def recent(self, card):
        rows = [row for _, row in sorted(self.history[card].items())]
        return [row for row in rows if row["status"] == "GENUINE"][-10:]

    def km(self, start, end):
        if start not in self.places or end not in self.places:
            return None
        (lat1, lon1), (lat2, lon2) = self.places[start], self.places[end]
        if (lat1, lon1) == (lat2, lon2):
            return 0.0
        cosine = math.sin(lat1) * math.sin(lat2)
        cosine += math.cos(lat1) * math.cos(lat2) * math.cos(lon1 - lon2)
        return math.degrees(math.acos(min(1.0, cosine))) * 111.18957696

    def score(self, messages):
        """The messages with their verdicts, against profiles of the history as it is now."""
        last, verdicts = {}, []
        for message in messages:
            card = message["card_id"]
            recent = self.recent(card)
            ucl = limit(row["amount"] for row in recent)
            score = self.scores.get(card) if recent else None
            before = last.get(card, recent[-1] if recent else None)
            km = before and self.km(before["postcode"], message["postcode"])
            gap = before and abs(message["transaction_dt"] - before["transaction_dt"])
            came_from_unknown = before and before["postcode"] not in self.places
            holds = {
                "over_ucl": exceeds_limit(message["amount"], ucl),
                "low_score": score is not None and score < 200,
                "too_fast": km is not None and km > 4 * gap,
                "no_profile": score is None or ucl is None,
                "unknown_postcode": message["postcode"] not in self.places
                or came_from_unknown,
            }
            reasons = ",".join(reason for reason, held in holds.items() if held)
            verdict = {"status": "FRAUD" if reasons else "GENUINE", "reasons": reasons}
            grounds = {"ucl": ucl, "score": score, "before": before or {}}
            verdicts.append(message | verdict | grounds)
            last[card] = message
        return verdicts

    def rolling_limits(self):
        """Offset, card, amount, limit and whether it was broken, with a limit that keeps moving."""
        lists = {}
        for message in self.messages:
            card, amount = message["card_id"], message["amount"]
            if card not in lists:
                amounts = [
                    row["amount"]
                    for row in self.recent(card)
                    if row["amount"] is not None
                ]
                lists[card] = deque(amounts, maxlen=10)
            ucl = limit(lists[card])
            yield message["msg_offset"], card, amount, ucl, exceeds_limit(amount, ucl)
            if not exceeds_limit(amount, ucl):
                lists[card].append(amount)
