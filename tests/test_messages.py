"""Tests for transaction message parsing. All payloads, including corrupt ones, are synthetic."""

import json
import random

import pytest

from swipebeat.operators.messages import PAYLOAD_FIELDS, parse_messages
from swipebeat.plans.fraud import verdict_json_export
from tests import brute_force
from tests.comparing import assert_rows

COMMON_JSON_FIELDS = '"member_id":"007","postcode":1234,"pos_id":" 7","transaction_dt":"02-01-1970 00:00:01"'
VALID_PAYLOAD = f'{{"card_id":9999999999999999,"amount":1.5,{COMMON_JSON_FIELDS}}}'

PAYLOAD_CASES = {
    VALID_PAYLOAD: None,
    f" \n{VALID_PAYLOAD}\t": None,
    VALID_PAYLOAD.replace("9999999999999999", "1" * 50): None,
    VALID_PAYLOAD.replace("1.5", '"-1.5E+2"'): None,
    VALID_PAYLOAD.replace('"007"', '"[007]"'): None,
    VALID_PAYLOAD.replace('"007"', r'"{\"a\": 1}"'): None,
    VALID_PAYLOAD.replace('"amount"', r'"\u0061mount"'): None,
    VALID_PAYLOAD.replace("{", '{"amount":[1],"amount":null,'): None,
    f"{VALID_PAYLOAD} x": "bad_json",
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}": "bad_json",
    f'{VALID_PAYLOAD},{{"end":1}}]': "bad_json",
    f"[{VALID_PAYLOAD}]": "bad_json",
    VALID_PAYLOAD.replace('"', "'"): "bad_json",
    VALID_PAYLOAD.replace("1.5", "NaN"): "bad_json",
    VALID_PAYLOAD.replace("1234", "01234"): "bad_json",
    VALID_PAYLOAD.replace("}", ",}"): "bad_json",
    VALID_PAYLOAD.replace("007", "0\t7"): "bad_json",
    "null": "bad_json",
    "": "bad_json",
    None: "bad_json",
    VALID_PAYLOAD.replace("{", '{"score":null,'): "unknown_key",
    VALID_PAYLOAD.replace("amount", "Amount"): "unknown_key",
    "{}": "bad_field",
    VALID_PAYLOAD.replace('"007"', "[7]"): "bad_field",
    VALID_PAYLOAD.replace('"007"', '{"a":"b"}'): "bad_field",
    VALID_PAYLOAD.replace("}", ',"amount":null}'): "bad_field",
    VALID_PAYLOAD.replace("1.5", "true"): "bad_amount",
    VALID_PAYLOAD.replace("1.5", "1e999"): "bad_amount",
    VALID_PAYLOAD.replace("1.5", '"1e999"'): "bad_amount",
    VALID_PAYLOAD.replace("1.5", '" 1"'): "bad_amount",
    VALID_PAYLOAD.replace("02-01", "30-02"): "bad_date",
}


def parse_payloads(spark, payloads):
    rows = [(payload, payload) for payload in payloads]
    messages_df = spark.createDataFrame(rows, "sent string, payload string")
    return parse_messages(messages_df.selectExpr("*", "0L AS msg_offset")).drop(
        "msg_offset"
    )


def by_python(payload):
    parsed = brute_force.parse_payload(payload)
    if isinstance(parsed, str):
        return (payload, payload, *[None] * 6, parsed)
    return (payload, None, *(parsed[name] for name in PAYLOAD_FIELDS), None)


def test_invalid_payloads_get_first_matching_reject_reason(spark):
    parsed_df = parse_payloads(spark, PAYLOAD_CASES)
    assert dict(parsed_df.select("sent", "reject_reason").collect()) == PAYLOAD_CASES
    assert_rows(parsed_df, map(by_python, PAYLOAD_CASES))


def test_fuzzed_payload_reject_reasons_match_strict_parser(spark):
    rng = random.Random(1)

    def corrupt(text):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text))
            inserted = rng.choice([*'{}[]",:\\\t 0', ""])
            num_removed = rng.randint(0, 1)
            text = text[:pos] + inserted + text[pos + num_removed :]
        return text

    payloads = {corrupt(VALID_PAYLOAD) for _ in range(4000)}
    expected = [(payload, by_python(payload)[-1]) for payload in payloads]
    assert_rows(
        parse_payloads(spark, payloads).select("sent", "reject_reason"), expected
    )


def test_exported_json_contains_scoring_inputs_for_each_verdict(spark, data_dir):
    reference_store = brute_force.ReferenceCardStore(data_dir)
    exported = {
        row.msg_offset: row for row in verdict_json_export(spark, data_dir).collect()
    }
    assert len(exported) == len(reference_store.messages)
    for verdict in reference_store.score(reference_store.messages):
        row, previous = exported[verdict["msg_offset"]], verdict["before"]
        document = json.loads(row.txn_json)
        document["transaction_dt"] = brute_force.seconds(document["transaction_dt"])
        expected = {name: verdict[name] for name in (*PAYLOAD_FIELDS, "score")} | {
            "ucl": pytest.approx(verdict["ucl"]),
            "last_postcode": previous.get("postcode"),
            "last_transaction_dt": (
                str(previous["transaction_dt"]) if previous else None
            ),
        }
        assert (row.status, document) == (verdict["status"], expected)
        assert "\n" not in row.txn_json
