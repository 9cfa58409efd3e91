"""The row rules on small made-up exports, with the expected values worked out by hand."""

from decimal import Decimal

import pytest

from authlens.config import DEFAULT
from authlens.plans.build import build_flagged
from authlens.sources.feed import RAW_COLUMNS, RAW_SCHEMA
from authlens.sources.maps import AVS_SCHEMA, DECLINE_SCHEMA, ISSUER_SCHEMA, LookupMaps

ONE, TWO = {"vendor": "vendor1"}, {"vendor": "vendor2"}

# What is sent, and what some columns must then hold.
CASES = [
    # References and times.
    (ONE | {"merchant_account": " shop ", "scheme_reference": " 7.64E+14 ", "creation_date_ts": "12:59.6", "creation_date_time_zone": " "},
     {"merchant_account": "shop", "scheme_reference": "7.64E+14", "has_precision_lost_scheme_ref": True, "creation_seconds_into_hour": 780,
      "source_timezone": "UNSPECIFIED", "has_resolvable_timestamp": False, "dq_scheme_ref_precision_lost": True, "dq_missing_timestamp": True}),
    (TWO | {"merchant_account": "  ", "scheme_reference": "7.64E+14", "creation_date_ts": "0:30.5", "creation_date_time_zone": "CET"},
     {"merchant_account": None, "scheme_reference": None, "has_precision_lost_scheme_ref": False, "creation_seconds_into_hour": 30, "source_timezone": "CET"}),
    (ONE | {"creation_date_ts": "12:59\n"}, {"creation_clock_raw": "12:59\n", "creation_seconds_into_hour": None}),
    (ONE | {"creation_date_ts": "1:12:59"}, {"creation_seconds_into_hour": None}),
    # Money.
    (ONE | {"currency": "USD", "amount": "12"}, {"amount": Decimal("12.00"), "amount_usd": Decimal("12.00"), "fx_basis": "native", "is_reporting_currency": True,
                                                 "transaction_purpose": "payment", "amount_band": "02 10-25", "creator_share_usd": Decimal("9.60")}),
    (TWO | {"currency": "BRL", "amount": "10.00"}, {"amount_usd": Decimal("1.82"), "fx_basis": "proxy_rate", "is_reporting_currency": False, "amount_band": "01 under 10",
                                                    "dq_non_reporting_currency": True}),
    (TWO | {"currency": "BRL", "amount": "0"}, {"transaction_purpose": "card_verification", "amount_band": "00 zero (verification)", "is_payment": False,
                                                "revenue_stream": "card verification", "payment_group": "card verification"}),
    (ONE | {"currency": "usd", "amount": "-3.50"}, {"currency": "usd", "amount": Decimal("-3.50"), "amount_usd": None, "fx_basis": None, "amount_band": "unknown"}),
    (ONE | {"currency": "USD", "amount": "1,299.00"}, {"amount": None, "amount_usd": None, "transaction_purpose": "payment", "is_payment": True}),
    (ONE | {"currency": "USD", "amount": "100"}, {"amount_band": "05 100+"}),
    # Cards and issuers.
    (ONE | {"payment_method": "mc", "payment_method_variant": "Mastercard visa debit", "card_bin": " 411111"},
     {"card_scheme": "Visa", "card_product_std": "MASTERCARD VISA DEBIT", "card_bin": "411111", "has_invalid_card_bin": False}),
    (TWO | {"payment_method": "pix", "card_bin": "4.1E5"}, {"card_scheme": "PIX", "card_bin": None, "dq_invalid_card_bin": True}),
    (TWO | {"payment_method": "CC", "card_bin": "000000"}, {"card_scheme": "Unknown", "card_bin": None, "dq_missing_card_scheme": True}),
    (ONE | {"issuer_name": " Österbank--No.1 "}, {"issuer_name": "Österbank--No.1", "issuer_name_std": "STERBANK NO 1", "issuer_segment": "mainstream"}),
    (ONE | {"issuer_name": "card-club"}, {"issuer_name_std": "CARD CLUB", "issuer_segment": "prepaid"}),
    (ONE | {"issuer_name": "--"}, {"issuer_name_std": None, "issuer_segment": "unknown"}),
    # Who started it.
    (ONE | {"transaction_type": " MIT", "shopper_reference": " 5 "},
     {"transaction_initiator": "MIT", "fan_reference": None, "has_placeholder_fan_reference": True, "initiator_inferred": "MIT", "mit_stage": "subsequent (rebill)",
      "revenue_stream": "subscription renewal", "payment_group": "subscription rebill", "dq_missing_fan_reference": True}),
    (ONE | {"transaction_type": "MIT", "three_d_authentication_response": "Initial Merchant Initiated Transaction", "shopper_reference": "f1"},
     {"fan_reference": "f1", "mit_stage": "initial", "revenue_stream": "subscription start", "payment_group": "fan-initiated"}),
    (ONE | {"transaction_type": "MIT"}, {"mit_stage": "other MIT", "revenue_stream": "other merchant-initiated", "payment_group": "other merchant-initiated"}),
    (ONE | {"transaction_type": "mit"}, {"transaction_initiator": "UNKNOWN", "initiator_inferred": "CIT", "mit_stage": None, "revenue_stream": "fan-present purchase"}),
    (TWO | {"transaction_type": "M", "shopper_reference": "f1"}, {"transaction_initiator": "MIT_ASSUMED", "fan_reference": None, "mit_stage": "stage unknown"}),
    (TWO | {"transaction_type": "C"}, {"transaction_initiator": "CIT_ASSUMED", "initiator_inferred": "CIT", "payment_group": "fan-initiated"}),
    (TWO, {"transaction_initiator": "UNKNOWN", "initiator_inferred": "unknown", "revenue_stream": "unknown", "payment_group": "unknown", "dq_missing_initiator": True}),
    # Outcomes.
    (ONE | {"acquirer_response": "Approved", "raw_acquirer_response": "Stolen"},
     {"is_approved": True, "authorisation_code": None, "decline_reason_raw": "Stolen", "decline_reason_std": "stolen_card", "dq_status_reason_conflict": True,
      "dq_approved_without_auth_code": True, "is_analysis_eligible": False}),
    (ONE | {"acquirer_response": "Approved", "raw_acquirer_response": "OK"}, {"decline_reason_std": "not_a_decline_contamination", "dq_status_reason_conflict": False}),
    (ONE | {"acquirer_response": "Declined", "authorisation_code": " Stolen "},
     {"is_approved": False, "decline_reason_raw": "Stolen", "decline_reason_std": "stolen_card", "is_retryable_decline": False, "has_auth_code_contamination": True,
      "dq_auth_code_contamination": True, "dq_decline_without_reason": False}),
    (TWO | {"acquirer_response": "Approved ", "authorisation_code": "A1"},
     {"is_approved": False, "gateway_status": "Approved", "authorisation_code": "A1", "dq_status_reason_conflict": True, "dq_decline_without_reason": True}),
    (TWO | {"acquirer_response": "Approved", "authorisation_code": "00000"},
     {"authorisation_code": None, "has_sentinel_auth_code": True, "dq_sentinel_auth_code": True, "dq_approved_without_auth_code": True}),
    # Verification.
    (ONE | {"three_d_directory_response": "Yes", "three_d_authentication_response": "err", "avs_response": " Y "},
     {"three_ds_enrolment_raw": "Yes", "three_ds_outcome_raw": "err", "three_ds_status": "3DS attempted", "avs_outcome": "full_match", "dq_missing_avs": False}),
    (TWO | {"three_d_directory_response": "Frictionless Authentication", "avs_response": "?"},
     {"three_ds_enrolment_raw": None, "three_ds_status": "frictionless authentication", "avs_response_raw": "?", "avs_outcome": None}),
    (TWO | {"three_d_directory_response": "err"}, {"three_ds_status": "3DS error", "dq_missing_avs": True}),
    (TWO, {"three_ds_status": "no 3DS"}),
    # Places.
    (ONE | {"shopper_country": " n/a "}, {"fan_country": None, "geo_corridor": "unknown", "region": "Unknown"}),
    (TWO | {"shopper_country": "N/A", "issuer_country": "US"}, {"fan_country": "N/A", "geo_corridor": "cross_border", "region": "Rest of world"}),
    (ONE | {"shopper_country": "us", "issuer_country": "us"}, {"geo_corridor": "domestic", "region": "Rest of world", "issuer_bin": None}),
    (TWO | {"shopper_country": "BR", "issuer_bin": "41"}, {"region": "LATAM", "issuer_bin": "41", "dq_missing_issuer_country": True}),
]


def maps(spark):
    return LookupMaps(
        spark.createDataFrame([
            {"raw_acquirer_response": "Stolen", "decline_reason_std": "stolen_card", "is_retryable": False},
            {"raw_acquirer_response": "OK", "decline_reason_std": "not_a_decline_contamination"},
        ], DECLINE_SCHEMA),
        spark.createDataFrame([{"avs_response_raw": "Y", "avs_outcome": "full_match"}], AVS_SCHEMA),
        spark.createDataFrame([{"issuer_name_std": "CARD CLUB", "issuer_segment": "prepaid"}], ISSUER_SCHEMA),
    )


def flagged(spark, scratch, rows):
    """The build over made-up rows; ``psp_reference`` numbers those that have none."""
    full = [tuple(({"psp_reference": str(i)} | row).get(c) for c in RAW_COLUMNS) for i, row in enumerate(rows)]
    spark.createDataFrame(full, RAW_SCHEMA).write.parquet(f"{scratch}/export")
    return spark.read.parquet(build_flagged(spark, spark.read.parquet(f"{scratch}/export"), maps(spark), DEFAULT)).collect()


def test_row_rules(spark, scratch):
    found = {int(r.psp_reference): r for r in flagged(spark, scratch, [sent for sent, _ in CASES] + [{"vendor": "other"}])}
    assert len(found) == len(CASES)
    wrong = [(sent, c, found[i][c], v) for i, (sent, expected) in enumerate(CASES) for c, v in expected.items() if found[i][c] != v]
    assert not wrong


@pytest.fixture(scope="module")
def grouped(spark, tmp_path_factory):
    paid = {"acquirer_response": "Approved", "shopper_email": "f1", "card_bin": "411111", "amount": "9", "currency": "USD"}
    rows = {
        "copy": [ONE | {"psp_reference": "c", "shopper_name": n} for n in "abc"],
        "collision": [ONE | {"psp_reference": "x", "shopper_email": f} for f in ("f8", None)],
        "charged": [ONE | paid | {"psp_reference": "p1"}, ONE | paid | {"psp_reference": "p2"}, ONE | paid | {"psp_reference": "p3", "acquirer_response": "Declined"},
                    TWO | paid | {"psp_reference": "p4", "authorisation_code": "A1"}],
        "spelling": [ONE | {"psp_reference": f"s{i}", "issuer_name": n} for i, n in enumerate(("First-Bank", "FIRST BANK", "Second"))],
        "shared": [ONE | {"psp_reference": f"i{i}", "shopper_ip": "1.1.1.1" if i < 6 else "2.2.2.2", "shopper_country": c} for i, c in enumerate("ABCDEFABCDE")],
    }
    found = flagged(spark, str(tmp_path_factory.mktemp("rules")), [r for group in rows.values() for r in group])
    return lambda flag: sorted(r.psp_reference for r in found if r[flag])


@pytest.mark.parametrize("flag, references", [
    ("dq_exact_duplicate_row", ["c", "c"]),
    ("dq_psp_reference_collision", ["x", "x"]),
    ("dq_suspected_duplicate_charge", ["p1", "p2"]),
    ("dq_issuer_name_variant", ["s0", "s1"]),
    ("dq_shared_server_ip", [f"i{i}" for i in range(6)]),
])
def test_group_rules(grouped, flag, references):
    assert grouped(flag) == references
    extra = grouped("dq_duplicate_charge_extra")
    assert len(extra) == 1 and extra[0] in ("p1", "p2")
