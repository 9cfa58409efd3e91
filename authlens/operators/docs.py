"""Column definitions shared by every published layer.

One dictionary holds the written definition of each column name.  Before a
table is written its columns receive the definition as the ``comment`` entry
of their Spark field metadata, which Parquet keeps in the file schema and
catalog tables show as the column comment.  Because every layer takes the
text from the same entry, a column such as ``gateway`` reads the same in the
fact, the quality table, the analysis base and every mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Definitions of published columns, by column name.
COLUMN_DEFINITIONS: dict[str, str] = {
    # keys and references
    "transaction_key": "Stable key of one attempt: MD5 of the content hash and the copy number among rows with that hash.",
    "gateway": "Payment gateway that processed the attempt (vendor1 or vendor2).",
    "merchant_account": "Merchant account of the gateway the attempt was sent through.",
    "psp_reference": "The gateway's own reference for the attempt, as sent.",
    "scheme_reference": "Card-scheme reference as sent; may be damaged by scientific notation upstream.",
    # timing
    "creation_clock_raw": "Creation time text as exported, a partial clock fragment without a date.",
    "creation_seconds_into_hour": "Seconds into the hour recovered from a clean M:SS clock fragment, else null.",
    "created_at": "Full creation timestamp where one can be resolved, else null.",
    "has_resolvable_timestamp": "True when the attempt carries a full creation timestamp.",
    "source_timezone": "Time zone named by the export for the creation time, UNSPECIFIED when absent.",
    # money
    "currency": "Currency code of the attempt as sent.",
    "amount": "Attempt amount in its own currency, two decimals; null when the text does not parse.",
    "amount_usd": "Amount in the reporting currency: passed through, converted at the fixed proxy rate, or null.",
    "fx_basis": "How amount_usd was obtained: native (already reporting currency) or proxy_rate; null when not converted.",
    "is_reporting_currency": "True when the attempt is in the reporting currency.",
    "amount_band": "Reporting-currency amount band; zero amounts form their own verification band.",
    "creator_share_usd": "Creator's share of the reporting-currency amount.",
    "reporting_date": "Reporting period the attempt is published under.",
    "transaction_purpose": "card_verification for zero-amount checks, payment otherwise.",
    "revenue_stream": "Revenue stream of the attempt: fan-initiated purchase, subscription stages or card verification.",
    "payment_group": "Like-for-like payment group used when comparing gateways.",
    "is_payment": "True for real payments, false for card verification checks.",
    # instrument
    "payment_method_raw": "Payment method text as exported.",
    "card_scheme": "Card scheme derived from the payment method and its variant.",
    "card_product": "Card product variant as sent, blanks removed.",
    "card_product_std": "Card product variant in upper case, blanks removed.",
    "card_bin": "Card BIN kept only when it is a positive integer, else null.",
    "has_usable_card_last_4": "True when the export carries usable last four card digits.",
    # initiator
    "transaction_type_raw": "The gateway's own initiator tag as exported.",
    "transaction_initiator": "Initiator tag mapped onto one vocabulary across gateways.",
    "initiator_inferred": "CIT when the fan started the payment, MIT when the merchant did, unknown otherwise.",
    "mit_stage": "Subscription stage of a merchant-initiated charge (initial, rebill, other, or stage unknown).",
    "three_ds_status": "3-D Secure evidence summarised into one of five statuses.",
    # issuer and fan
    "issuer_segment": "Segment of the issuing bank from the issuer lookup; mainstream when unlisted, unknown when unnamed.",
    "fan_reference": "Reference of the paying fan with placeholder values removed.",
    "fan_email_token": "Token standing for the fan's e-mail address.",
    "fan_ip": "IP address the fan paid from.",
    "fan_country": "Country of the fan, with placeholder country values removed.",
    "billing_country": "Billing country of the card holder.",
    "issuer_country": "Country of the card issuer.",
    "issuer_name": "Issuer name as sent.",
    "issuer_name_std": "Issuer name standardised for grouping spellings of one bank.",
    "issuer_bin": "Issuer BIN as sent.",
    "region": "Reporting region of the fan's country.",
    "geo_corridor": "domestic when issuer and fan countries agree, cross_border when they differ, unknown when one is missing.",
    # outcome
    "gateway_status": "Outcome status reported by the gateway.",
    "is_approved": "True when the attempt was approved.",
    "authorisation_code": "Authorisation code with placeholder codes removed.",
    "decline_reason_raw": "Decline reason text as supplied.",
    "decline_reason_std": "Standard decline reason from the decline lookup.",
    "decline_category": "Category of the standard decline reason.",
    "is_retryable_decline": "True when the decline reason allows a retry.",
    "recovery_lever": "Lever that could recover the declined payment.",
    "business_action": "Business action the decline calls for.",
    # verification
    "avs_response_raw": "Address-verification response as sent.",
    "avs_code_std": "Standard address-verification code from the lookup.",
    "avs_outcome": "Outcome of the address check (full, partial, no match, unavailable and similar).",
    "cvc2_response_raw": "Card-code check response as sent.",
    "three_ds_enrolment_raw": "3-D Secure enrolment signal split out of the overloaded directory-response column.",
    "three_ds_outcome_raw": "3-D Secure outcome signal split out of the overloaded directory-response column.",
    # quality flags
    "is_analysis_eligible": "True when the attempt is safe to count in commercial analysis.",
    "dq_missing_timestamp": "No full creation timestamp could be resolved.",
    "dq_psp_reference_collision": "The gateway reference is shared by more than one fan.",
    "dq_exact_duplicate_row": "A later copy of a row whose hashed columns equal an earlier row's.",
    "dq_suspected_duplicate_charge": "One of several approvals of the same amount for one fan and card on one gateway.",
    "dq_duplicate_charge_extra": "A repeated approval beyond the first in its duplicate-charge group.",
    "dq_status_reason_conflict": "The outcome contradicts itself: an approval with a real decline reason or a decline with an authorisation code.",
    "dq_auth_code_contamination": "A non-approved attempt whose authorisation-code field holds text, often the decline reason.",
    "dq_sentinel_auth_code": "The authorisation code is a placeholder value.",
    "dq_approved_without_auth_code": "An approval without an authorisation code.",
    "dq_missing_card_scheme": "The card scheme could not be derived.",
    "dq_missing_initiator": "The initiator could not be determined.",
    "dq_missing_avs": "No address-verification response.",
    "dq_decline_without_reason": "A decline without a decline reason.",
    "dq_non_reporting_currency": "The attempt is not in the reporting currency.",
    "dq_missing_fan_reference": "No usable fan reference.",
    "dq_missing_issuer_country": "No issuer country.",
    "dq_unlabelled_card_verification": "A zero-amount card verification check exported without a label.",
    "dq_issuer_name_variant": "The standardised issuer name is spelled more than one way in the feed.",
    "dq_placeholder_fan_reference": "The fan reference was a placeholder value.",
    "dq_scheme_ref_precision_lost": "The scheme reference was damaged by scientific notation.",
    "dq_shared_server_ip": "The IP address is seen with more than five fan countries.",
    "dq_invalid_card_bin": "The card BIN is not a positive integer.",
    "dq_issue_count": "How many of the scored data-quality issues the attempt carries.",
    # mart measures
    "attempts": "Number of attempts in the group.",
    "approvals": "Number of approved attempts in the group.",
    "auth_rate_pct": "Approvals as a percentage of attempts.",
    "declines": "Number of declined attempts in the group.",
    "failures": "Number of attempts the gateway reported as failed.",
    "attempted_value": "Reporting-currency value of all attempts in the group.",
    "approved_value": "Reporting-currency value of approved attempts.",
    "declined_value": "Reporting-currency value of declined attempts.",
    "recoverable_declined_value": "Declined value whose decline reason allows a retry.",
    "avg_attempt_value": "Average reporting-currency value per attempt.",
    "pct_of_all_declines": "Share of all declines, in percent.",
    "declines_vendor1": "Declines on vendor1.",
    "declines_vendor2": "Declines on vendor2.",
    "distinct_fans": "Number of distinct fans in the group.",
    "attempts_vendor1": "Attempts on vendor1.",
    "auth_rate_vendor1": "Authorisation rate on vendor1, in percent.",
    "attempts_vendor2": "Attempts on vendor2.",
    "auth_rate_vendor2": "Authorisation rate on vendor2, in percent.",
    "cross_border_attempts": "Attempts whose issuer and fan countries differ.",
}


def definition(column: str) -> str | None:
    """The written definition of ``column``, or None when it has none."""
    return COLUMN_DEFINITIONS.get(column)


def describe(df: DataFrame, definitions: dict[str, str] = COLUMN_DEFINITIONS) -> DataFrame:
    """``df`` with each defined column's definition in its field metadata.

    Only metadata changes; the projection is a rename-free pass-through that
    Catalyst collapses into the surrounding plan.
    """
    cols = []
    for field in df.schema.fields:
        text = definitions.get(field.name)
        if text is None:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).alias(field.name, metadata={**field.metadata, "comment": text}))
    return df.select(*cols)


def column_catalog(layers: dict[str, DataFrame]) -> DataFrame:
    """One row per (layer, column): type, attached definition and fill counts.

    The definition is read back from each layer's schema, so the result shows
    what a reader of the published table sees.  Fill counts take one
    aggregation pass per layer (partial counts per task, one row shuffled per
    task), so the cost is a scan of each layer.
    """
    parts = []
    for layer, df in layers.items():
        fields = df.schema.fields
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)],
        )
        entries = F.array(*[
            F.struct(
                F.lit(i).alias("ordinal"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(f.metadata.get("comment")).cast("string").alias("definition"),
                F.col(f"_nn{i}").alias("non_null_rows"),
            )
            for i, f in enumerate(fields)
        ])
        parts.append(
            counts.select(F.col("_rows").alias("rows"), F.explode(entries).alias("e")).select(
                F.lit(layer).alias("layer"),
                F.col("e.ordinal").cast("int").alias("ordinal"),
                "e.column_name",
                "e.data_type",
                "e.definition",
                F.col("rows").cast("bigint").alias("rows"),
                F.col("e.non_null_rows").cast("bigint").alias("non_null_rows"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
