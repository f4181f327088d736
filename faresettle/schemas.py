"""Declared schemas of every table the jobs read or write.

Money is whole cents (``long``); times are UTC instants to the second; identifiers that may
carry leading zeros (card ids, BSBs, account numbers, lodgement numbers) are text.
"""

from pyspark.sql import types as T

FEED_COLUMNS = [
    "txn_nr",
    "download_ts",
    "terminal_id",
    "card_id",
    "txn_ts",
    "old_cents",
    "amount_cents",
    "new_cents",
    "status",
    "error_code",
]

FEED = T.StructType(
    [
        T.StructField("txn_nr", T.LongType()),
        T.StructField("download_ts", T.TimestampType()),
        T.StructField("terminal_id", T.StringType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("txn_ts", T.TimestampType()),
        T.StructField("old_cents", T.LongType()),
        T.StructField("amount_cents", T.LongType()),
        T.StructField("new_cents", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_code", T.StringType()),
    ]
)

LEDGER = T.StructType(FEED.fields + [T.StructField("lodgement_nr", T.StringType())])
LEDGER_COLUMNS = FEED_COLUMNS + ["lodgement_nr"]

TERMINALS = T.StructType(
    [
        T.StructField("terminal_id", T.StringType()),
        T.StructField("merchant_id", T.LongType()),
    ]
)

MERCHANTS = T.StructType(
    [
        T.StructField("merchant_id", T.LongType()),
        T.StructField("account_title", T.StringType()),
        T.StructField("bsb", T.StringType()),
        T.StructField("account_nr", T.StringType()),
    ]
)

ORGANISATIONS = T.StructType(
    [
        T.StructField("org_id", T.StringType()),
        T.StructField("bsb", T.StringType()),
        T.StructField("account_nr", T.StringType()),
        T.StructField("account_title", T.StringType()),
    ]
)

SETTINGS = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("active", T.StringType()),
        T.StructField("audit_ts", T.TimestampType()),
    ]
)

REFERENCE_VALUES = T.StructType(
    [
        T.StructField("reference_id", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

SETTLEMENTS = T.StructType(
    [
        T.StructField("record_type", T.IntegerType()),
        T.StructField("bsb", T.StringType()),
        T.StructField("account_nr", T.StringType()),
        T.StructField("tran_code", T.IntegerType()),
        T.StructField("settle_cents", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("account_title", T.StringType()),
        T.StructField("bank_flag", T.StringType()),
        T.StructField("lodgement_nr", T.StringType()),
        T.StructField("trace", T.StringType()),
        T.StructField("remitter", T.StringType()),
        T.StructField("gst", T.StringType()),
        T.StructField("created_ts", T.TimestampType()),
    ]
)
SETTLEMENT_COLUMNS = [f.name for f in SETTLEMENTS.fields]

RUN_EVENTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("start_ts", T.TimestampType()),
        T.StructField("end_ts", T.TimestampType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("remarks", T.StringType()),
    ]
)

DOCUMENT = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

STAMPS = T.StructType(
    [
        T.StructField("txn_nr", T.LongType()),
        T.StructField("lodgement_nr", T.StringType()),
    ]
)

# Table name in the input folder -> declared schema.
TABLES = {
    "card_feed": FEED,
    "txn_ledger": LEDGER,
    "terminal_map": TERMINALS,
    "merchant_accounts": MERCHANTS,
    "organisations": ORGANISATIONS,
    "settings": SETTINGS,
    "reference_values": REFERENCE_VALUES,
    "settlement_history": SETTLEMENTS,
    "run_log": RUN_EVENTS,
}
