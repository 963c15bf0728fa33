"""Declared schemas of the ledger tables and of the wallet-side inputs.

Tables are always read with these schemas, so a file with a drifted type
fails at read time instead of producing quietly different results."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _B = T.LongType(), T.IntegerType(), T.StringType(), T.BinaryType()
_TS, _BOOL, _DBL = T.TimestampNTZType(), T.BooleanType(), T.DoubleType()
_AMOUNT = T.DecimalType(20, 0)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LEDGER_SCHEMAS: dict[str, T.StructType] = {
    "block": _schema(
        ("id", _L), ("hash", _B), ("epoch_no", _I), ("slot_no", _L),
        ("block_no", _L), ("time", _TS), ("size", _I),
    ),
    "tx": _schema(
        ("id", _L), ("hash", _B), ("block_id", _L), ("block_index", _I),
        ("fee", _AMOUNT), ("size", _I), ("invalid_hereafter", _L),
    ),
    "tx_out": _schema(
        ("id", _L), ("tx_id", _L), ("index", _I), ("address", _S),
        ("address_has_script", _BOOL), ("stake_address", _S), ("value", _AMOUNT),
        ("data_hash", _B),
    ),
    "tx_in": _schema(
        ("id", _L), ("tx_in_id", _L), ("tx_out_id", _L), ("tx_out_index", _I),
        ("redeemer_id", _L),
    ),
    "ma_tx_out": _schema(
        ("id", _L), ("ident", _L), ("quantity", _AMOUNT), ("tx_out_id", _L),
    ),
    "ma_tx_mint": _schema(
        ("id", _L), ("ident", _L), ("quantity", _AMOUNT), ("tx_id", _L),
    ),
    "multi_asset": _schema(
        ("id", _L), ("policy", _B), ("name", _B), ("fingerprint", _S),
    ),
}

# Tables whose rows may be delivered more than once; repeats share an id.
REPEATED_ROW_TABLES = ("tx_out", "tx_in", "ma_tx_out")

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "watch_wallets": _schema(("list_name", _S), ("line_no", _I), ("line", _S)),
    "protocol_addresses": _schema(
        ("protocol", _S), ("route", _S), ("address", _S), ("priority", _I),
    ),
    "saved_history": _schema(
        ("wallet", _S), ("tx_hash", _S), ("block_id", _S), ("timestamp", _S),
    ),
    "hash_lists": _schema(("wallet", _S), ("line", _S)),
    "price_ticks": _schema(
        ("pair", _S), ("ts", _TS), ("price", _DBL), ("volume", _DBL),
        ("source", _S), ("received_at", _TS),
    ),
}

HISTORY_SCHEMA = _schema(
    ("wallet", _S), ("tx_hash", _S), ("block_id", _L), ("timestamp", _TS),
)
