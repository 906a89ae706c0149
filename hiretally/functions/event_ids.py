"""Build and parse event ids: version-1 UUIDs (RFC 4122), which embed their creation timestamp.

The timestamp is a 60-bit count of 100 ns ticks since 1582-10-15, stored low field first. Arguments
are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ID_PATTERN = (
    r"\A\p{XDigit}{8}-\p{XDigit}{4}-1\p{XDigit}{3}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)
_UUID_EPOCH_OFFSET_SECONDS = 12_219_292_800
_MIN_MICROS = -_UUID_EPOCH_OFFSET_SECONDS * 1_000_000
_MAX_MICROS = _MIN_MICROS + (2**60 - 1) // 10
_NODE_MASK = 2**48 - 1
_SEQUENCE_MASK = 2**14 - 1
_VARIANT_BIT = 0x8000


def is_valid_id(event_id: str = "create_time") -> Column:
    """Check whether an id is a version-1 UUID (case-insensitive); false for null."""
    return F.expr(f"{event_id} IS NOT NULL AND {event_id} RLIKE r'{_ID_PATTERN}'")


def _hex_to_bigint_sql(hex_digits: str) -> str:
    return f"try_cast(conv({hex_digits}, 16, 10) AS BIGINT)"


def _uuid_ticks_sql(event_id: str) -> str:
    """Build SQL for an id's tick count. Slicing bytes is twice as fast as slicing strings, and valid ids are ASCII."""
    time_high, time_mid, time_low = (
        f"substr(binary({event_id}), {substr_args})"
        for substr_args in ("16, 3", "10, 4", "1, 8")
    )
    return _hex_to_bigint_sql(f"string(concat({time_high}, {time_mid}, {time_low}))")


def extract_epoch_seconds(event_id: str = "create_time") -> Column:
    """Extract an id's timestamp as epoch seconds, rounded down. Undefined for invalid ids."""
    return F.expr(
        f"{_uuid_ticks_sql(event_id)} DIV 10000000 - {_UUID_EPOCH_OFFSET_SECONDS}"
    )


def extract_epoch_micros(event_id: str = "create_time") -> Column:
    """Extract an id's timestamp as epoch microseconds, rounded down. Undefined for invalid ids."""
    return F.expr(f"{_uuid_ticks_sql(event_id)} DIV 10 + {_MIN_MICROS}")


def extract_node(event_id: str = "create_time") -> Column:
    """Extract a valid id's node field (its last group), which identifies the host that collected the event."""
    return F.expr(f"lower(substr({event_id}, 25))")


def is_in_uuid_time_range(epoch_micros: str) -> Column:
    """Check whether a timestamp fits in a version-1 UUID: from 1582-10-15 to the year 5236."""
    return F.expr(f"({epoch_micros}) BETWEEN {_MIN_MICROS} AND {_MAX_MICROS}")


def make_id(
    epoch_micros: str, node: str, sequence: str = "0", tick: str = "0"
) -> Column:
    """Build a lowercase id for a timestamp; null if the timestamp is out of range.

    The id keeps the low 48 bits of ``node`` and the low 14 bits of ``sequence``. ``tick``, 0 to 5,
    is a sub-microsecond offset in 100 ns units.
    """
    ticks_hex = F.expr(
        f"lpad(hex((({epoch_micros}) - {_MIN_MICROS}) * 10 + ({tick})), 15, '0')"
    )
    uuid_str = F.concat_ws(
        "-",
        ticks_hex.substr(8, 8),
        ticks_hex.substr(4, 4),
        F.concat(F.lit("1"), ticks_hex.substr(1, 3)),
        F.expr(f"hex(({sequence}) & {_SEQUENCE_MASK} | {_VARIANT_BIT})"),
        F.expr(f"lpad(hex(({node}) & {_NODE_MASK}), 12, '0')"),
    )
    return F.when(is_in_uuid_time_range(epoch_micros), F.lower(uuid_str))


def make_serial_id(epoch_micros: str, serial: str) -> Column:
    """Build an id that encodes all 64 bits of ``serial``, so distinct serials never collide."""
    return make_id(
        epoch_micros,
        node=serial,
        sequence=f"shiftrightunsigned({serial}, 48)",
        tick=f"shiftrightunsigned({serial}, 62)",
    )


def extract_serial(event_id: str = "create_time") -> Column:
    """Extract the serial encoded by ``make_serial_id``."""
    node = _hex_to_bigint_sql(f"substr({event_id}, 25)")
    sequence = _hex_to_bigint_sql(f"substr({event_id}, 20, 4)")
    return F.expr(
        f"shiftleft({_uuid_ticks_sql(event_id)} % 10, 62) "
        f"| shiftleft({sequence} & {_SEQUENCE_MASK}, 48) | {node}"
    )
