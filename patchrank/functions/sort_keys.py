"""Values as bytes that sort as the values do. No code is the start of another, so codes can be laid end to end."""

from pyspark.sql.types import BooleanType, DataType, DecimalType, IntegralType

_ALL_BYTES = f"X'{bytes(range(256)).hex()}'"
_SIGN_BIT = "shiftleft(1L, 63)"
_LONG_DIGITS = 18


def encode_big_endian(number: str, width: int) -> str:
    """A whole number that fits ``width`` bytes, most significant first. Only eight bytes can hold a negative one."""
    return f"unhex(lpad(hex({number}), {2 * width}, '0'))"


def decode_big_endian(code: str) -> str:
    """The inverse of ``big_endian``, for up to seven bytes."""
    return f"bigint(conv(hex({code}), 16, 10))"


def encode_sort_key(value: str, kind: DataType, descending: bool = False) -> str:
    """The code of a number or boolean. Null and NaN come last in either direction.

    Small whole numbers and short decimals take one byte. No two different values of up to 18 digits share a code.
    """
    if isinstance(kind, DecimalType) and kind.precision <= _LONG_DIGITS:
        value = f"({value}) * {10**kind.scale}"
    elif not isinstance(kind, IntegralType | BooleanType):
        return _encode_double(f"nanvl({'-' * descending}double({value}), NULL)")
    return _encode_integer(f"({'~' * descending}bigint({value}))")


def _encode_integer(number: str) -> str:
    return f"""CASE WHEN {number} >= -127 AND {number} <= 125 THEN substr({_ALL_BYTES}, int({number}) + 129, 1)
        WHEN {number} IS NULL THEN X'FF'
        ELSE IF({number} < 0, X'00', X'FE') || {encode_big_endian(number, 8)} END"""


def _encode_double(number: str) -> str:
    """SQL has no access to a double's bits, so they are worked out from the nearest power of two, without rounding."""
    exponent = f"least(greatest(rint(log2(abs({number}))), -1021D), 1023D)"
    excess = f"(least(abs({number}) / pow(2D, {exponent}), 2D) - 1D)"
    bits = f"shiftleft(bigint({exponent}) + 1023, 52) + bigint(least({excess} * {2**52}D, {excess} * {2**53}D))"
    return f"coalesce({encode_big_endian(f'(bigint(signum({number})) * ({bits})) ^ {_SIGN_BIT}', 8)}, X'FFFF')"
